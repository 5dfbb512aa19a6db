"""Dialogues from every speaker's perspective: the trained spans give back the speaker's texts."""

from __future__ import annotations

from starloom.llm.perspectives import rotate_perspectives

# The dialogues are made up for these tests.
TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "ana", "Hello <|assistant|>"),
    (1, 2, "bo", "Hi\nthere ü"),
    (1, 2, "bo", "Hi\nthere ü"),
    (1, 3, "ana", None),
    (1, 4, None, "who?"),
    (2, 0, "system", "alone"),
    (3, 0, "bo", "at first"),
    (3, 70, "ana", "much later"),
    (3, 1000, "bo", "at last"),
    (None, 0, "ana", "lost one"),
    (None, 0, "ana", "lost two"),
    (4, None, "ana", "x" * 100_000),
    (4, 1, "ana", "then"),
]


def test_perspectives(spark):
    turns = spark.createDataFrame([(*t, "text") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    rows = rotate_perspectives(turns.repartition(3)).collect()
    texts = {}
    for r in rows:
        own = [r.text[s.start : s.end].removesuffix("<|end|>") for s in r.trained]
        assert all(r.text[: s.start].endswith("<|assistant|>\n") for s in r.trained)
        assert r.text.count("<|assistant|>") == len(own)
        texts.setdefault((r.conv_id, r.participant), []).append(own)
    assert {k: sorted(v) for k, v in texts.items()} == {
        (1, "ana"): [["Hello < |assistant|>", ""]],
        (1, "bo"): [["Hi\nthere ü"]],
        (2, None): [[]],
        (3, "bo"): [["at first", "at last"]],
        (3, "ana"): [["much later"]],
        (None, "ana"): [["lost one"], ["lost two"]],
        (4, "ana"): [["x" * 100_000, "then"]],
    }
    seen = next(r.text for r in rows if (r.conv_id, r.participant) == (1, "bo"))
    assert seen == (
        "<|system|>\nBe kind.<|end|>\n<|user:ana|>\nHello < |assistant|><|end|>\n<|assistant|>\nHi\nthere ü<|end|>\n"
        "<|user:ana|>\n<|end|>\n<|user:unknown|>\nwho?<|end|>\n"
    )


def test_every_participant_has_the_whole_of_a_long_dialogue(spark):
    # made up for this test
    turns = [(1, 64 * i, "ana" if i in (3, 270) else "bo", f"turn {i}") for i in range(300)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.participant, r.n_turns, len(r.trained)) for r in rows) == [("ana", 300, 2), ("bo", 300, 298)]
    for r in rows:
        assert [line.removesuffix("<|end|>") for line in r.text.split("\n")[1::2]] == [t[3] for t in turns]


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
