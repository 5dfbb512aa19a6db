"""Repeated-string removal against a brute-force version on small texts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import repeated_bytes, textbytes
from starloom.llm.repeated_bytes import remove_repeated_bytes


def expected(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    result = []
    for t in data:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(1 for i in gone if i - 1 not in gone)
        result.append((len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone)))
    return result


def check(spark, texts: list[str | None], length: int, seed_bytes: int) -> None:
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seed long").repartition(4)
    got = {
        r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept))
        for r in remove_repeated_bytes(docs, length, seed_bytes).collect()
    }
    assert got == dict(enumerate(expected(texts, length)))


def edited(pick: random.Random, text: str) -> str:
    at = pick.randrange(len(text))
    return text[:at] + pick.choice(["", "é", "xyz"]) + text[at + 1 :]


def test_matches_brute_force(spark):
    pick = random.Random(3)
    texts: list[str | None] = ["".join(pick.choices("abcdeü ", k=pick.randint(0, 300))) for _ in range(40)]
    passage = "".join(pick.choices("nopqrst", k=90))
    texts += [f"{t[:50]}{passage}{t[50:120]}" for t in texts[:12]]
    texts += [edited(pick, texts[0] + texts[1]) for _ in range(10)]
    texts += ["a" * 200, "ab" * 100, "", None, passage, passage, passage[:20], passage[:19], "z" * 19, texts[5] * 2]
    check(spark, texts, 20, 12)


def in_many_surroundings(n: int) -> list[str]:
    pick = random.Random(6)
    passage = "".join(pick.choices("nopqrst", k=90))
    return ["".join(pick.choices("abcd", k=40)) + passage + "".join(pick.choices("abcd", k=40)) for _ in range(n)]


def test_passage_in_many_surroundings(spark):
    check(spark, in_many_surroundings(1500) + ["short", None], 30, 18)


def test_windows_of_a_common_passage_go_to_many_tasks():
    texts, parts = in_many_surroundings(3000), 16
    ids, checks = pa.array(range(len(texts)), pa.int64()), pa.array([0] * len(texts), pa.int32())
    batch = pa.RecordBatch.from_arrays([ids, checks, pa.array(texts)], names=["id", "check", "text"])

    def by_task(batches):
        rows = pa.Table.from_batches(batches)
        return [rows.filter(pc.equal(rows["part"], i)).to_batches() for i in set(rows["part"].to_pylist())]

    sent = by_task(repeated_bytes._send_stretches(30, 18, parts)([batch]))
    judged = by_task([x for rows in sent for x in repeated_bytes._judge_stretches(parts)(rows)])
    found = pa.Table.from_batches([x for rows in judged for x in repeated_bytes._by_document(rows)]).sort_by("__id")
    asked = pa.table([found["__id"], found["__check"], pa.array(texts).take(found["__id"].combine_chunks()), found["unsure"], found["compared"]], names=list("abcde"))
    tasks = by_task(repeated_bytes._send_windows(30, parts)(asked.combine_chunks().to_batches()))
    sizes = [sum(len(w.as_py()) for x in rows for w in x["windows"]) for rows in tasks]
    assert len(sizes) == parts and max(sizes) < 2 * sum(sizes) / parts


def test_long_texts_are_worked_on_in_pieces(spark, monkeypatch):
    pick = random.Random(4)
    monkeypatch.setattr(textbytes.text_slices, "__defaults__", (256,))
    monkeypatch.setattr(repeated_bytes, "SLICE_BYTES", 256)
    long = "".join(pick.choices("abcdefgh", k=3000))
    data = [long, long[700:1900], "q" + long[100:250], "".join(pick.choices("xyz", k=500))]
    want = expected(data, 30)
    length, found = 30, []
    roller = textbytes.RollingHash()
    import numpy as np

    for text in data:
        raw = np.frombuffer(text.encode(), np.uint8)
        found.append(repeated_bytes._stretches(roller, raw, np.array([0, len(raw)]), length, 18))
    for text, runs in zip(data, found, strict=True):
        starts = np.concatenate([np.arange(a, a + n) for a, n in zip(runs["low"], runs["size"], strict=True)])
        assert starts.tolist() == list(range(len(text) - length + 1))
    assert want[1][1] == 1200


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
