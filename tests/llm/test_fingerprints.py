"""Order MinHash: edits lower the likeness, and so does moving text around."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.llm.fingerprints import likeness, with_fingerprint


def likenesses(spark, pairs: list[tuple]) -> list[float]:
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y")
    return [r.likeness for r in df.select("i", likeness(F.col("x"), F.col("y")).alias("likeness")).orderBy("i").collect()]


def test_likeness_follows_edits_and_order(spark):
    pick = random.Random(9)
    words = [f"w{pick.randrange(900)}" for _ in range(1500)]
    little, much = list(words), list(words)
    for i in pick.sample(range(1500), 15):
        little[i] = "new"
    for i in pick.sample(range(1500), 300):
        much[i] = "new"
    blocks = [words[i : i + 50] for i in range(0, 1500, 50)]
    pick.shuffle(blocks)
    moved = [w for b in blocks for w in b]
    other = [f"v{i}" for i in range(800)]
    text = " ".join(words)
    same, few, many, shuffled, none = likenesses(spark, [(text, " ".join(x)) for x in (words, little, much, moved, other)])
    assert same == 1 and none == 0
    assert same > few > many and few > shuffled
    assert few > 0.75 and shuffled < 0.75


def test_odd_texts(spark):
    pairs = [("", ""), ("", "a"), ("a", "a"), ("a b", " a\tb\n"), ("x " * 40_000, "x " * 40_000), ("no no no no no", "no no no no no no no")]
    found = likenesses(spark, pairs)
    assert found[0] == found[2] == found[3] == found[4] == 1 and found[1] == 0 and 0 < found[5] < 1
