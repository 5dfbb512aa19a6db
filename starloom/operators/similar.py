"""Pairs of texts that differ by a few typing errors, found without comparing all pairs.

Up to three edits leave one half of a text with at most one. Such halves become equal once the
right character is taken out of each, so texts meet by what is left of their halves: long strings
that few others share. Longer texts allow more edits and meet by their rarest grams instead: each
edit destroys as many grams as a gram has characters, so one of the few rarest survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_dir

#: With so many edits, one half of a text may have two.
_MANY_EDITS = 4
#: Longer grams are hardly rarer, but each edit destroys more of them.
_LONGEST_GRAM = 12
#: With a greater share, short texts could lose all their grams.
MOST_EDITS_SHARE = 0.15


def _edits(size: Column, share: float) -> Column:
    return F.floor(size * F.lit(share) + 1e-9).cast("int")


def _by_halves(texts: DataFrame, edits_share: float) -> DataFrame:
    """``group``, ``text`` and ``key``: texts that at most three edits separate share a key."""

    def piece(longer: Column) -> Column:
        # one edit may be anywhere, two or three leave one to a half; even sizes make fewer kinds
        edits = _edits(longer, edits_share)
        ends = F.when(edits > 1, 2).otherwise(1)
        size = (F.floor((longer - edits) / (ends * 2)) * 2).cast("int")
        return F.when(edits.between(1, _MANY_EDITS - 1), F.struct(ends.alias("ends"), size.alias("size")))

    size = F.char_length("text")
    pieces = F.array_distinct(F.transform(F.sequence(size, size + F.col("most")), piece))
    cut = texts.select("group", "text", F.explode(F.array_compact(pieces)).alias("piece"))
    cut = cut.select("group", "text", "piece", F.explode(F.sequence(F.lit(1), F.col("piece.ends"))).alias("end"))
    part = F.when(F.col("end") == 1, F.left("text", F.col("piece.size"))).otherwise(F.right("text", F.col("piece.size")))
    cut = cut.select("group", "text", "end", part.alias("part"), F.explode(F.sequence(F.lit(1), F.col("piece.size"))).alias("at"))
    left = F.concat(F.left("part", F.col("at") - 1), F.substring("part", F.col("at") + 1, F.char_length("part")))
    return cut.select("group", "text", F.xxhash64("end", left).alias("key"))


def _by_rare_grams(texts: DataFrame, edits_share: float) -> DataFrame:
    """``group``, ``text`` and ``key``: texts that four or more edits separate share a key."""
    # the shortest text with so many edits keeps a gram of this length
    gram = int(min(_LONGEST_GRAM, _MANY_EDITS * (1 / edits_share - 1) / (_MANY_EDITS + 1) + 1e-9))
    long = texts.where(F.col("most") >= _MANY_EDITS)
    at = F.explode(F.sequence(F.lit(1), F.char_length("text") - (gram - 1)))
    grams = long.select("group", "text", (F.col("most") * gram + 1).alias("needed"), at.alias("at"))
    grams = grams.select("group", "text", "needed", F.substring("text", F.col("at"), F.lit(gram)).alias("gram"))
    # repeats of a gram in a text are told apart by their number
    grams = grams.groupBy("group", "text", "needed", "gram").agg(F.count(F.lit(1)).alias("times"))
    grams = grams.withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).drop("times").checkpoint()
    frequency = grams.groupBy("gram", "nth").agg(F.count(F.lit(1)).alias("texts"))
    place = F.row_number().over(Window.partitionBy("group", "text").orderBy("texts", "gram", "nth"))
    rare = grams.join(frequency, ["gram", "nth"]).withColumn("place", place).where("place <= needed")
    return rare.select("group", "text", F.xxhash64("gram", "nth").alias("key"))


def text_keys(texts: DataFrame, group: str, text: str, edits_share: float = 0.1) -> list[DataFrame]:
    """``group``, ``text`` and ``key``, for short and for long texts: similar texts share a key in one of them."""
    spark = texts.sparkSession
    shared_dir(spark)
    known = texts.select(F.col(group).alias("group"), F.col(text).alias("text"))
    # few bytes become many keys, so the texts are spread over all tasks
    known = known.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "group", "text").distinct()
    # a partner may be longer, and then allows more edits
    most = _edits(F.char_length("text"), edits_share / (1 - edits_share))
    known = known.withColumn("most", most).where(F.col("group").isNotNull() & (F.col("most") > 0)).checkpoint()
    halves = _by_halves(known, edits_share)
    return [halves, _by_rare_grams(known, edits_share)] if edits_share else [halves]


def similar_texts(texts: DataFrame, group: str, text: str, edits_share: float = 0.1) -> DataFrame:
    """Pairs ``a`` < ``b`` of different texts of one group that few edits separate.

    An edit inserts, deletes or replaces a character, and at most ``edits_share`` of the longer
    text's characters may be edited. Nulls are similar to nothing.
    """
    if not 0 <= edits_share <= MOST_EDITS_SHARE:
        raise ValueError(f"edits_share must lie between 0 and {MOST_EDITS_SHARE}")
    allowed = _edits(F.greatest(F.char_length("a"), F.char_length("b")), edits_share)
    found = None
    for keys in text_keys(texts, group, text, edits_share):
        others = keys.withColumnRenamed("text", "b").hint("merge")
        met = keys.withColumnRenamed("text", "a").join(others, ["group", "key"]).where("a < b").withColumn("allowed", allowed)
        # the search for edits stops at the allowed number and then gives -1
        near = met.where("levenshtein(a, b, allowed) >= 0").select("group", "a", "b")
        found = near if found is None else found.union(near)
    return found.distinct()
