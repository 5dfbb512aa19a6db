"""Mixing sources of documents to target weights, with a limit on repetition.

Targets are found by capped water-filling: every source gets words in proportion to its weight;
a source that would be repeated more than ``max_epochs`` times is clamped there, and the excess is
shared among the rest in proportion until all fit. A source is then taken in whole repetitions,
and its remaining fraction in a seeded order of its documents up to the target, so that the
words taken meet the target exactly; the one document at the border is taken in part.
``repeat_documents`` never cuts a text: it takes that document whole or leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.documents import without
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.lookup import broadcast_if_small
from starloom.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"

#: Slices of a source's seeded order. Sums per slice find the border, and only the documents of
#: the slice at the border are sorted.
_SLICES = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_filling(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (columns ``weight`` and ``source_size``) with the ``target`` of each.

    Targets add up to the total size if the caps allow it. Every round is one aggregate over the
    sources; only its sums reach the driver.
    """
    cap, level = F.col("source_size") * F.lit(float(max_epochs)), 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        higher = (total - taken) / weight if weight else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = higher


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken`` (words to take).

    ``weights`` holds one row per source (``source``, ``weight``); a null source is a source like
    any other, and one without a weight is not taken. ``taken`` div ``size`` is the number of
    whole repetitions of a document, the remainder the words of one more. Texts without words
    take none. The choice depends on the ids and the seed alone, so a rerun agrees. Columns of
    ``docs`` named like the added ones are replaced.
    """
    shared_dir(docs.sparkSession)
    docs = without(docs, "size", "source_size", "target", "taken")
    order = F.xxhash64(F.col(f"`{id_column}`"), F.lit(seed))
    sized = docs.withColumns({"size": word_count(F.col(f"`{text_column}`")), "__slice": F.pmod(order, F.lit(_SLICES))})
    source = F.col(f"`{source_column}`")
    slices = sized.groupBy(source.alias("__source"), "__slice").agg(F.sum("size").alias("words")).checkpoint()

    weights = weights.select(F.col("source").alias("__weighed"), F.col("weight").cast("double"))
    totals = slices.groupBy("__source").agg(F.sum("words").alias("source_size"))
    sources = totals.join(weights, F.col("__source").eqNullSafe(F.col("__weighed")), "left")
    sources = sources.select("__source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")).checkpoint()
    targets = water_filling(sources, max_epochs)
    epochs = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0) + 1e-12)
    targets = targets.withColumn("__whole", epochs).withColumn(
        "__rest", F.round(F.col("target") - F.col("__whole") * F.col("source_size")).cast("long")
    )

    # the slice in which the words of the last, partial repetition run out
    before = F.sum("words").over(Window.partitionBy("__source").orderBy("__slice")) - F.col("words")
    border = (
        slices.withColumn("before", before)
        .withColumnsRenamed({"__source": "__of"})
        .join(broadcast_if_small(targets, bounded_by=sources), F.col("__of").eqNullSafe(F.col("__source")))
        .where((F.col("before") <= F.col("__rest")) & (F.col("__rest") < F.col("before") + F.col("words")))
        .select(F.col("__source").alias("__of"), F.col("__slice").alias("__border"), F.col("before").alias("__before"))
    )
    plan = targets.join(border, F.col("__source").eqNullSafe(F.col("__of")), "left").drop("__of", "weight").checkpoint()

    planned = sized.join(broadcast_if_small(plan), source.eqNullSafe(F.col("__source")), "left")
    at_border = F.coalesce(F.col("__slice") == F.col("__border"), F.lit(False))
    position = Window.partitionBy("__source").orderBy(order, f"`{id_column}`", f"`{text_column}`")
    used = F.sum("size").over(position.rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("__rest") - F.col("__before") - F.coalesce(used, F.lit(0))
    partly = planned.where(at_border).withColumn("__more", F.greatest(F.lit(0), F.least("size", left)))
    whole = F.when(F.col("__slice") < F.coalesce("__border", F.lit(_SLICES if max_epochs else 0)), F.col("size")).otherwise(0)
    clear = planned.where(~at_border).withColumn("__more", F.when(F.col("__rest") > 0, whole).otherwise(0))
    return clear.union(partly).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        "size",
        "source_size",
        "target",
        (F.col("__whole") * F.col("size") + F.col("__more")).cast("long").alias("taken"),
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per repetition that ``mix_sources`` decided on, without its columns.

    Texts stay whole: a repetition in part counts as a whole one if more than half of its words
    were to be taken, and is left out otherwise, whichever is nearer to the target.
    """
    names = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    size = F.greatest(F.col("size"), F.lit(1))
    times = (F.col("taken") / size).cast("int") + (F.col("taken") % size * 2 > size).cast("int")
    return mixed.select("*", F.explode(F.array_repeat(F.lit(0), times)).alias("__time")).select([F.col(f"`{c}`") for c in names])


def rotating_weights(docs: DataFrame, source_column: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources in the order of their names, null last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    ranked = assign_surrogate_keys(sources, [F.col("source").isNull(), "source"], "rank", "long")
    return ranked.select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs, rotating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")
