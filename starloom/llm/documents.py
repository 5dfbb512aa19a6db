"""Identity of corpus rows, shared by the operators that send findings back to their documents.

A document is known by its id and a checksum of its text, so repeated ids with different texts
stay apart, and exact repeats of a whole row share one (equal) finding. A null id counts as
smaller than every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID = -(2**63)


def row_id(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID))


def text_check(text_column: str) -> Column:
    return F.hash(F.coalesce(F.col(text_column), F.lit("")))


def identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only ``__id``, ``__check`` and ``__text`` of every row."""
    return docs.select(
        row_id(id_column).alias("__id"), text_check(text_column).alias("__check"), F.col(text_column).alias("__text")
    )


def without(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without columns that an operator is about to add under the same name."""
    taken = {n.lower() for n in names}
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])


def task_count(docs: DataFrame) -> int:
    """Partitions to deal shuffled work to: the session's ``spark.sql.shuffle.partitions``."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
