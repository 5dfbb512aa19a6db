"""The sales cube's aggregate, kept up to date without rebuilding it.

Each load adds its sales to the stored sums of the dates that it touches and writes these dates
anew, under a version of its own; all others stay as they are. A small manifest entry then
publishes the dates together, and names the load, so that a load that ran before counts no sale
twice and one that stopped halfway changed nothing. One job at a time may add a load.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.measures import SUMMED_MEASURES, resum_measures, single_measures
from starloom.plans.cube import CUBE_GRAIN

_MANIFEST = "version long, load string, folder string, dates array<int>"
_AGGREGATE = ", ".join(
    [*(f"{key} int" for key in CUBE_GRAIN), *(f"{name} {kind}" for name, _, kind in SUMMED_MEASURES), "fact_count bigint", "version bigint"]
)


class StoredCube:
    """The nine measures per date, product, customer and channel key, in one folder per load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _loads(self) -> DataFrame:
        try:
            return self.spark.read.schema(_MANIFEST).json(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _MANIFEST)

    def _current(self) -> DataFrame:
        """The version, and its folder, in which each stored date counts."""
        dates = self._loads().select(F.explode("dates").alias("date_key"), "version", "folder")
        return dates.groupBy("date_key").agg(F.max(F.struct("version", "folder")).alias("latest")).select("date_key", "latest.*")

    def versions(self) -> dict[int, int]:
        """The version of each stored date, at most one entry for a day of the calendar."""
        return {r["date_key"]: r["version"] for r in self._current().collect()}

    def read(self, dates: Sequence[int] | None = None) -> DataFrame:
        """The stored sums, of all dates or of some."""
        current = self._current()
        if dates is not None:
            current = current.where(F.col("date_key").isin(list(dates)))
        folders = [f"{self.root}/{r[0]}" for r in current.select("folder").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], _AGGREGATE).drop("version")
        stored = self.spark.read.schema(_AGGREGATE).parquet(*folders)
        # one small row for each day of the calendar
        return stored.join(F.broadcast(current.drop("folder")), ["date_key", "version"]).drop("version")

    def add(self, facts: DataFrame, load: str) -> None:
        """Add a load's facts, all of which have a date; a load of that name is added only once."""
        loads = self._loads()
        if not loads.where(F.col("load") == load).isEmpty():
            return
        dates = sorted(r[0] for r in facts.select("date_key").distinct().collect())
        if not dates:
            return
        version, folder = 1 + (loads.agg(F.max("version")).first()[0] or 0), f"load-{uuid.uuid4().hex}"
        # one shuffle brings each cell's rows together and sorts the cells, so that later reads of some
        # dates skip most of a file
        both = self.read(dates).unionByName(single_measures(facts, CUBE_GRAIN)).repartitionByRange(*CUBE_GRAIN)
        summed = both.groupBy(*CUBE_GRAIN).agg(*resum_measures()).withColumn("version", F.lit(version).cast("long"))
        summed.sortWithinPartitions(*CUBE_GRAIN).write.parquet(f"{self.root}/{folder}")
        entry = self.spark.createDataFrame([(version, load, folder, dates)], _MANIFEST)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/manifest")
