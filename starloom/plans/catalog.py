"""The title catalogue job: clean the catalogue into a title fact, build its type and rating
dimensions, and compute the dashboard's cards, trends and shares.

Counts are distinct title ids, because a title can appear on several catalogue rows. A
selection on a dimension filters the fact through a semi-join, never the reverse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.parsing import movie_minutes, parse_integer, show_seasons
from starloom.functions.text import normalize_text, standardize_code
from starloom.operators.lookup import filter_by_dimension
from starloom.schemas import TITLE_FILE_COLUMNS
from starloom.session import new_work_dir
from starloom.sources.files import scan_csv

TITLE_TABLE = "catalog_titles"


def read_title_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue CSV, all fields as text; quoted commas stay inside their field and
    an empty field is NULL. A missing file raises an error."""
    raw = scan_csv(spark, path, TITLE_FILE_COLUMNS)
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in TITLE_FILE_COLUMNS])


def read_title_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue stored as a Parquet table of text."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{TITLE_TABLE}.parquet")
    return raw.select(*[F.col(c).cast("string") for c in TITLE_FILE_COLUMNS])


def clean_titles(raw: DataFrame) -> DataFrame:
    """The title fact: every catalogue row kept, names and countries normalised, the year as
    an integer, ratings standardised and the mixed duration split into minutes and seasons."""
    return raw.select(
        "title_id",
        "title_type",
        normalize_text("name", missing=None).alias("name"),
        normalize_text("country", missing=None).alias("country"),
        parse_integer("year").alias("year"),
        standardize_code("rating").alias("rating"),
        movie_minutes("title_type", "duration").alias("minutes"),
        show_seasons("title_type", "duration").alias("seasons"),
    )


def title_types(raw: DataFrame) -> DataFrame:
    """The title type dimension: each distinct non-null format, exact text."""
    return raw.where(F.col("title_type").isNotNull()).select("title_type").distinct()


def ratings(raw: DataFrame) -> DataFrame:
    """The rating dimension: each distinct non-null standardised rating."""
    rating = standardize_code("rating").alias("rating")
    return raw.select(rating).where(F.col("rating").isNotNull()).distinct()


def distinct_titles(fact: DataFrame) -> DataFrame:
    """One row: the number of distinct title ids."""
    return fact.agg(F.count_distinct("title_id").cast("bigint").alias("titles"))


def titles_per(fact: DataFrame, column: str) -> DataFrame:
    """Distinct title ids per value of ``column`` (NULL is one group)."""
    return fact.groupBy(column).agg(F.count_distinct("title_id").cast("bigint").alias("titles"))


def share_per(fact: DataFrame, column: str) -> DataFrame:
    """Distinct titles per value of ``column`` and each group's share of the sum over groups.

    The denominator is a scalar subquery over the grouped rows, so no cross join is needed.
    """
    counts = titles_per(fact, column)
    total = counts.select(F.sum("titles")).scalar()
    return counts.select(column, "titles", (F.col("titles") / total).cast("double").alias("share"))


def select_types(fact: DataFrame, types_dim: DataFrame, selected: Sequence[str]) -> DataFrame:
    """Fact rows whose type is a selected member of the type dimension; no selection keeps all."""
    if not selected:
        return fact
    return filter_by_dimension(fact, types_dim, "title_type", F.col("title_type").isin(list(selected)))


def titles_per_member(fact: DataFrame, dim: DataFrame, column: str) -> DataFrame:
    """Distinct titles for each member of a dimension, counting fact rows with that exact value."""
    counts = titles_per(fact.where(F.col(column).isNotNull()), column)
    return dim.join(counts, column, "left").select(
        column, F.coalesce(F.col("titles"), F.lit(0)).cast("bigint").alias("titles")
    )


def catalog_versions(raw: DataFrame) -> DataFrame:
    """Title ids on more than one catalogue row, with the number of distinct row versions."""
    return (
        raw.where(F.col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_distinct(F.struct(*TITLE_FILE_COLUMNS)).cast("bigint").alias("versions"),
        )
        .where(F.col("row_count") > 1)
    )


def title_credits(raw: DataFrame) -> DataFrame:
    """One row per name that a catalogue row credits: title_id, year, role and person.

    Directors and cast are lists of names with commas between; blank names are dropped.
    """
    lists = raw.select("title_id", parse_integer("year").alias("year"), "director", F.col("cast_members").alias("actor"))
    names = lists.unpivot(["title_id", "year"], ["director", "actor"], "role", "names")
    people = names.select("title_id", "year", "role", F.explode(F.split("names", ",")).alias("person"))
    return people.withColumn("person", normalize_text("person", missing=None)).where(F.col("person") != "")


def people_of(credits: DataFrame) -> DataFrame:
    """One row per person with the distinct titles directed, acted in and either, and active years.

    Credits are reduced to one row per person and title first, so a name on very many rows is
    counted by many tasks.
    """
    per_title = credits.groupBy("person", "title_id").agg(
        F.max((F.col("role") == "director").cast("int")).alias("directed"),
        F.max((F.col("role") == "actor").cast("int")).alias("acted"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per_title.groupBy("person").agg(
        F.sum("directed").alias("titles_directed"),
        F.sum("acted").alias("titles_acted"),
        F.count("title_id").alias("titles"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


# Jobs over a folder of source tables ----------------------------------------------------


def clean_title_catalog(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Clean the catalogue, write the title fact and its two dimensions, return the fact.

    Tables go to ``output_root`` (``titles``, ``dim_title_type``, ``dim_rating``), replacing
    earlier content; a fresh folder under ``spark.checkpoint.dir`` is used when none is given.
    """
    root = (output_root or new_work_dir(spark, "catalog")).rstrip("/")
    raw = read_title_table(spark, source_dir)
    fact = clean_titles(raw)
    fact.write.mode("overwrite").parquet(f"{root}/titles")
    title_types(raw).write.mode("overwrite").parquet(f"{root}/dim_title_type")
    ratings(raw).write.mode("overwrite").parquet(f"{root}/dim_rating")
    return spark.read.schema(fact.schema).parquet(f"{root}/titles")


def dim_title_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct title formats."""
    return title_types(read_title_table(spark, source_dir))


def dim_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct standardised age ratings."""
    return ratings(read_title_table(spark, source_dir))


def count_distinct_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline card: distinct titles in the catalogue."""
    return distinct_titles(clean_titles(read_title_table(spark, source_dir)))


def approx_distinct_titles(spark: SparkSession, source_dir: str, rsd: float = 0.013) -> DataFrame:
    """Estimated distinct titles (HyperLogLog++); only small sketches are shuffled."""
    raw = read_title_table(spark, source_dir)
    return raw.agg(F.approx_count_distinct("title_id", rsd).cast("double").alias("titles_estimate"))


def titles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct titles per release year."""
    return titles_per(clean_titles(read_title_table(spark, source_dir)), "year")


def title_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct titles per country and each country's share."""
    return share_per(clean_titles(read_title_table(spark, source_dir)), "country")


def titles_by_year_for_type(spark: SparkSession, source_dir: str, types: Sequence[str] = ("Movie",)) -> DataFrame:
    """Distinct titles per year for the selected title types."""
    raw = read_title_table(spark, source_dir)
    return titles_per(select_types(clean_titles(raw), title_types(raw), types), "year")


def title_share_by_country_for_type(
    spark: SparkSession, source_dir: str, types: Sequence[str] = ("TV Show",)
) -> DataFrame:
    """Distinct titles and shares per country within the selected title types."""
    raw = read_title_table(spark, source_dir)
    return share_per(select_types(clean_titles(raw), title_types(raw), types), "country")


def titles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct titles for each title type."""
    raw = read_title_table(spark, source_dir)
    return titles_per_member(clean_titles(raw), title_types(raw), "title_type")


def titles_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct titles for each standardised rating."""
    raw = read_title_table(spark, source_dir)
    return titles_per_member(clean_titles(raw), ratings(raw), "rating")


def duplicate_title_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title ids on several catalogue rows and how many versions they have."""
    return catalog_versions(read_title_table(spark, source_dir))


def catalog_people(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the distinct credits (``credits``) and the person dimension (``dim_person``); return the latter.

    Replaces earlier content of both.
    """
    root = (output_root or new_work_dir(spark, "catalog_people")).rstrip("/")
    credits = title_credits(read_title_table(spark, source_dir))
    credits.select("title_id", "person", "role").distinct().write.mode("overwrite").parquet(f"{root}/credits")
    people_of(credits).write.mode("overwrite").parquet(f"{root}/dim_person")
    return spark.read.parquet(f"{root}/dim_person")
