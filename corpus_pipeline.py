"""Preparation of a text corpus for training, stage by stage.

Every stage takes the documents that the one before it kept. ``run`` writes each stage's result as
Parquet to the shared folder of the session and reads it again for the next, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.mixing import mix_sources, repeat_documents, rotating_weights
from starloom.llm.pieces import encode_pieces, load_pieces, model_file
from starloom.llm.quality import held_out, score_quality, train_quality
from starloom.llm.repeated_windows import remove_repeated_windows
from starloom.llm.simhash import drop_near_duplicates
from starloom.session import new_work_dir

QUALITY_THRESHOLD = 0.7


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    scored = score_quality(docs, train_quality(docs, labels), score_column="__score")
    return scored.where(F.col("__score") >= QUALITY_THRESHOLD).drop("__score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return _measured(remove_repeated_windows(docs).select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return _measured(repeat_documents(mix_sources(docs, rotating_weights(docs))))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece ids of their texts."""
    return encode_pieces(docs, load_pieces(model_file()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing sources", mix_to_weights),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of source tables."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
