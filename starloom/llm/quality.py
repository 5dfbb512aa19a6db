"""Quality classifier for documents: hashed word n-grams, logistic regression, FTRL updates.

A token is a run of letters and digits, or a run of other visible characters, so markup noise
shows as tokens of its own. Tokens and pairs of neighbouring tokens are hashed into a fixed
number of weights; pairs of equal tokens share one. Training follows the regularised leader (one adaptive rate per weight, with
L1 and L2 terms) over a bounded sample of labelled documents in one task; scoring is a sparse
dot product per document, spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.documents import without
from starloom.llm.textbytes import RollingHash, mix, text_buffer, text_slices

#: Weights, as a power of two.
WEIGHT_BITS = 18

_KIND = np.full(256, 2, np.uint8)  # 0 white space, 1 letters, digits and non-ASCII bytes, 2 other
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _features(roller: RollingHash, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all tokens and token pairs, text by text, and where each text begins."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _KIND[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = kind[1:] != kind[:-1]
    fresh[offsets] = True
    bounds = np.flatnonzero(fresh)
    starts, ends = bounds[:-1], bounds[1:]
    visible = kind[starts] > 0
    starts, ends = starts[visible], ends[visible]
    tokens = roller.spans(roller.prefixes(data), starts, ends)
    first = np.searchsorted(starts, offsets)
    pairs = np.zeros_like(tokens)
    pairs[1:] = tokens[1:] + tokens[:-1] * np.uint64(0x2545F4914F6CDD1D)
    pairs[1:][tokens[1:] == tokens[:-1]] = 0x7654321  # stuttering is one feature, whatever the token
    pairs[first[:-1][first[:-1] < len(pairs)]] = 0x1234567  # a text's first token has no pair before it
    both = np.stack([tokens, mix(pairs)], axis=1).ravel()
    return (both >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), 2 * first


def _scores(roller: RollingHash, weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    features, first = _features(roller, data, offsets)
    sums = np.concatenate(([0.0], np.cumsum(weights[features + 1])))
    n = np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-np.clip(weights[0] + (sums[first[1:]] - sums[first[:-1]]) / np.sqrt(n), -35, 35)))


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int, alpha: float, beta: float, l1: float, l2: float
) -> np.ndarray:
    """Weights (the first is the bias) after FTRL-proximal updates over sparse examples."""
    z, n, w = (np.zeros((1 << WEIGHT_BITS) + 1) for _ in range(3))
    for _ in range(epochs):
        for (at, value), label in zip(examples, labels, strict=True):
            zi, ni = z[at], n[at]
            wi = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            error = 1 / (1 + np.exp(-np.clip(wi @ value, -35, 35))) - label
            gradient = error * value
            more = ni + gradient * gradient
            z[at] = zi + gradient - (np.sqrt(more) - np.sqrt(ni)) / alpha * wi
            n[at] = more
    live = np.abs(z) > l1
    w[live] = (np.sign(z[live]) * l1 - z[live]) / ((beta + np.sqrt(n[live])) / alpha + l2)
    return w


def _fit(epochs: int, alpha: float, beta: float, l1: float, l2: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, examples, labels, ranks = RollingHash(), [], [], []
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in text_slices(offsets):
                features, first = _features(roller, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for low, high in zip(first[:-1], first[1:], strict=True):
                    at, count = np.unique(features[low:high] + 1, return_counts=True)
                    value = np.concatenate(([1.0], count / np.sqrt(max(high - low, 1)))).astype(np.float32)
                    examples.append((np.concatenate(([0], at)).astype(np.int32), value))
            labels.append(batch.column(1).to_numpy(zero_copy_only=False))
            ranks.append(batch.column(2).to_numpy(zero_copy_only=False))
        if examples:
            order = np.argsort(np.concatenate(ranks), kind="stable")
            label = np.concatenate(labels)[order]
            weights = follow_the_leader([examples[i] for i in order], label, epochs, alpha, beta, l1, l2)
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    return run


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> np.ndarray:
    """Fit the weights on about ``sample_rows`` labelled documents, chosen by a hash of their id.

    Labels without id or value are left out, as are labels of unknown documents; an id with two
    labels takes the lower one. Without any labelled document all weights are zero, which scores
    every text 0.5.
    """
    marked = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("__id"))
        .agg(F.min(label_column).cast("double").alias("__label"))
    )
    share = min(1.0, sample_rows / max(marked.count(), 1))
    sample = marked.withColumn("__rank", F.xxhash64("__id", F.lit(17))).where(
        F.pmod("__rank", F.lit(1_000_003)) < F.lit(int(share * 1_000_003))
    )
    texts = docs.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text"))
    # the sample's ids are few by construction, so they go to the documents, not the reverse
    chosen = texts.join(F.broadcast(sample), "__id").select("__text", "__label", "__rank")
    fitted = chosen.repartition(1).mapInArrow(_fit(epochs, alpha, beta, l1, l2), "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good; null texts score as empty ones."""
    docs = without(docs, score_column)
    text_index = docs.columns.index(text_column)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())])
    names = to_arrow_schema(schema).names
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = RollingHash()
        for batch in batches:
            data, offsets = text_buffer(batch.column(text_index))
            scores = [
                _scores(roller, shared.value, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for a, b in text_slices(offsets)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=names)

    return docs.mapInArrow(run, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents whose labels are never learnt from; null ids are not in it."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def trained_on_labels(spark: SparkSession, sf_dir: str) -> np.ndarray:
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return train_quality(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, trained_on_labels(spark, sf_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
