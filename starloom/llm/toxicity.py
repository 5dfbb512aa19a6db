"""Toxicity of documents: a factorization machine over hashed terms.

A term is a word (a run of letters and digits, lower case) or its first four or six bytes, which
stand for the stem of an inflected word. Besides a weight, every term has a short vector of
factors; the product of two terms' factors is the weight of their meeting in one text, so an
insult next to a group's name can count for more, and a word quoted harmlessly for less, than
the terms alone. A term counts by how often it stands in the text, over the root of the text's
number of terms, so long texts are neither diluted nor suspect by length.

The machine is trained on a bounded sample of labelled documents in one task, with the terms whose
odds clearly differ between toxic and other texts; scoring is spread over the cluster and takes
whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.documents import without
from starloom.llm.textbytes import RollingHash, run_starts, text_buffer, text_slices

#: Number of terms told apart, as a power of two.
TERM_BITS = 18
#: Factors of a term.
FACTORS = 4
_STEMS = (4, 6)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class Machine:
    """Bias, weights by term, and factors by term."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class Terms:
    """Distinct terms of several texts end to end: number and value of each, and where texts begin."""

    at: np.ndarray
    value: np.ndarray
    first: np.ndarray


def terms_of(roller: RollingHash, data: np.ndarray, offsets: np.ndarray) -> Terms:
    """Terms of texts that lie end to end in ``data``, in lower case."""
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = _LETTER[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | fresh))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | fresh))
    text = np.searchsorted(offsets, starts, "right") - 1
    prefixes, hashes, owners = roller.prefixes(data), [], []
    for size in (None, *_STEMS):
        long = slice(None) if size is None else ends - starts > size
        stop = ends if size is None else starts + size
        hashes.append(roller.spans(prefixes, starts[long], stop[long]) >> np.uint64(64 - TERM_BITS))
        owners.append(text[long])
    keys = np.concatenate(owners) << TERM_BITS | np.concatenate(hashes).astype(np.int64)
    keys.sort()
    runs = run_starts(keys)
    first = np.searchsorted(keys[runs], np.arange(len(offsets)) << TERM_BITS)
    total = np.diff(np.append(runs, len(keys))[first])
    count = np.diff(np.append(runs, len(keys)))
    value = count / np.sqrt(np.repeat(total, np.diff(first)))
    return Terms((keys[runs] & ((1 << TERM_BITS) - 1)).astype(np.int32), value.astype(np.float32), first)


def score_terms(machine: Machine, terms: Terms) -> np.ndarray:
    """Probability that each text is toxic; a text without terms scores by the bias alone."""
    filled = np.flatnonzero(np.diff(terms.first))
    sums = np.full(len(terms.first) - 1, machine.bias)
    if len(filled):
        begin = terms.first[filled]
        shares = machine.factors[terms.at] * terms.value[:, None]
        met = np.add.reduceat(shares, begin, axis=0) ** 2 - np.add.reduceat(shares**2, begin, axis=0)
        sums[filled] += np.add.reduceat(machine.weights[terms.at] * terms.value, begin) + met.sum(axis=1) / 2
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def telling_terms(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, least: float) -> np.ndarray:
    """Log odds of every term between toxic and other texts, or 0 where they are less than
    ``least`` standard errors from even."""
    counts = []
    for label in (True, False):
        found = [at for (at, _), toxic in zip(examples, labels > 0, strict=True) if toxic == label]
        held = np.bincount(np.concatenate([np.zeros(0, np.int64), *found]), minlength=1 << TERM_BITS) + 0.5
        counts.append((held, len(found) + 1))
    (toxic, n_toxic), (other, n_other) = counts
    odds = np.log(toxic / n_toxic) - np.log(other / n_other)
    return np.where(np.abs(odds) >= least * np.sqrt(1 / toxic + 1 / other), odds, 0)


def fit_machine(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int, rate: float, l2: float, least_odds: float
) -> Machine:
    """Train on sparse examples, one at a time, with a step size of its own for every parameter.

    Only telling terms take part, and count by their log odds. ``l2`` draws parameters to zero.
    """
    size = 1 << TERM_BITS
    odds = np.abs(telling_terms(examples, labels, least_odds))
    told = [(at[odds[at] > 0], (value * odds[at])[odds[at] > 0]) for at, value in examples]
    weights, weight_steps = np.zeros(size), np.ones(size)
    factors, factor_steps = np.random.default_rng(5).normal(0, 0.05, (size, FACTORS)), np.ones((size, FACTORS))
    bias, bias_steps = 0.0, 1.0
    for _ in range(epochs):
        for (at, value), label in zip(told, labels, strict=True):
            own, w = factors[at], weights[at]
            shares = own * value[:, None]
            total = shares.sum(axis=0)
            meeting = (total @ total - (shares**2).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(bias + w @ value + meeting, -35, 35))) - label
            bias_steps += error * error
            bias -= rate * error / np.sqrt(bias_steps)
            slope = error * value + l2 * w
            weight_steps[at] += slope**2
            weights[at] = w - rate * slope / np.sqrt(weight_steps[at])
            slopes = error * value[:, None] * (total - shares) + l2 * own
            factor_steps[at] += slopes**2
            factors[at] = own - rate * slopes / np.sqrt(factor_steps[at])
    return Machine(bias, (weights * odds).astype(np.float32), (factors * odds[:, None]).astype(np.float32))


def _fit(epochs: int, rate: float, l2: float, least_odds: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, examples, labels, ranks = RollingHash(), [], [], []
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in text_slices(offsets):
                terms = terms_of(roller, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                examples += [(terms.at[i:j], terms.value[i:j]) for i, j in zip(terms.first[:-1], terms.first[1:], strict=True)]
            labels.append(batch.column(1).to_numpy(zero_copy_only=False))
            ranks.append(batch.column(2).to_numpy(zero_copy_only=False))
        if examples:
            order = np.argsort(np.concatenate(ranks), kind="stable")
            fitted = fit_machine([examples[i] for i in order], np.concatenate(labels)[order], epochs, rate, l2, least_odds)
            parts = [pa.array([x]) for x in (fitted.bias, fitted.weights.tobytes(), fitted.factors.tobytes())]
            yield pa.RecordBatch.from_arrays(parts, names=["bias", "weights", "factors"])

    return run


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    epochs: int = 8,
    rate: float = 0.5,
    l2: float = 1e-4,
    least_odds: float = 2.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Machine:
    """Fit the machine on about ``sample_rows`` labelled documents, chosen by a hash of their id.

    Labels without id or value are left out, as are labels of unknown documents; an id with two
    labels takes the higher one. Without any labelled document every text scores 0.5.
    """
    marked = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("__id"))
        .agg(F.max(label_column).cast("double").alias("__label"))
    )
    share = min(1.0, sample_rows / max(marked.count(), 1))
    sample = marked.withColumn("__rank", F.xxhash64("__id", F.lit(29))).where(
        F.pmod("__rank", F.lit(1_000_003)) < F.lit(int(share * 1_000_003))
    )
    texts = docs.select(F.col(id_column).alias("__id"), F.lower(text_column).alias("__text"))
    # the sample's ids are few by construction, so they go to the documents, not the reverse
    chosen = texts.join(F.broadcast(sample), "__id").select("__text", "__label", "__rank")
    learn = _fit(epochs, rate, l2, least_odds)
    fitted = chosen.repartition(1).mapInArrow(learn, "bias double, weights binary, factors binary").collect()
    if not fitted:
        return Machine(0.0, np.zeros(1 << TERM_BITS, np.float32), np.zeros((1 << TERM_BITS, FACTORS), np.float32))
    weights, factors = (np.frombuffer(x, np.float32) for x in (fitted[0].weights, fitted[0].factors))
    return Machine(fitted[0].bias, weights, factors.reshape(-1, FACTORS))


def score_toxicity(docs: DataFrame, machine: Machine, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic; null texts score as empty ones.

    A column named like the added one is replaced.
    """
    docs = without(docs, score_column)
    lowered = docs.withColumn("__lower_text", F.lower(text_column))
    schema = T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())])
    names = to_arrow_schema(schema).names
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = RollingHash()
        for batch in batches:
            *columns, text = batch.columns
            data, offsets = text_buffer(text)
            scores = [np.zeros(0)]
            for a, b in text_slices(offsets):
                terms = terms_of(roller, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                scores.append(score_terms(shared.value, terms))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], names=names)

    return lowered.mapInArrow(run, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed third of the documents whose labels are never learnt from; null ids are not in it."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out third."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    return score_toxicity(docs, train_toxicity(docs, labels.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
