"""Alignment of two tokenizers: which tokens of a byte-level and of a SentencePiece vocabulary
cover the same bytes of a text.

Each text is encoded by both, with a space put before it. Per batch and keyed by document, an as-of
merge finds for each token's start the token of the other side that covers it; done in both
directions, that gives all overlapping pairs. Where tokens of both sides begin together, a new
group begins, so groups are the shortest stretches that both sides cut alike.

A corpus repeats its words, so a task encodes each word once. Words are cut only between a visible
ASCII character and a space, where neither vocabulary lets a token reach across.

How often two tokens overlap in the whole corpus is counted by Spark. The counts return to the
documents in portions of bounded size.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.documents import without
from starloom.llm.pieces import model_file
from starloom.llm.textbytes import RollingHash, run_starts, text_buffer, text_slices
from starloom.session import new_work_dir

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_TOKENS = 1 << 16
_WORDS_KEPT = 1_000_000
_LINKS_AT_ONCE = 1 << 20
_ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "links": "binary"}


@dataclass(frozen=True)
class Vocabularies:
    """Contents of a byte-level vocabulary (A: id by bytes) and of a SentencePiece model (B)."""

    ranks: dict[bytes, int]
    model: bytes


def load_vocabularies(ranks_file: str, piece_file: str) -> Vocabularies:
    """Read a file of ranks (base64 token and id on each line) and a SentencePiece model."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    with open(piece_file, "rb") as model:
        return Vocabularies(ranks, model.read())


@dataclass(frozen=True)
class Side:
    """Tokens of many words end to end: where each word's begin, how many it has, and their ids."""

    first: np.ndarray
    size: np.ndarray
    ids: np.ndarray

    def and_more(self, paths: list[list[int]]) -> Side:
        size = np.array([len(p) for p in paths], np.int64)
        first = len(self.ids) + np.cumsum(size) - size
        ids = np.array([i for p in paths for i in p], np.int64)
        return Side(*map(np.concatenate, ((self.first, first), (self.size, size), (self.ids, ids))))

    def of_words(self, words: np.ndarray) -> np.ndarray:
        size = self.size[words]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.first[words] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


_NO_WORDS = Side(*np.zeros((3, 0), np.int64))


class WordTokens:
    """Encodes words with both tokenizers and remembers up to a million of them."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self._a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabularies.ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._contents = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self._space = [self._b.piece_to_id("▁")]
        self.length_b = np.array([len(c) for c in self._contents])
        self.length_a = np.zeros(max(vocabularies.ranks.values()) + 1, np.int64)
        self.length_a[list(vocabularies.ranks.values())] = [len(token) for token in vocabularies.ranks]
        if max(len(self.length_a), len(self.length_b)) > _MOST_TOKENS:
            raise ValueError(f"a vocabulary has more than {_MOST_TOKENS} tokens")
        self.names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(_MOST_TOKENS)], pa.large_string())
        self._roller = RollingHash()
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self.a = self.b = _NO_WORDS
        self.exact = np.zeros(0, bool)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every word of the texts, each with a space before it, and the words before
        each text. Empty texts have none."""
        filled = np.flatnonzero(np.diff(offsets))
        text = np.insert(data, offsets[filled], 32)
        begins = np.zeros(len(text) + 1, bool)
        begins[1:-1] = (text[:-1] > 32) & (text[:-1] < 127) & (text[1:] == 32)
        first = offsets + np.searchsorted(filled, np.arange(len(offsets)))
        begins[first] = True
        starts = np.flatnonzero(begins)
        hashes = self._roller.spans(self._roller.prefixes(text), starts[:-1], starts[1:])
        distinct, one, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > _WORDS_KEPT:
            self._forget()
        keys = distinct.tolist()
        missing = [i for i, key in enumerate(keys) if key not in self._known]
        content = text.tobytes()
        self._known.update({keys[i]: n for n, i in enumerate(missing, len(self._known))})
        self._encode([content[starts[i] : starts[i + 1]] for i in one[missing].tolist()])
        numbers = np.fromiter(map(self._known.__getitem__, keys), np.int64, len(keys))
        return numbers[of], np.searchsorted(starts, first)

    def _encode(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        # the model puts the first space itself, but not before nothing
        paths = [p or self._space for p in self._b.encode([t[1:] for t in texts], num_threads=1)]
        exact = [b"".join(map(self._contents.__getitem__, p)) == w for p, w in zip(paths, words, strict=True)]
        self.a = self.a.and_more([self._a.encode_ordinary(t) for t in texts])
        self.b = self.b.and_more(paths)
        self.exact = np.concatenate((self.exact, np.array(exact, bool)))


def _tokens(side: Side, words: np.ndarray, before: np.ndarray, length: np.ndarray, name: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Tokens of all texts with document and first byte, and the number of tokens of each text."""
    ids = side.of_words(words)
    sizes = np.diff(np.concatenate(([0], np.cumsum(side.size[words])))[before])
    ends = np.cumsum(length[ids])
    start = ends - length[ids]
    return pd.DataFrame({"doc": np.repeat(np.arange(len(sizes)), sizes), "start": start, name: ids, f"{name}_start": start}), sizes


def align_texts(words: WordTokens, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """The columns of ``align_tokens`` for texts that lie end to end in ``data``."""
    found, before = words.cut(data, offsets)
    inexact = np.diff(np.concatenate(([0], np.cumsum(~words.exact[found])))[before]) > 0
    dropped = np.repeat(inexact, np.diff(before))
    before = np.concatenate(([0], np.cumsum(np.where(inexact, 0, np.diff(before)))))
    found = found[~dropped]
    a, n_a = _tokens(words.a, found, before, words.length_a, "a")
    b, n_b = _tokens(words.b, found, before, words.length_b, "b")
    over_a = pd.merge_asof(a, b, on="start", by="doc")
    over_b = pd.merge_asof(b, a, on="start", by="doc")
    fresh_a, fresh_b = ((x["a_start"] == x["b_start"]).to_numpy() for x in (over_a, over_b))

    # pairs that begin together are found from both sides; they count once
    over = pd.concat([over_a[["doc", "a", "b"]], over_b.loc[~fresh_b, ["doc", "a", "b"]]])
    links = over["doc"].to_numpy() << 32 | over["b"].to_numpy() << 16 | over["a"].to_numpy()
    links.sort()
    n_groups = np.bincount(a["doc"][fresh_a], minlength=len(n_a))
    n_links = n_a + n_b - n_groups
    ends = np.concatenate(([0], np.cumsum(n_links))) * 4
    packed = (links & 0xFFFFFFFF).astype(np.uint32).tobytes()

    group_a, group_b = np.cumsum(fresh_a) - 1, np.cumsum(fresh_b) - 1
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    marked = np.zeros(len(a) + len(b), np.int64)
    last_a, last_b = (np.append(fresh[1:], True)[: len(fresh)] for fresh in (fresh_a, fresh_b))
    marked[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a["a"] + _MOST_TOKENS * last_a
    marked[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b["b"] + 2 * _MOST_TOKENS * last_b
    written, at = text_buffer(words.names.take(pa.array(marked)))
    written, at = written.tobytes(), at[np.concatenate(([0], np.cumsum(n_a + n_b)))]
    groups = [written[i : max(i, j - 1)] for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
    return [
        *map(pa.array, (n_a, n_b, n_groups, n_links)),
        pa.array(groups, pa.binary()).cast(pa.string()),
        pa.array([packed[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary()),
    ]


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, text_column: str = "text") -> DataFrame:
    """``docs`` with the alignment of both tokenizers over each text with a space before it.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` overlapping pairs. ``groups``
    lists the ids of each group as ``a1,a2|b1;a3|b2,b3``, and ``links`` packs all overlapping pairs as
    unsigned 32-bit numbers (id in B * 65536 + id in A, ascending). Texts that are null or empty,
    and those that the pieces do not give back byte by byte, have no tokens. Columns of the input
    named like the added ones are replaced.
    """
    docs = without(docs, *_ALIGNED)
    added = T.DataType.fromDDL(", ".join(f"{name} {kind}" for name, kind in _ALIGNED.items()))
    schema = T.StructType([*docs.schema.fields, *added.fields])
    names, text_index = to_arrow_schema(schema).names, docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(shared.value)
        for batch in batches:
            data, offsets = text_buffer(batch.column(text_index))
            for i, j in text_slices(offsets):
                found = align_texts(words, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns, *found], names=names)

    return docs.mapInArrow(run, schema)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        data, _ = text_buffer(batch.column(0))
        links = data.view(np.uint32)
        for at in range(0, len(links), _LINKS_AT_ONCE):
            new, n = np.unique(links[at : at + _LINKS_AT_ONCE], return_counts=True)
            both, place = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            pairs, counts = both, np.bincount(place, np.concatenate((counts, n))).astype(np.int64)
    for at in range(0, len(pairs), _LINKS_AT_ONCE):
        part = slice(at, at + _LINKS_AT_ONCE)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[part].astype(np.int64)), pa.array(counts[part])], names=["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens overlaps in all texts: ``a``, ``b``, ``n``, and ``best``, which
    marks the partners that a token of B meets most often, ties included."""
    counted = aligned.select("links").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    pairs = counted.select((F.col("link") % _MOST_TOKENS).alias("a"), F.floor(F.col("link") / _MOST_TOKENS).alias("b"), "n")
    return pairs.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def _add_counts(docs: DataFrame, counts: pa.Table, last: bool) -> DataFrame:
    link = counts["b"].to_numpy() << 16 | counts["a"].to_numpy()
    order = np.argsort(link)
    table = (link[order].astype(np.uint32), counts["n"].to_numpy()[order], counts["best"].to_numpy()[order])
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in docs.columns if c not in ("count_sum", "n_best") and not (last and c == "links")]
    added = [T.StructField(name, T.LongType()) for name in ("count_sum", "n_best")]
    schema = T.StructType([*docs.select(*[f"`{c}`" for c in kept]).schema.fields, *added])
    names = to_arrow_schema(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column("links"))
            sums = [np.zeros((2, 0), np.int64)]
            for i, j in text_slices(offsets, 4 * _LINKS_AT_ONCE):
                own = data[offsets[i] : offsets[j]].view(np.uint32)
                place = np.minimum(np.searchsorted(links, own), len(links) - 1)
                known, at = links[place] == own, (offsets[i : j + 1] - offsets[i]) // 4
                found = np.stack([np.where(known, n[place], 0), known & best[place]])
                sums.append(np.diff(np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(found, axis=1)), axis=1)[:, at]))
            total = np.concatenate(sums, axis=1) + np.stack([batch.column(c).to_numpy() for c in ("count_sum", "n_best")])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, total)], names=names)

    return docs.mapInArrow(run, schema)


def with_link_counts(aligned: DataFrame, pairs_at_once: int = 2_000_000) -> DataFrame:
    """Aligned documents with ``count_sum`` and ``n_best`` in place of ``links``.

    ``count_sum`` adds up, over a text's overlapping pairs, how often the corpus has that pair;
    ``n_best`` counts the pairs in which no other partner meets the B token more often. The
    alignment is stored in the session's shared folder. Counts go to the tasks for a range of B
    tokens at a time that has at most ``pairs_at_once`` pairs, or a single token.
    """
    spark = aligned.sparkSession
    stored = new_work_dir(spark, "aligned")
    without(aligned, "count_sum", "n_best").write.option("compression", "zstd").parquet(stored)
    docs, counts = spark.read.parquet(stored), link_counts(spark.read.parquet(stored)).checkpoint()
    docs = docs.withColumns({"count_sum": F.lit(0).cast("long"), "n_best": F.lit(0).cast("long")})
    # one row for each token of B, which the vocabulary bounds
    sizes = sorted((r["b"], r["count"]) for r in counts.groupBy("b").count().collect())
    cuts, held = [0], 0
    for token, size in sizes:
        if held and held + size > pairs_at_once:
            cuts.append(token)
            held = 0
        held += size
    if not sizes:
        return docs.drop("links")
    for low, high in zip(cuts, [*cuts[1:], _MOST_TOKENS], strict=True):
        portion = counts.where((F.col("b") >= low) & (F.col("b") < high)).toArrow()
        docs = _add_counts(docs, portion, last=high == _MOST_TOKENS)
        if high != _MOST_TOKENS:
            docs = docs.checkpoint()
    return docs


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts, groups and corpus-wide link counts of every document under two tokenizers."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pieces = model_file()
    vocabularies = load_vocabularies(os.path.join(os.path.dirname(pieces), "byte_bpe_50k.tiktoken"), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(docs, vocabularies).withColumn("groups_sha256", digest).drop("text", "groups")
    return with_link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
