"""SentencePiece encoding and decoding over a relational lattice.

Texts are cut into words wherever no piece can reach across, so the best paths of the words make up
the best path of the text. For each distinct word Spark explodes all substrings up to the longest
piece and joins them to the piece table; the matches are the edges of a lattice, grouped by word
and folded into the best-scoring path (Viterbi) with ``aggregate``.

A corpus has a few words that make up most of it and an endless tail. The ``max_words`` most
frequent ones are encoded this way and shipped to the tasks as a dictionary of bounded size; a
task encodes the rest of its words, and all very long ones, by the same recurrence, so the result
does not depend on the bound and no text is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.documents import without
from starloom.llm.textbytes import RollingHash, run_starts, text_buffer, text_slices
from starloom.session import shared_dir

#: Score of a byte of a character that no piece covers; below any piece's.
_BYTE_SCORE = -25.0
_LONGEST_TEXT = 2**31 - 1
#: Words longer than this many bytes stay out of the dictionary.
_LONGEST_WORD = 48


@dataclass(frozen=True)
class Pieces:
    """Piece table of a model: ids and scores by text, ids of single bytes, and bytes by id."""

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    contents: list[bytes]

    @property
    def longest(self) -> int:
        return max(map(len, self.scores))

    @cached_property
    def beginnings(self) -> dict[str, tuple[int, float] | None]:
        """Id and score of every piece, and None for beginnings of pieces that are none themselves."""
        found: dict[str, tuple[int, float] | None] = {}
        for piece in self.scores:
            found.update(dict.fromkeys(piece[:n] for n in range(1, len(piece))))
        return found | self.scores

    @cached_property
    def joined(self) -> np.ndarray:
        """For each pair of bytes (first * 256 + second), whether they may stand side by side in a
        piece or a character."""
        pairs = np.zeros((256, 256), bool)
        pairs[:, 0x80:0xC0] = True
        for piece in self.scores:
            content = np.frombuffer(piece.encode(), np.uint8)
            pairs[content[:-1], content[1:]] = True
        return pairs.ravel()


def load_pieces(model_file: str, ranked: bool = True) -> Pieces:
    """Read a SentencePiece model with byte fallback; the word mark becomes a plain space.

    ``ranked`` tells that the model's scores are merge ranks, as in byte-pair models. Ranks do not
    add up along a path, so a piece then scores as one of that rank in a Zipf distribution.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores, byte_ids, contents = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            contents.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            contents.append(b"")
        else:
            scores[piece] = (i, -math.log(i + 2) if ranked else model.get_score(i))
            contents.append(piece.encode())
    return Pieces(scores, byte_ids, contents)


def best_path(word: str, pieces: Pieces) -> list[int]:
    """Ids of the best-scoring segmentation of a word; of equal paths, that with the shorter last
    piece."""
    beginnings, size = pieces.beginnings, len(word)
    scores, steps = [0.0] + [-math.inf] * size, [(0, (0,))] * (size + 1)
    for start in range(size):
        before = scores[start]
        if word[start] not in pieces.scores:
            ids = tuple(pieces.byte_ids[b] for b in word[start].encode())
            if before + _BYTE_SCORE * len(ids) >= scores[start + 1]:
                scores[start + 1], steps[start + 1] = before + _BYTE_SCORE * len(ids), (start, ids)
        for end in range(start + 1, size + 1):
            text = word[start:end]
            if text not in beginnings:
                break
            found = beginnings[text]
            if found is not None and before + found[1] >= scores[end]:
                scores[end], steps[end] = before + found[1], (start, found[:1])
    path, at = [], len(word)
    while at:
        at, ids = steps[at]
        path.append(ids)
    return [i for ids in reversed(path) for i in ids]


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and ``ids`` (the best path through its lattice) for a table of distinct words."""
    spark = words.sparkSession
    rows = [(text, i, score) for text, (i, score) in pieces.scores.items()]
    table = F.broadcast(spark.createDataFrame(rows, "piece string, id int, score double"))
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    longest = F.least(F.lit(pieces.longest), F.length("word") - F.col("start"))
    spans = starts.select("*", F.explode(F.sequence(F.lit(1), longest)).alias("size"))
    spans = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    edges = spans.join(table, "piece", "left").where("id IS NOT NULL OR size = 1")

    digits, byte_ids = F.hex(F.encode("piece", "UTF-8")), F.lit(pieces.byte_ids)
    each = F.sequence(F.lit(1), F.octet_length("piece"))
    fallback = F.transform(each, lambda n: F.get(byte_ids, F.conv(F.substring(digits, 2 * n - 1, F.lit(2)), 16, 10).cast("int")))
    lattice = edges.groupBy("word").agg(
        F.collect_list(
            F.struct(
                "start",
                (F.col("start") + F.col("size")).alias("end"),
                F.coalesce("score", F.lit(_BYTE_SCORE) * F.octet_length("piece")).alias("score"),
                F.when(F.col("id").isNull(), fallback).otherwise(F.array("id")).alias("ids"),
            )
        ).alias("edges")
    )

    def extend(best: Column, end: Column) -> Column:
        def path(edge: Column) -> Column:
            before = F.get(best, edge["start"])
            ids = F.concat(before["ids"], edge["ids"])
            return F.struct((before["score"] + edge["score"]).alias("score"), edge["start"].alias("start"), ids.alias("ids"))

        return F.array_append(best, F.array_max(F.transform(F.filter("edges", lambda e: e["end"] == end), path)))

    origin = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("start"), F.array().cast("array<int>").alias("ids")))
    folded = F.aggregate(F.sequence(F.lit(1), F.length("word")), origin, extend, lambda best: F.element_at(best, -1)["ids"])
    return lattice.select("word", folded.alias("ids"))


def _words(data: np.ndarray, offsets: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with a space put before each, the start of every word, and the words before each text.

    A word begins with each text and between bytes that no piece joins.
    """
    filled = np.flatnonzero(np.diff(offsets))
    spaced = np.insert(data, offsets[filled], 32)
    first = offsets + np.searchsorted(filled, np.arange(len(offsets)))
    begins = np.ones(len(spaced) + 1, bool)
    begins[1:-1] = ~joined[spaced[:-1].astype(np.uint16) << 8 | spaced[1:]]
    begins[first] = True
    starts = np.flatnonzero(begins)
    return spaced, starts, np.searchsorted(starts, first)


def _count_words(batches: Iterator[pa.RecordBatch], joined: np.ndarray) -> Iterator[pa.RecordBatch]:
    roller = RollingHash()
    for batch in batches:
        data, offsets = text_buffer(batch.column(0))
        for a, b in text_slices(offsets):
            text, starts, _ = _words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], joined)
            short = np.flatnonzero(np.diff(starts) <= _LONGEST_WORD)
            starts, ends = starts[short], starts[short + 1]
            hashes = roller.spans(roller.prefixes(text), starts, ends)
            order = np.argsort(hashes)
            runs = run_starts(hashes[order])
            content, one = text.tobytes(), order[runs]
            words = [content[i:j] for i, j in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
            counts = np.diff(np.append(runs, len(order)))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], names=["word", "n"])


def frequent_words(docs: DataFrame, pieces: Pieces, text_column: str, max_words: int) -> DataFrame:
    """The most frequent words of all texts but very long ones, at most ``max_words`` (``word``)."""
    shared_dir(docs.sparkSession)
    joined = pieces.joined
    counted = docs.select(text_column).mapInArrow(lambda batches: _count_words(batches, joined), "word string, n long")
    counts = counted.groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    level = F.floor(F.log2("n") * 8).alias("level")
    levels = sorted(((r["level"], r["count"]) for r in counts.groupBy(level).count().collect()), reverse=True)
    lowest, words = math.inf, 0
    for at, n in levels:
        words += n
        if words > max_words:
            break
        lowest = at
    return counts.where(level >= F.lit(float(lowest))).select("word")


@dataclass(frozen=True)
class Dictionary:
    """Encoded words: sorted hashes, and for each the place and number of its ids."""

    hashes: np.ndarray
    first: np.ndarray
    size: np.ndarray
    ids: np.ndarray


def _dictionary(encoded: pa.Table) -> Dictionary:
    roller, hashes = RollingHash(), [np.zeros(0, np.uint64)]
    data, offsets = text_buffer(encoded["word"])
    for a, b in text_slices(offsets):
        at = offsets[a : b + 1] - offsets[a]
        hashes.append(roller.spans(roller.prefixes(data[offsets[a] : offsets[b]]), at[:-1], at[1:]))
    ids = encoded["ids"].combine_chunks()
    size = np.diff(ids.offsets.to_numpy()).astype(np.int32)
    order = np.argsort(np.concatenate(hashes))
    first = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))[:-1]
    return Dictionary(np.concatenate(hashes)[order], first[order], size[order], ids.flatten().to_numpy().astype(np.int32))


def _spread(first: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The stretches values[first : first + size] of all entries, end to end."""
    ends = np.cumsum(size, dtype=np.int64)
    return values[np.repeat(first - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


def _encode_texts(data: np.ndarray, offsets: np.ndarray, roller: RollingHash, known: Dictionary, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and the number of ids of each text."""
    text, starts, before = _words(data, offsets, pieces.joined)
    hashes = roller.spans(roller.prefixes(text), starts[:-1], starts[1:])
    distinct, one, of = np.unique(hashes, return_index=True, return_inverse=True)
    at = np.minimum(np.searchsorted(known.hashes, distinct), max(len(known.hashes) - 1, 0))
    found = known.hashes[at] == distinct if len(known.hashes) else np.zeros(len(distinct), bool)
    first, size = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    first[found], size[found] = known.first[at[found]], known.size[at[found]]
    rest, content = np.flatnonzero(~found), text.tobytes()
    paths = [best_path(content[starts[one[i]] : starts[one[i] + 1]].decode(), pieces) for i in rest]
    size[rest] = [len(p) for p in paths]
    known_ids = _spread(first[found], size[found], known.ids)
    ids = np.concatenate([known_ids, np.array([i for p in paths for i in p], np.int32)])
    kept = np.concatenate((np.flatnonzero(found), rest))
    first[kept] = np.concatenate(([0], np.cumsum(size[kept])))[:-1]
    sizes = size[of]
    per_text = np.concatenate(([0], np.cumsum(sizes)))[before]
    return _spread(first[of], sizes, ids), np.diff(per_text)


def encode_pieces(docs: DataFrame, pieces: Pieces, max_words: int = 250_000, text_column: str = "text", ids_column: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each text; ``decode_pieces`` gives back exactly the text.

    Characters without a piece become byte pieces. Null and empty texts have no ids. A column
    named like the added one is replaced.
    """
    docs = without(docs, ids_column)
    encoded = encode_words(frequent_words(docs, pieces, text_column, max_words), pieces)
    shared = docs.sparkSession.sparkContext.broadcast((_dictionary(encoded.toArrow()), pieces))
    schema = T.StructType([*docs.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType()))])
    arrow, text_index = to_arrow_schema(schema), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, table), roller = shared.value, RollingHash()
        for batch in batches:
            data, offsets = text_buffer(batch.column(text_index))
            for a, b in text_slices(offsets):
                part = data[offsets[a] : offsets[b]]
                ids, sizes = _encode_texts(part, offsets[a : b + 1] - offsets[a], roller, known, table)
                ends = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
                column = pa.ListArray.from_arrays(ends, pa.array(ids)).cast(arrow.field(ids_column).type)
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, column], names=arrow.names)

    return docs.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, pieces: Pieces, ids_column: str = "pieces", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its piece ids stand for.

    Control pieces, nulls and numbers outside the table stand for nothing; bytes that are no valid
    text become replacement characters. A column named like the added one is replaced.
    """
    encoded = without(encoded, text_column)
    # split is folded into one array of constants
    table = F.split(F.lit(",".join(content.hex() for content in pieces.contents)), ",")
    digits = F.array_join(F.transform(F.col(f"`{ids_column}`"), lambda i: F.get(table, i)), "")
    text = F.coalesce(F.make_valid_utf8(F.unhex(digits).cast("string")), F.lit(""))
    return encoded.withColumn(text_column, F.when(text.startswith(" "), F.substring(text, 2, _LONGEST_TEXT)).otherwise(text))


def model_file(folder: str | None = None) -> str:
    """The byte-pair SentencePiece model in a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pieces = load_pieces(model_file())
    return decode_pieces(encode_pieces(docs, pieces).drop("text"), pieces)
