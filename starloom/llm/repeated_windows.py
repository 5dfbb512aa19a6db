"""Removal of passages that an earlier document already holds, judged by word windows.

Every window of ``window`` consecutive words gets two Rabin-Karp hashes, and windows match if both
agree. Spark deals the windows to tasks by their first hash; a task sees every occurrence of its
hashes and decides which documents repeat a window of a document with a smaller id. The decisions
return to the documents, where overlapping windows merge into maximal removal intervals.

Rows between the steps are packed: one row holds the hashes of many documents for one task. A
window that a batch of documents repeats many times is sent once per batch, so a passage shared
by a large part of the corpus does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.documents import identified, row_id, task_count, text_check, without
from starloom.llm.packing import deal, gather, packed_schema, part_of, sliced_bytes
from starloom.llm.textbytes import RollingHash, covered, mix, run_starts, text_buffer, text_slices, word_bounds

#: Multipliers of the two hashes of a window.
_FIRST, _SECOND = 0x2545F4914F6CDD1D, 0xD1342543DE82EF95
#: Bytes of a window's first hash that travel; the task it goes to adds its leading bits. With two
#: bytes of the second hash, chance matches stay unlikely among billions of windows.
_SENT_BYTES = 7
_PACKED_ARROW = pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in ("ids", "checks", "counts", "known", "hashes"))])
_PACKED = "part int, ids binary, checks binary, counts binary, known binary, hashes binary"
#: An answer: for one document and one task, a bit for each of its windows judged there.
_ANSWERS = {"id": np.int64, "check": np.int32, "judge": np.int32, "size": np.int32}
_FOUND = "__id long, __check int, parts binary, sizes binary, bits binary"


def _window_hashes(words: np.ndarray, first_word: np.ndarray, window: int, base: int = _FIRST) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window that lies in one text, and the number of windows of each text."""
    counts = np.maximum(np.diff(first_word) - window + 1, 0)
    if not counts.sum():
        return np.zeros(0, np.uint64), counts
    rolled = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        rolled *= np.uint64(base)
        rolled += words[i : len(words) - window + 1 + i]
    before = np.repeat(first_word[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return mix(rolled[before + np.arange(len(before))]), counts


def _batch_windows(roller: RollingHash, data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First hash and two bytes of the second hash of every window, and the windows of each text."""
    hashes, seconds, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    for a, b in text_slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first_word = word_bounds(part, offsets[a : b + 1] - offsets[a])
        words = roller.spans(roller.prefixes(part), starts, ends)
        h, c = _window_hashes(words, first_word, window)
        hashes.append(h)
        seconds.append((_window_hashes(words, first_word, window, _SECOND)[0] >> np.uint64(48)).astype(np.uint16))
        counts.append(c)
    return np.concatenate(hashes), np.concatenate(seconds), np.concatenate(counts)


def _repeats_of_smaller(hashes: np.ndarray, seconds: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window, whether the same two hashes stand here with a smaller id."""
    result = np.zeros(len(hashes), bool)
    if not len(hashes):
        return result
    order = np.argsort(hashes)
    fresh, other = np.diff(hashes[order]) != 0, np.diff(seconds[order]) != 0
    if (other & ~fresh).any():
        order = np.lexsort((seconds, hashes))
        other = np.diff(seconds[order]) != 0
    runs = np.flatnonzero(np.concatenate(([True], fresh | other)))
    if len(runs) < len(hashes):
        of = ids[order]
        smallest = np.repeat(np.minimum.reduceat(of, runs), np.diff(np.append(runs, len(of))))
        result[order] = of > smallest
    return result


def _send(window: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = RollingHash()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            checks = batch.column(1).to_numpy(zero_copy_only=False)
            hashes, seconds, counts = _batch_windows(roller, *text_buffer(batch.column(2)), window)
            if not len(hashes):
                continue
            doc = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
            known = _repeats_of_smaller(hashes, seconds, ids[doc])
            part = part_of(hashes, parts)
            order = np.argsort(part, kind="stable")
            part, doc, known = part[order], doc[order], known[order]
            first, second = hashes[order].view(np.uint8).reshape(-1, 8), seconds[order].view(np.uint8).reshape(-1, 2)
            sent = np.concatenate([first[:, :_SENT_BYTES], second], axis=1)
            rows = []
            bounds = run_starts(part)
            for a, b in zip(bounds, np.append(bounds[1:], len(part)), strict=True):
                firsts = run_starts(doc[a:b])
                docs = doc[a:b][firsts]
                rows.append({
                    "part": int(part[a]),
                    "ids": ids[docs].astype(np.int64).tobytes(),
                    "checks": checks[docs].astype(np.int32).tobytes(),
                    "counts": np.diff(np.append(firsts, b - a)).astype(np.int32).tobytes(),
                    "known": np.packbits(known[a:b]).tobytes(),
                    "hashes": sent[a:b][~known[a:b]].tobytes(),
                })
            yield pa.RecordBatch.from_pylist(rows, _PACKED_ARROW)

    return run


def _decide(batches: Iterator[pa.RecordBatch], of_parts: int) -> Iterator[pa.RecordBatch]:
    """Judge all windows of one task; answers with a bit per window of documents with repeats."""
    ids, checks, counts, known, hashes, seconds, parts = [], [], [], [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            n = np.frombuffer(row["counts"], np.int32)
            ids.append(np.frombuffer(row["ids"], np.int64))
            checks.append(np.frombuffer(row["checks"], np.int32))
            counts.append(n)
            known.append(np.unpackbits(np.frombuffer(row["known"], np.uint8), count=int(n.sum())).view(bool))
            packed = np.frombuffer(row["hashes"], np.uint8).reshape(-1, _SENT_BYTES + 2)
            whole = np.zeros((len(packed), 8), np.uint8)
            whole[:, :_SENT_BYTES] = packed[:, :_SENT_BYTES]
            hashes.append(whole.view(np.uint64).ravel())
            seconds.append(np.ascontiguousarray(packed[:, _SENT_BYTES:]).view(np.uint16).ravel())
            parts.append(np.full(len(n), row["part"], np.int32))
    if not ids:
        return
    ids, checks, counts, parts = (np.concatenate(x) for x in (ids, checks, counts, parts))
    repeated = np.concatenate(known)
    open_ = np.flatnonzero(~repeated)
    repeated[open_] = _repeats_of_smaller(np.concatenate(hashes), np.concatenate(seconds), np.repeat(ids, counts)[open_])
    ends = np.cumsum(counts)
    found = np.flatnonzero(np.add.reduceat(repeated, ends - counts, dtype=np.int64))
    if len(found):
        bits = [np.packbits(repeated[ends[i] - counts[i] : ends[i]]) for i in found]
        columns = {"id": ids[found], "check": checks[found], "judge": parts[found], "size": np.array([len(x) for x in bits])}
        yield deal(part_of(mix(ids[found].astype(np.uint64)), of_parts), columns, _ANSWERS, {"bits": bits})


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the answers on each document together in one row."""
    answers = gather(batches, _ANSWERS | {"bits": np.uint8})
    if not len(answers["id"]):
        return
    order = np.lexsort((answers["check"], answers["id"]))
    ends = np.cumsum(answers["size"], dtype=np.int64)
    ids, checks = answers["id"][order], answers["check"][order]
    firsts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1]))))
    for some in np.array_split(np.arange(len(firsts)), len(firsts) // 5_000 + 1):
        low, high = firsts[some[0]], firsts[some[-1] + 1] if some[-1] + 1 < len(firsts) else len(order)
        mine, bounds = order[low:high], np.append(firsts[some], high) - low
        sizes = answers["size"][mine]
        bits = np.concatenate([answers["bits"][ends[i] - answers["size"][i] : ends[i]] for i in mine])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids[firsts[some]]),
                pa.array(checks[firsts[some]]),
                sliced_bytes(answers["judge"][mine], bounds),
                sliced_bytes(sizes, bounds),
                sliced_bytes(bits, np.concatenate(([0], np.cumsum(sizes)))[bounds]),
            ],
            names=["__id", "__check", "parts", "sizes", "bits"],
        )


def _repeated_words(roller: RollingHash, text: np.ndarray, found: dict, window: int, parts: int) -> tuple:
    """Word spans to remove from one text, as byte intervals and as word intervals."""
    starts, ends, first_word = word_bounds(text, np.array([0, len(text)]))
    words = roller.spans(roller.prefixes(text), starts, ends)
    hashes, _ = _window_hashes(words, first_word, window)
    part = part_of(hashes, parts)
    order = np.argsort(part, kind="stable")
    part, flags = part[order], np.zeros(len(hashes), bool)
    asked, sizes = (np.frombuffer(found[k], np.int32) for k in ("parts", "sizes"))
    bits, at = np.frombuffer(found["bits"], np.uint8), np.concatenate(([0], np.cumsum(sizes)))
    lows, highs = np.searchsorted(part, asked), np.searchsorted(part, asked, "right")
    for i, (low, high) in enumerate(zip(lows, highs, strict=True)):
        flags[order[low:high]] |= np.unpackbits(bits[at[i] : at[i + 1]], count=int(high - low)).view(bool)
    at = np.flatnonzero(flags)
    first, last = covered(at, at + window)
    return starts[first], ends[last - 1], first, last


def _cut(text_index: int, window: int, parts: int, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = RollingHash()
        for batch in batches:
            columns = batch.columns
            data, offsets = text_buffer(columns[text_index])
            n_words = np.concatenate([
                np.diff(word_bounds(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[2])
                for a, b in text_slices(offsets)
            ] or [np.zeros(0, np.int64)])
            texts = columns[text_index].cast(pa.large_binary()).to_pylist()
            intervals: list[list[dict]] = [[] for _ in texts]
            for i, found in enumerate(columns[-1].to_pylist()):
                if found:
                    text = data[offsets[i] : offsets[i + 1]]
                    low, high, first, last = _repeated_words(roller, text, found, window, parts)
                    keep, at = [], 0
                    for a, b in zip(low.tolist(), high.tolist(), strict=True):
                        keep.append(texts[i][at:a])
                        at = b
                    texts[i] = b"".join([*keep, texts[i][at:]])
                    intervals[i] = [{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            kept = columns[:-1]
            kept[text_index] = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(schema.field(text_index).type)
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(n_words.astype(np.int64)), pa.array(intervals, schema.field("removed").type)],
                names=schema.names,
            )

    return run


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut from each text the words of every window that a document with a smaller id holds too.

    Returns the columns of ``docs`` with the shortened text, plus ``n_words`` (words before the
    cut) and ``removed`` (word intervals cut, as structs of start and end). White space around
    the cut words stays. Windows are judged on the texts as they come in. Texts shorter than the
    window, empty texts and null texts are returned as they are; rows that share an id never
    count against each other; a null id counts as the smallest. Columns of ``docs`` named like
    the added ones are replaced.
    """
    parts = task_count(docs)
    docs = without(docs, "n_words", "removed")
    sent = identified(docs, id_column, text_column).mapInArrow(_send(window, parts), _PACKED)
    found = (
        sent.repartitionById(parts, F.col("part"))
        .mapInArrow(lambda batches: _decide(batches, parts), packed_schema({**_ANSWERS, "bits": np.uint8}))
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_by_document, _FOUND)
        .select("__id", "__check", F.struct("parts", "sizes", "bits").alias("__found"))
    )
    names = docs.columns
    keyed = docs.withColumns({"__id": row_id(id_column), "__check": text_check(text_column)})
    joined = keyed.join(found, ["__id", "__check"], "left").select(*[F.col(f"`{c}`") for c in names], "__found")
    interval = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("removed", interval)])
    return joined.mapInArrow(_cut(names.index(text_column), window, parts, to_arrow_schema(schema)), schema)


def documents_without_repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_windows(docs)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select(
        "doc_id",
        "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
