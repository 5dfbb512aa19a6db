"""Removal of long byte strings that stand more than once in a corpus.

The positions of all texts are ranked by prefixes of growing length, and whatever is unique at
one length drops out before the next, as in prefix doubling for a suffix array. Spark sorts the
ranks by dealing them to tasks. Ranks are hashes of the prefix, so the rank of a longer prefix
needs no join with the positions further on. Three lengths are enough:

1. ``seed_bytes``: in each window of ``length`` bytes the seed with the smallest hash stands for
   the window, so one position in a hundred speaks for all windows around it. Seeds that occur
   once end here, with all their windows.
2. The whole stretch that the windows of one seed cover. Stretches that occur again are removed.
3. Single windows of ``length`` bytes, only where different stretches share a seed: at the edges
   of repeated passages.

A task compares the windows of a seed with those of the same seed only. Where a passage stands in
very many surroundings, its windows go to tasks one by one instead, each by its own hash, and those
that a batch of documents holds many times are sent once per batch.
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
from starloom.llm.textbytes import SLICE_BYTES, RollingHash, covered, mix, run_starts, text_buffer, text_slices
from starloom.session import shared_dir

_POSITION_BITS = 23
#: Of a seed with more runs of windows to compare than this, each window is dealt by its own hash.
_RUNS_TOGETHER = 1000
#: state: 0 seen once so far, 1 known to repeat and speaking for its copies, 2 such a copy.
_STRETCHES = {"id": np.int64, "check": np.int32, "low": np.int32, "size": np.int32, "state": np.int8, "seed": np.uint64, "whole": np.uint64}
#: open: 0 only there to compare others with, 1 to be judged, 2 known to repeat and sent without hashes.
_RANGES = {"id": np.int64, "check": np.int32, "low": np.int32, "size": np.int32, "open": np.int8}
#: What a judging task found on runs of windows, on the way to the documents. judge: the task that
#: compares the single windows, or -1 if each goes to the task of its own hash. kind: 1 repeated, 2 unsure, 4 known but needed to compare others; or their sum.
_FINDINGS = {"id": np.int64, "check": np.int32, "low": np.int32, "size": np.int32, "judge": np.int32, "kind": np.int8}
#: Findings on one document, as (low, size, judge) triples for windows that begin at
#: low .. low + size - 1.
_FOUND = "__id long, __check int, repeated binary, unsure binary, compared binary"


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, start and end of stretches of text to work on together; long texts are cut
    into pieces that overlap by ``length`` - 1 bytes, so each window lies in exactly one."""
    for a, b in text_slices(offsets):
        if offsets[b] - offsets[a] <= SLICE_BYTES:
            yield np.arange(a, b), offsets[a:b], offsets[a + 1 : b + 1]
        else:
            for low in range(offsets[a], offsets[b] - length + 1, SLICE_BYTES):
                high = min(low + SLICE_BYTES + length - 1, offsets[b])
                yield np.array([a]), np.array([low]), np.array([high])


def _stretches(roller: RollingHash, data: np.ndarray, offsets: np.ndarray, length: int, seed_bytes: int) -> dict[str, np.ndarray]:
    """For each text the runs of windows that share their smallest seed."""
    found: dict[str, list[np.ndarray]] = {k: [] for k in ("doc", "low", "size", "seed", "whole")}
    for texts, lows, highs in _pieces(offsets, length):
        base = lows[0]
        part = data[base : highs[-1]]
        if len(part) < length:
            continue
        sums = roller.prefixes(part)
        seeds = roller.grams(sums, seed_bytes)
        ranked = (seeds >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(seeds), dtype=np.uint64)
        chosen = _smallest_in_window(ranked, length - seed_bytes + 1) & np.uint64((1 << _POSITION_BITS) - 1)
        step = np.zeros(len(part) + 1, np.int8)
        long_enough = highs - lows >= length
        step[lows[long_enough] - base] += 1
        step[highs[long_enough] - length + 1 - base] -= 1
        inside = np.cumsum(step[: len(chosen)], dtype=np.int8).view(bool)
        fresh = inside.copy()
        fresh[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
        last = inside.copy()
        last[:-1] &= fresh[1:] | ~inside[1:]
        first, end = np.flatnonzero(fresh), np.flatnonzero(last) + 1
        doc = texts[np.searchsorted(lows, first + base, "right") - 1]
        found["doc"].append(doc)
        found["low"].append(first + base - offsets[doc])
        found["size"].append(end - first)
        found["seed"].append(seeds[chosen[first].astype(np.int64)])
        found["whole"].append(roller.spans(sums, first, end + length - 1))
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in found.items()}


def _part_of_seed(seeds: np.ndarray, parts: int) -> np.ndarray:
    """The task of each seed. Seeds are minima, so their leading bits are mixed anew."""
    return part_of(mix(seeds ^ np.uint64(0x5851F42D4C957F2D)), parts)


def _send_stretches(length: int, seed_bytes: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = RollingHash()
        for batch in batches:
            found = _stretches(roller, *text_buffer(batch.column(2)), length, seed_bytes)
            doc = found.pop("doc")
            if not len(doc):
                continue
            found["id"] = batch.column(0).to_numpy(zero_copy_only=False)[doc]
            found["check"] = batch.column(1).to_numpy(zero_copy_only=False)[doc]
            order = np.argsort(found["whole"])
            runs = run_starts(found["whole"][order])
            sizes = np.diff(np.append(runs, len(order)))
            state = np.zeros(len(doc), np.int8)
            state[order] = np.repeat(np.where(sizes > 1, 2, 0), sizes)
            state[order[runs[sizes > 1]]] = 1
            found["state"] = state
            yield deal(_part_of_seed(found["seed"], parts), found, _STRETCHES)

    return run


def _answer(found: dict[str, np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Send findings to the task that brings those on each document together."""
    if len(found["id"]):
        yield deal(part_of(mix(found["id"].astype(np.uint64)), parts), found, _FINDINGS)


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its findings of each kind."""
    found = gather(batches, _FINDINGS)
    if not len(found["id"]):
        return
    order = np.lexsort((found["check"], found["id"]))
    ids, checks, kinds = (found[k][order] for k in ("id", "check", "kind"))
    runs = np.stack([found["low"], found["size"], found["judge"]], axis=1)[order]
    firsts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1]))))
    columns = [pa.array(ids[firsts]), pa.array(checks[firsts])]
    for kind in (1, 2, 4):
        mine = kinds & kind > 0
        before = np.concatenate(([0], np.cumsum(mine)))
        columns.append(sliced_bytes(runs[mine], before[np.append(firsts, len(ids))]))
    table = pa.RecordBatch.from_arrays(columns, names=["__id", "__check", "repeated", "unsure", "compared"])
    for at in range(0, len(table), 20_000):
        yield table.slice(at, 20_000)


def _judge_stretches(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the stretches that repeat whole, and those that share a seed with a different one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = gather(batches, _STRETCHES)
        repeated = found["state"] == 2
        unsure, compared = np.zeros(len(repeated), bool), np.zeros(len(repeated), bool)
        at = np.flatnonzero(~repeated)
        if not len(at):
            return
        at = at[np.lexsort((found["whole"][at], found["seed"][at]))]
        seed, whole = found["seed"][at], found["whole"][at]
        new_seed = np.concatenate(([True], seed[1:] != seed[:-1]))
        classes = np.flatnonzero(new_seed | np.concatenate(([True], whole[1:] != whole[:-1])))
        copies = np.diff(np.append(classes, len(at)))
        many = (copies > 1) | (np.maximum.reduceat(found["state"][at], classes) > 0)
        repeated[at] = np.repeat(many, copies)
        groups = np.flatnonzero(new_seed[classes])
        per_group = np.diff(np.append(groups, len(classes)))
        mixed = np.repeat((per_group > 1) & np.logical_or.reduceat(~many, groups), per_group)
        unsure[at[classes[mixed & ~many]]] = True
        compared[at[classes[mixed & many]]] = True
        found["judge"] = _part_of_seed(found["seed"], parts).astype(np.int32)
        found["judge"][at[classes[mixed & np.repeat(per_group > _RUNS_TOGETHER, per_group)]]] = -1
        found["kind"] = repeated + 2 * unsure + 4 * compared
        told = np.flatnonzero(found["kind"])
        yield from _answer({k: found[k][told] for k in _FINDINGS}, parts)

    return run


def _runs(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.int32).reshape(-1, 3)


def _standing_again(hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it stands here more than once."""
    order = np.argsort(hashes)
    runs = run_starts(hashes[order])
    copies = np.diff(np.append(runs, len(order)))
    again = np.zeros(len(hashes), bool)
    again[order] = np.repeat(copies > 1, copies)
    return again


def _runs_of(chosen: np.ndarray, ranges: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The chosen ones of all windows of some ranges, as runs that lie in one range each."""
    before = np.concatenate(([0], np.cumsum(ranges["size"])))
    fresh, last = chosen.copy(), chosen.copy()
    border = np.zeros(len(chosen) + 1, bool)
    border[before] = True
    fresh[1:] &= ~chosen[:-1] | border[1:-1]
    last[:-1] &= ~chosen[1:] | border[1:-1]
    first, end = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    of = np.searchsorted(before, first, "right") - 1
    return {"id": ranges["id"][of], "check": ranges["check"][of], "low": ranges["low"][of] + first - before[of], "size": end - first}


def _deal_single_windows(ranges: dict[str, np.ndarray], hashes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Send every distinct window to the task of its hash. Those that stand here more than once are
    known to repeat; one of them goes along to be compared with others."""
    of = np.repeat(np.arange(len(ranges["size"])), ranges["size"])
    again = _standing_again(hashes)
    known = _runs_of(again & (ranges["open"][of] == 1), ranges)
    one = np.unique(hashes, return_index=True)[1]
    before = np.cumsum(ranges["size"]) - ranges["size"]
    single = {
        "id": ranges["id"][of[one]], "check": ranges["check"][of[one]],
        "low": ranges["low"][of[one]] + one - before[of[one]], "size": np.ones(len(one), np.int32),
        "open": np.where(again[one], 0, ranges["open"][of[one]]), "windows": hashes[one],
    }
    yield deal(part_of(hashes[one], parts), single, {**_RANGES, "windows": np.uint64})
    if len(known["id"]):
        known["open"] = np.full(len(known["id"]), 2, np.int8)
        nothing = [np.zeros(0, np.uint64)] * len(known["id"])
        yield deal(part_of(mix(known["id"].astype(np.uint64)), parts), known, _RANGES, {"windows": nothing})


def _send_windows(length: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash every window of the runs in question and send each run to the task of its seed, or its
    windows to the tasks of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = RollingHash()
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            ids, checks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            together: tuple[list, list] = ([], [])
            apart: tuple[list, list] = ([], [])
            for i, (unsure, compared) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)):
                for packed, is_open in ((unsure, 1), (compared, 0)):
                    for low, size, part in _runs(packed).tolist():
                        at = offsets[i] + low
                        runs, hashes = apart if part < 0 else together
                        hashes.append(roller.grams(roller.prefixes(data[at : at + size + length - 1]), length))
                        runs.append((part, ids[i], checks[i], low, size, is_open))
            for runs, hashes in (together, apart):
                if not runs:
                    continue
                columns = dict(zip(("part", *_RANGES), (np.array(c) for c in zip(*runs, strict=True)), strict=True))
                if runs is together[0]:
                    yield deal(columns["part"], columns, _RANGES, {"windows": hashes})
                else:
                    yield from _deal_single_windows(columns, np.concatenate(hashes), parts)

    return run


def _judge_windows(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Find the windows in question that stand anywhere else."""
    found = gather(batches, _RANGES | {"windows": np.uint64})
    hashes = found.pop("windows")
    known = found["open"] == 2
    ranges = {k: v[~known] for k, v in found.items()}
    judged = _runs_of(_standing_again(hashes) & np.repeat(ranges["open"] == 1, ranges["size"]), ranges)
    settled = {k: np.concatenate([found[k][known], v]) for k, v in judged.items()}
    n = len(settled["id"])
    yield from _answer(settled | {"judge": np.zeros(n, np.int32), "kind": np.ones(n, np.int8)}, parts)


def _cut(text_index: int, length: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            texts = columns[text_index].cast(pa.large_binary()).fill_null(b"").to_pylist()
            sizes = [len(t) for t in texts]
            removed: list[list[dict]] = [[] for _ in texts]
            for i, (one, other) in enumerate(zip(columns[-2].to_pylist(), columns[-1].to_pylist(), strict=True)):
                if one or other:
                    runs = _runs((one or b"") + (other or b"")).astype(np.int64)
                    keep, at = [], 0
                    for a, b in zip(*(x.tolist() for x in covered(runs[:, 0], runs[:, 0] + runs[:, 1] + length - 1)), strict=True):
                        keep.append(texts[i][at:a])
                        removed[i].append({"start": a, "end": b})
                        at = b
                    texts[i] = b"".join([*keep, texts[i][at:]])
            added = [pa.array(sizes, pa.int64()), pa.array(texts, pa.binary()), pa.array(removed, schema.field("removed").type)]
            yield pa.RecordBatch.from_arrays([*columns[:-2], *added], names=schema.names)

    return run


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, seed_bytes: int = 240, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find every byte that lies in a string of ``length`` bytes which also begins elsewhere.

    Returns the columns of ``docs`` plus ``n_bytes``, ``kept`` (the remaining bytes, which may end
    inside a character) and ``removed`` (maximal byte intervals cut). Strings are compared within
    a text and across texts, overlaps included, but never reach over the end of a text; they are
    judged on the texts as they come in, so all copies go. Null texts count as empty; texts
    shorter than ``length`` stay whole; rows that repeat a text are each other's copies. Columns
    of ``docs`` named like the added ones are replaced. ``seed_bytes`` (below ``length``) weighs
    the number of seeds against the windows compared at the edges of repeats; it does not change
    the result.
    """
    parts = task_count(docs)
    shared_dir(docs.sparkSession)
    docs = without(docs, "n_bytes", "kept", "removed")
    texts = identified(docs, id_column, text_column)
    judged = (
        texts.mapInArrow(_send_stretches(length, seed_bytes, parts), packed_schema(_STRETCHES))
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_judge_stretches(parts), packed_schema(_FINDINGS))
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_by_document, _FOUND)
        .checkpoint()
    )
    asked = judged.where((F.length("unsure") > 0) | (F.length("compared") > 0))
    edges = (
        texts.join(asked, ["__id", "__check"])
        .select("__id", "__check", "__text", "unsure", "compared")
        .mapInArrow(_send_windows(length, parts), packed_schema({**_RANGES, "windows": np.uint64}))
        .repartitionById(parts, F.col("part"))
        .mapInArrow(lambda batches: _judge_windows(batches, parts), packed_schema(_FINDINGS))
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_by_document, _FOUND)
        .select("__id", "__check", F.col("repeated").alias("__edges"))
    )
    names = docs.columns
    joined = (
        docs.withColumns({"__id": row_id(id_column), "__check": text_check(text_column)})
        .join(judged.select("__id", "__check", F.col("repeated").alias("__repeated")), ["__id", "__check"], "left")
        .join(edges, ["__id", "__check"], "left")
        .select(*[F.col(f"`{c}`") for c in names], "__repeated", "__edges")
    )
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    added = [T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()), T.StructField("removed", span)]
    schema = T.StructType([*docs.schema.fields, *added])
    return joined.mapInArrow(_cut(names.index(text_column), length, to_arrow_schema(schema)), schema)


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed as repeated strings, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
