"""Packed rows: whole numpy arrays travel through a shuffle as binary columns.

A task that has millions of small entries for other tasks sends one row per receiving task
instead of one per entry, which keeps shuffles near the size of the entries themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from starloom.llm.textbytes import run_starts


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The receiving task of each hash, by its leading 32 bits."""
    scaled = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return scaled.astype(np.uint16 if parts < 1 << 16 else np.int64)


def packed_schema(kinds: Mapping[str, type]) -> str:
    return ", ".join(["part int", *(f"`{name}` binary" for name in kinds)])


def deal(
    part: np.ndarray,
    columns: Mapping[str, np.ndarray],
    kinds: Mapping[str, type],
    lists: Mapping[str, Sequence[np.ndarray]] | None = None,
) -> pa.RecordBatch:
    """One row per receiving task, holding the entries for it column by column.

    ``lists`` adds columns in which an entry is an array of any length; they arrive end to end,
    so another column has to tell the lengths.
    """
    order = np.argsort(part, kind="stable")
    part = part[order]
    bounds = np.append(run_starts(part), len(part))
    arrays = [pa.array(part[bounds[:-1]].astype(np.int32))]
    for name, kind in kinds.items():
        arrays.append(sliced_bytes(columns[name][order].astype(kind, copy=False), bounds))
    for values in (lists or {}).values():
        ordered = [values[i] for i in order]
        ends = np.concatenate(([0], np.cumsum([len(x) for x in ordered])))
        arrays.append(sliced_bytes(np.concatenate(ordered), ends[bounds]))
    return pa.RecordBatch.from_arrays(arrays, names=["part", *kinds, *(lists or {})])


def sliced_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of values[bounds[i]:bounds[i + 1]]."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = (bounds * width).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def gather(batches: Iterable[pa.RecordBatch], kinds: Mapping[str, type]) -> dict[str, np.ndarray]:
    """All entries that packed rows hold, column by column; the reverse of ``deal``."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            found[name] += [np.frombuffer(row.as_buffer(), kind) for row in batch.column(name)]
    return {name: np.concatenate(arrays) for name, arrays in found.items()}
