"""Large read-only tables of numbers for lookups from every task.

Rows are spread by their 64-bit key over sorted shards.  Each shard is written
by one task as plain arrays in the cluster's shared folder; workers map these
files into memory and search them, so a table may be larger than memory and
nothing of it passes through the driver but the list of its files.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored
from funnelkit.llm.words import mix
from funnelkit.llm.workers import kept_for_stage
from funnelkit.session import state_folder

PART_ROWS = 1_000_000


def _local(uri: str) -> str | None:
    parts = urlparse(uri)
    return unquote(parts.path) if parts.scheme in ("", "file") else None


def _create(uri: str):
    path = _local(uri)
    if path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        return open(path, "wb")
    system, name = pyarrow.fs.FileSystem.from_uri(uri)
    return system.open_output_stream(name)


def _mapped(uri: str, kind: str) -> np.ndarray:
    """The file as an array.  A file in a remote store is copied to an unnamed local one first."""

    def open_() -> np.ndarray:
        if path := _local(uri):
            return np.memmap(path, dtype=kind, mode="r")
        system, name = pyarrow.fs.FileSystem.from_uri(uri)
        with system.open_input_stream(name) as source, tempfile.TemporaryFile() as copy:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            return np.memmap(copy, dtype=kind, mode="r")

    return kept_for_stage((uri, kind), open_)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of all 64-bit integers, in order."""
    return ((keys >> 32) + (1 << 31)) * shards >> 32


def shard_column(key: Column, shards: int) -> Column:
    return F.shiftright((F.shiftright(key, 32) + (1 << 31)) * shards, 32).cast("int")


class SortedArrays:
    """``columns`` maps each value column to its NumPy type; ``files`` is (shard, rows, path)."""

    def __init__(self, files: list[tuple[int, int, str]], columns: dict[str, str], shards: int):
        self.columns, self.shards = columns, shards
        self.paths = {shard: path for shard, _, path in files}
        rows = np.zeros(shards + 1, dtype=np.int64)
        for shard, count, _ in files:
            rows[shard + 1] = count
        self.first = np.cumsum(rows)

    def __len__(self) -> int:
        return int(self.first[-1])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Row number of every key (-1 if absent) and its values (0 if absent)."""
        wanted, place = np.unique(keys, return_inverse=True)
        at = np.full(len(wanted), -1, dtype=np.int64)
        values = {name: np.zeros(len(wanted), dtype=kind) for name, kind in self.columns.items()}
        cuts = np.searchsorted(shard_of(wanted, self.shards), np.arange(self.shards + 1))
        for shard, path in self.paths.items():
            low, high = cuts[shard], cuts[shard + 1]
            if low == high:
                continue
            stored = _mapped(f"{path}.key", "i8")
            row = np.minimum(np.searchsorted(stored, wanted[low:high]), len(stored) - 1)
            hit = np.flatnonzero(stored[row] == wanted[low:high])
            at[low + hit] = self.first[shard] + row[hit]
            for name, kind in self.columns.items():
                values[name][low + hit] = _mapped(f"{path}.{name}", kind)[row[hit]]
        return at[place], {name: column[place] for name, column in values.items()}


def merged_runs(keys: np.ndarray, columns: list[np.ndarray], first: bool) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted keys once each, with the sums of their columns or with the first row's values."""
    if not len(keys):
        return keys, columns
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], [column[starts] if first else np.add.reduceat(column, starts) for column in columns]


def _gathered(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Keys and columns of about ``PART_ROWS`` rows at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            waiting.append(batch)
        if waiting and (batch is None or sum(b.num_rows for b in waiting) >= PART_ROWS):
            table = pa.Table.from_batches(waiting)
            yield table["key"].to_numpy(), [table[c].to_numpy() for c in columns]
            waiting = []


def write_arrays(
    rows: DataFrame,
    columns: dict[str, str],
    name: str,
    summary: Callable[[np.ndarray, dict[str, np.ndarray]], pa.RecordBatch] | None = None,
    summary_schema: str = "",
    first: bool = False,
) -> tuple[SortedArrays, DataFrame]:
    """Store ``rows`` (``key`` long and ``columns``) sorted by key.  Rows with equal keys are added up,
    or, with ``first``, the smallest of them (by its columns, in their order) is stored.

    ``summary`` may return further rows about each part that is written; they
    come back as a DataFrame (with the columns ``shard``, ``rows`` and ``path``
    null), stored beside the arrays.  A task that is repeated writes new files,
    and only the files of the task that counted are used.
    """
    spark = rows.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = state_folder(spark, name)
    listing = pa.schema([("shard", pa.int32()), ("rows", pa.int64()), ("path", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, files, count, shard = f"{folder}/{uuid.uuid4().hex}", {}, 0, 0
        waiting: tuple[np.ndarray, list[np.ndarray]] | None = None

        def put(keys: np.ndarray, values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal count
            for label, kind, part in zip(["key", *columns], ["i8", *columns.values()], [keys, *values], strict=True):
                if label not in files:
                    files[label] = _create(f"{path}.{label}")
                files[label].write(np.ascontiguousarray(part, dtype=kind).tobytes())
            count += len(keys)
            if summary and len(keys):
                found = summary(keys, dict(zip(columns, values, strict=True)))
                blank = [pa.nulls(found.num_rows, field.type) for field in listing]
                yield pa.RecordBatch.from_arrays([*blank, *found.columns], [*listing.names, *found.schema.names])

        for keys, values in _gathered(batches, list(columns)):
            shard = int(shard_of(keys[:1], shards)[0])
            if waiting:
                keys, values = np.append(waiting[0], keys), [np.append(a, b) for a, b in zip(waiting[1], values, strict=True)]
            keys, values = merged_runs(keys, values, first)
            yield from put(keys[:-1], [v[:-1] for v in values])
            waiting = keys[-1:], [v[-1:] for v in values]
        if waiting:
            yield from put(*waiting)
            for file in files.values():
                file.close()
            own = [pa.array([x], field.type) for x, field in zip((shard, count, path), listing, strict=True)]
            extra = summary(np.empty(0, np.int64), {c: np.empty(0, np.int64) for c in columns}).schema if summary else []
            yield pa.RecordBatch.from_arrays(
                [*own, *(pa.nulls(1, field.type) for field in extra)], [*listing.names, *(field.name for field in extra)]
            )

    placed = rows.select("key", *columns).repartitionById(shards, shard_column(F.col("key"), shards))
    schema = "shard int, rows long, path string" + (f", {summary_schema}" if summary else "")
    result = stored(placed.sortWithinPartitions("key", *(columns if first else [])).mapInArrow(write, schema), f"{name}-files")
    files = [tuple(r) for r in result.where("path is not null").select("shard", "rows", "path").collect()]
    return SortedArrays(files, columns, shards), result.where("path is null")


class IdSet:
    """Ids that tasks can look up without a join."""

    def __init__(self, ids: DataFrame):
        """``ids``: a DataFrame with one column of longs; nulls are left out."""

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(self._keys(batch.column(0).to_numpy()))], ["key"])

        rows = ids.toDF("id").where("id is not null").mapInArrow(keys, "key long")
        self.arrays, _ = write_arrays(rows, {}, "ids")

    @staticmethod
    def _keys(ids: np.ndarray) -> np.ndarray:
        return mix(ids.astype(np.int64).view(np.uint64)).view(np.int64)

    def holds(self, ids: pa.Array) -> np.ndarray:
        """Which of ``ids`` are in the set; a null never is."""
        found = self.arrays.find(self._keys(ids.fill_null(0).to_numpy()))[0] >= 0
        return found & ids.is_valid().to_numpy(zero_copy_only=False)
