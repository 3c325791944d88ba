"""Packing of tokenised documents into training sequences of fixed length.

Long documents are cut into full sequences and a rest.  Filling sequences with
the pieces is a cutting-stock problem: a sequence is a roll, a pattern says how
many pieces of each length it takes.  Column generation (Gilmore and Gomory,
1961) solves its linear program over the histogram of lengths: a knapsack
dynamic program finds the pattern that is worth most at the current prices,
until none pays.  Whole multiples of the patterns are used, and what rounding
leaves is filled first-fit.

Only the histogram reaches the driver.  Pieces are ranked within their length
where they are made, and the rank decides the sequence a piece goes to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.llm.storage import stored
from funnelkit.llm.words import slices, words_of
from funnelkit.llm.workers import kept_for_stage

SEPARATOR = "<|endoftext|>"
# The tokenizer needs hundreds of bytes for each character of a call, but no less time for longer calls than this.
WORDS_A_CALL = 10_000


class WordTokenizer:
    """Token ids of whole texts, each different word tokenised once.

    For tokenizers that never join text across white space.  ``known`` words are
    kept between calls, up to ``most`` of them, as sorted hashes.
    """

    def __init__(self, path: str, most: int = 1 << 20):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self._forget()

    def _forget(self) -> None:
        # Word ``known[i]`` has the ids from ``starts[entries[i]]`` to the next start.
        self.known, self.entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _tokenise(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one call, told apart by the special token between them, and their numbers."""
        plain = [w if SEPARATOR not in w else "" for w in words]
        # This call leaves out the places of tokens in the text, which cost as much as the ids.
        (found,) = self.tokenizer.encode_batch_fast([SEPARATOR.join(plain)], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        parts = np.flatnonzero(ids == self.separator)
        sizes = np.diff(np.concatenate([[-1], parts, [len(ids)]])) - 1
        ids = ids[ids != self.separator]
        if special := [i for i, w in enumerate(words) if SEPARATOR in w]:
            pieces = np.split(ids, np.cumsum(sizes)[:-1])
            for i in special:
                pieces[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
                sizes[i] = len(pieces[i])
            ids = np.concatenate(pieces)
        return ids, sizes

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenise the words at ``starts`` to ``ends`` of ``data``; ``hashes`` ascend and are new."""
        parts = []
        for low in range(0, len(hashes), WORDS_A_CALL):
            spans = zip(starts[low : low + WORDS_A_CALL].tolist(), ends[low : low + WORDS_A_CALL].tolist(), strict=True)
            parts.append(self._tokenise([data[a:b].tobytes().decode() for a, b in spans]))
        place = np.searchsorted(self.known, hashes)
        entries = np.arange(len(self.known), len(self.known) + len(hashes), dtype=np.int32)
        self.known, self.entries = np.insert(self.known, place, hashes), np.insert(self.entries, place, entries)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate([sizes for _, sizes in parts])))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text starts and ends in it."""
        words = words_of(texts)
        if not len(words.hashes):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        different, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self._forget()
        at = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != different[inside]
        if new.any():
            self._learn(different[new], words.data, words.starts[first[new]], words.ends[first[new]])
        entry = self.entries[np.searchsorted(self.known, different)][place]
        starts, sizes = self.starts[entry], self.starts[entry + 1] - self.starts[entry]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[words.offsets]


def _knapsack(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` (ascending) within ``capacity``, as counts."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fitting:
            value = best[room - sizes[:fitting]] + worth[:fitting]
            top = int(np.argmax(value))
            if value[top] > best[room] + 1e-12:
                best[room], choice[room] = value[top], top
    counts, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), counts


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) and how often to use them; together exactly ``demand``.

    Pricing stops once the linear program is within ``gap`` of its bound.
    """
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes).astype(np.float64)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    while True:
        prices = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = _knapsack(sizes, prices, capacity)
        if value <= 1 + 1e-9 or used.sum() * (1 - 1 / value) <= gap * used.sum():
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        patterns[:, out] = pattern
        used = used - ratio[out] * change
        used[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    whole = np.floor(np.maximum(used, 0) + 1e-7).astype(np.int64)
    columns = np.rint(patterns).astype(np.int64)
    left = demand - columns @ whole
    result = [(columns[:, i], int(n)) for i, n in enumerate(whole) if n]
    while (left < 0).any():  # rounding errors of the program; use one pattern less
        pattern, n = result.pop()
        left = left + pattern * n
    return result + [(p, 1) for p in _first_fit(sizes, left, capacity)]


def _first_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Fill one sequence after the other with the longest pieces that fit."""
    left, patterns = left.copy(), []
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        left -= pattern
        patterns.append(pattern)
    return patterns


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int, step: int) -> DataFrame:
    """The pieces of all documents, ranked among those of like length from the same task."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "bin", "rank"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task finds the words that its forerunners in this process learned.
        tokenizer = kept_for_stage(tokenizer_path, lambda: WordTokenizer(tokenizer_path))
        part, ranks = TaskContext.get().partitionId(), np.zeros(length // step + 2, dtype=np.int64)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, ends = tokenizer.encode(batch.column(1).slice(a, b - a))
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                bounds = ends + np.arange(len(ends))
                sizes = np.diff(bounds)
                pieces = -(-sizes // length)
                text = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                size = np.minimum(sizes[text] - start, length)
                data, low = ids.tobytes(), (bounds[text] + start) * 4
                sums = [zlib.crc32(data[i:j]) for i, j in zip(low.tolist(), (low + size * 4).tolist(), strict=True)]
                bins, rank = -(-size // step), np.empty(len(size), dtype=np.int64)
                for one in np.unique(bins):
                    same = np.flatnonzero(bins == one)
                    rank[same] = ranks[one] + np.arange(len(same))
                    ranks[one] += len(same)
                columns = [start, size, np.array(sums, np.int64), sizes[text], np.full(len(text), part), bins, rank]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(a + text)), *map(pa.array, columns)], names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, ", ".join(f"{n} long" for n in names)
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096, step: int = 8
) -> DataFrame:
    """Where every piece of every document goes in sequences of ``length`` tokens.

    A document's tokens and ``end_id`` are cut every ``length`` tokens.  Per
    piece: doc_id, start (in its document), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset (in the
    sequence, without gaps).  Lengths are planned in steps of ``step`` tokens,
    which bounds the padding by that much for each piece.

    A null or empty text is the end id alone.  Every row of ``docs`` is a
    document, also if its ``doc_id`` is null or repeated.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path, end_id, length, step), "pieces")
    counts = pieces.groupBy("part", "bin").agg(F.count("*").alias("n"))
    histogram = {r["bin"]: r["n"] for r in counts.groupBy("bin").agg(F.sum("n").alias("n")).collect()}
    sizes = np.array(sorted(histogram), dtype=np.int64)
    plan = cutting_patterns(sizes, np.array([histogram[s] for s in sizes], dtype=np.int64), length // step)

    # Each pattern offers places to the ranks of a length: first rank, pieces a sequence, first sequence.
    places: dict[int, list[tuple[int, int, int]]] = {int(s): [] for s in sizes}
    taken, sequence = np.zeros(len(sizes), dtype=np.int64), 0
    for pattern, times in plan:
        for i in np.flatnonzero(pattern):
            places[int(sizes[i])].append((int(taken[i]), int(pattern[i]), sequence))
        taken += pattern * times
        sequence += times

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, ranks = batch.column("bin").to_numpy(), batch.column("rank").to_numpy()
            found = np.empty(len(bins), dtype=np.int64)
            for one in np.unique(bins):
                first, each, start = np.array(places[int(one)]).T
                same = bins == one
                row = np.searchsorted(first, ranks[same], side="right") - 1
                found[same] = start[row] + (ranks[same] - first[row]) // each[row]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(found)], [*batch.schema.names[:5], "sequence_id"])

    # Ranks within a task become ranks within the corpus.
    before = Window.partitionBy("bin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("part", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = pieces.join(shifts, ["part", "bin"]).select(*columns, "bin", (F.col("rank") + F.col("shift")).alias("rank"))
    placed = ranked.mapInArrow(place, ", ".join(f"{c} long" for c in [*columns, "sequence_id"]))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; the tokenizer lies in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
