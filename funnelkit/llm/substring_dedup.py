"""Removal of long word sequences that occurred before.

Repeats are found by recompression (Jez, 2013).  In each round, runs of one
symbol and pairs of neighbours become new symbols.  A name is a hash of what it
stands for, so all tasks name alike without exchanging anything, and equal
passages get equal symbols in their interior wherever they stand.

A symbol depends on its words and on a few around them.  That range is tracked
exactly: whatever lies inside a window is the same wherever the window's words
recur.  So a window can only be a repeat if every symbol determined within it
occurs at least twice.  The few windows that pass are compared by a 64-bit hash
of all their words, and the first place of each repeated window is stored with
a second hash; one more pass over the texts removes what came later, if both
hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import SortedArrays, write_arrays
from funnelkit.llm.words import Words, counted, mix, ngrams, same_text, slices, words_of

ROUNDS = 3
SLICE = 1 << 21
WINDOWS = 1 << 20


def recompress(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after ``rounds``, and for each the words ``low:high`` that determine it."""
    name, text = words.hashes, words.text_of_word()
    low = np.arange(len(name))
    high = low + 1
    for number in range(rounds):
        if not len(name):
            break
        # Runs of equal symbols; a run also depends on both its neighbours, which end it.
        start = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])))
        end = np.append(start[1:], len(name))
        name, text, low, high = _joined(name, text, low, high, start, end)
        # Pairs of a left and a right symbol.  Which side a symbol takes is part of its name.
        left = (mix(name + np.uint64(number + 1)) >> np.uint64(63)).astype(bool)
        pair = np.append(left[:-1] & ~left[1:] & (text[1:] == text[:-1]), False)
        second = np.append(False, pair[:-1])
        before, after = _neighbours(text, low, high)
        alone = ~pair & ~second
        low = np.where(alone & ~left, np.minimum(low, before), low)
        high = np.where(alone & left, np.maximum(high, after), high)
        first = np.flatnonzero(pair)
        name = name.copy()
        name[first] = mix(name[first] * np.uint64(0xD1342543DE82EF95) + name[first + 1])
        low[first], high[first] = np.minimum(low[first], low[first + 1]), np.maximum(high[first], high[first + 1])
        name, text, low, high = (x[~second] for x in (name, text, low, high))
    return name, low, high


def _neighbours(text: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the symbols before and after reach; a text's edge counts as a word beyond it."""
    same = text[1:] == text[:-1]
    return np.append(low[0] - 1, np.where(same, low[:-1], low[1:] - 1)), np.append(np.where(same, high[1:], high[:-1] + 1), high[-1] + 1)


def _joined(name, text, low, high, start, end):
    before, after = _neighbours(text, low, high)
    count = (end - start).astype(np.uint64)
    joined = np.where(count > 1, mix(name[start] ^ mix(count)), name[start])
    low, high = np.minimum.reduceat(low, start), np.maximum.reduceat(high, start)
    return joined, text[start], np.minimum(low, before[start]), np.maximum(high, after[end - 1])


def _symbols(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols that some window of ``size`` words determines."""
    name, low, high = recompress(words)
    text = words.text_of_word()
    inside = (high - low <= size) & (low >= 0) & (high <= len(text))
    name, low, high = name[inside], low[inside], high[inside]
    within = text[low] == text[high - 1] if len(low) else np.empty(0, dtype=bool)
    return name[within].view(np.int64), low[within], high[within]


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows and two hashes of each."""
    starts = same_text(words.offsets, size)
    keys, second = (ngrams(words.hashes, size, seed)[starts].view(np.int64) if len(starts) else np.empty(0, np.int64) for seed in (0, 1))
    return starts, keys, second


def _possible(words: Words, size: int, repeated: SortedArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows all of whose determined symbols are repeated."""
    name, low, high = _symbols(words, size)
    once = repeated.find(name)[0] < 0
    # A symbol found once rules out the windows from high - size to low.
    change = np.zeros(len(words.hashes) + 2, dtype=np.int64)
    np.add.at(change, np.maximum(high[once] - size, 0), 1)
    np.add.at(change, low[once] + 1, -1)
    starts, keys, second = _windows(words, size)
    open_ = np.cumsum(change)[starts] == 0
    return starts[open_], keys[open_], second[open_]


def repeated_windows(docs: DataFrame, size: int) -> SortedArrays:
    """First place (document, word) and second hash of every window that starts more than once, and of a few others."""

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch.column(1) for batch in batches)
        parts = (texts.slice(a, b - a) for texts in columns for a, b in slices(texts, SLICE))
        yield from counted(_symbols(words_of(part), size)[0] for part in parts)

    counts = docs.mapInArrow(symbols, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    repeated, _ = write_arrays(counts.where("n > 1").select("key"), {}, "repeated-symbols")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            texts, ids = batch.column(1), batch.column(0).to_numpy()
            for a, b in slices(texts, SLICE):
                words = words_of(texts.slice(a, b - a))
                starts, keys, second = _possible(words, size, repeated)
                text = np.searchsorted(words.offsets, starts, side="right") - 1
                yield np.array([keys, ids[a + text], starts - words.offsets[text], second])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first place of a window among many, so that a frequent one makes few rows.
        waiting, rows = [], 0
        for part in chain(places(batches), [None]):
            if part is not None:
                waiting.append(part)
                rows += part.shape[1]
            if waiting and (part is None or rows >= WINDOWS):
                found = np.concatenate(waiting, axis=1)
                found = found[:, np.lexsort(found[::-1])]
                found = found[:, np.append(True, found[0, 1:] != found[0, :-1])] if found.size else found
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["key", "doc", "word", "second"])
                waiting, rows = [], 0

    found = docs.mapInArrow(windows, "key long, doc long, word long, second long")
    return write_arrays(found, {"doc": "i8", "word": "i4", "second": "i8"}, "repeated-windows", first=True)[0]


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the text without words that repeat earlier ones.

    A word goes if one of the ``size``-word windows over it also starts earlier:
    in a document with a smaller ``doc_id``, or further up in the same one.  All
    windows are judged on the texts as given.  Words are split at ASCII white
    space; those left are joined by one space.

    A null text has no words.  Rows with one ``doc_id`` are versions of the same
    document and judged each from its own start.  Rows without ``doc_id`` keep
    all their words and make no other row lose any.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = repeated_windows(texts.where("doc_id is not null"), size)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            numbers, valid = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
            for a, b in slices(texts, SLICE):
                words = words_of(texts.slice(a, b - a))
                starts, keys, second = _windows(words, size)
                at, first = known.find(keys)
                text = np.searchsorted(words.offsets, starts, side="right") - 1
                doc, place = numbers[a + text], starts - words.offsets[text]
                later = (at >= 0) & (first["second"] == second) & valid[a + text]
                later &= (first["doc"] < doc) | (first["doc"] == doc) & (first["word"] < place)
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(change, starts[later], 1)
                np.add.at(change, starts[later] + size, -1)
                gone = np.cumsum(change)[:-1] > 0
                yield _kept(ids.slice(a, b - a), words, gone)

    return texts.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def _kept(ids: pa.Array, words: Words, gone: np.ndarray) -> pa.RecordBatch:
    removed = np.append(0, np.cumsum(gone))[words.offsets]
    data, kept = words.data.tobytes(), []
    for low, high in zip(words.offsets, words.offsets[1:], strict=False):
        left = low + np.flatnonzero(~gone[low:high])
        kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]))
    columns = [ids, pa.array(np.diff(words.offsets)), pa.array(np.diff(removed)), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the words that are left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
