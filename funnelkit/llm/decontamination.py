"""Benchmark passages in documents, also when their parts were put in another order.

A test item leaks when a document contains most of its words in pieces of some
length.  Short word sequences (seeds) that a document shares with an item show
where to look.  There, greedy string tiling (Wise, 1993) covers the item: the
longest common sequence of unmarked words is marked as a tile, again and again,
until none of ``seed_words`` words is left.  Rolling hashes of the seeds
(Karp-Rabin) give the matches: seeds in step in both texts join to one long
match.  The share of the item's words under tiles decides.

Documents stay where they are.  The items come to them in blocks of bounded
size, so a benchmark of any size can be used.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.words import PUNCTUATION, ngrams, same_text, slices, words_of

BLOCK_CHARS = 20_000_000


@dataclass
class Items:
    """A block of test items: seed hashes in order, and the item and word where each stands."""

    ids: np.ndarray
    sizes: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    word: np.ndarray
    seed_words: int


def index_items(ids: np.ndarray, texts: pa.Array, seed_words: int) -> Items:
    """Items without any seed (fewer than ``seed_words`` words) can't be found."""
    words = words_of(texts, PUNCTUATION, fold_case=True)
    starts = same_text(words.offsets, seed_words)
    seeds = ngrams(words.hashes, seed_words)[starts]
    order = np.argsort(seeds, kind="stable")
    item = words.text_of_word()[starts][order]
    return Items(ids, np.diff(words.offsets), seeds[order], item, (starts[order] - words.offsets[item]), seed_words)


def tile(item_word: np.ndarray, doc_word: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Tiles (item start, document start, words) from the places of all shared seeds, longest first."""
    order = np.lexsort((item_word, doc_word - item_word))
    first, second = item_word[order], doc_word[order]
    cut = np.flatnonzero((np.diff(first) != 1) | (np.diff(second) != 1)) + 1
    bounds = np.concatenate([[0], cut, [len(first)]])
    matches = [(-(b - a) - seed_words + 1, int(first[a]), int(second[a])) for a, b in zip(bounds, bounds[1:], strict=False)]
    heapq.heapify(matches)
    used_item, used_doc, tiles = set(), set(), []
    while matches:
        size, at, there = heapq.heappop(matches)
        free = [k for k in range(-size) if at + k not in used_item and there + k not in used_doc]
        if len(free) == -size:
            tiles.append((at, there, -size))
            used_item.update(range(at, at - size))
            used_doc.update(range(there, there - size))
            continue
        # Others have marked parts of this match; what is left of it waits its turn.
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else ():
            if len(part) >= seed_words:
                heapq.heappush(matches, (-len(part), at + int(part[0]), there + int(part[0])))
    return tiles


def find_in_texts(texts: pa.Array, items: Items, min_coverage: float) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, covered words, tiles) for the texts that hold enough of an item."""
    for low, high in slices(texts):
        words = words_of(texts.slice(low, high - low), PUNCTUATION, fold_case=True)
        starts = same_text(words.offsets, items.seed_words)
        grams = ngrams(words.hashes, items.seed_words)[starts]
        left = np.searchsorted(items.seeds, grams)
        hit = np.flatnonzero(items.seeds[np.minimum(left, len(items.seeds) - 1)] == grams) if len(items.seeds) else []
        if not len(hit):
            continue
        left = left[hit]
        count = np.searchsorted(items.seeds, grams[hit], side="right") - left
        entry = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        doc_word = np.repeat(starts[hit], count)
        text = np.searchsorted(words.offsets, doc_word, side="right") - 1
        item, item_word = items.item[entry], items.word[entry]
        order = np.lexsort((item, text))
        cuts = np.flatnonzero((np.diff(text[order]) != 0) | (np.diff(item[order]) != 0)) + 1
        for pair in np.split(order, cuts):
            one = item[pair[0]]
            needed = min_coverage * items.sizes[one]
            if len(np.unique(item_word[pair])) * items.seed_words < needed:
                continue
            tiles = tile(item_word[pair], doc_word[pair], items.seed_words)
            covered = sum(size for _, _, size in tiles)
            if covered >= needed:
                yield low + int(text[pair[0]]), int(one), covered, len(tiles)


def item_blocks(benchmark: DataFrame, seed_words: int, block_chars: int = BLOCK_CHARS) -> Iterator[Items]:
    """The benchmark's items in blocks of about ``block_chars`` characters (one item at least)."""
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = usable.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for number in range(blocks):
        block = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        yield index_items(block["item_id"].to_numpy(), block["text"].combine_chunks(), seed_words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """One row for each document and test item it contains.

    doc_id, item_id, item_words, covered_words, tiles and coverage, which is at
    least ``min_coverage``.  Words are compared without ASCII punctuation and
    with A-Z lower-cased.  Null and empty texts hold nothing and leak nothing;
    a repeated row or item text gives its rows again.
    """
    schema = "doc_id long, item_id long, item_words long, covered_words long, tiles long"
    names = [field.split()[0] for field in schema.split(", ")]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, seed_words):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                rows = np.array(list(find_in_texts(batch.column(1), items, min_coverage)), np.int64).reshape(-1, 4).T
                columns = [items.ids[rows[1]], items.sizes[rows[1]], rows[2], rows[3]]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[0])), *map(pa.array, columns)], names)

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the rows that contain a test item; rows are filtered in place."""
    for items in item_blocks(benchmark, seed_words):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).fill_null("")
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[text for text, *_ in find_in_texts(texts, shared.value, min_coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain benchmark items."""
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(*tables)
