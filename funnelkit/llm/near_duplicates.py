"""Groups of near-duplicate documents by weighted MinHash.

Documents are compared as multisets of five-word shingles: the sum of the
smaller counts over that of the larger ones is at least ``similarity``.

BagMinHash (Ertl, 2018) turns a multiset into a signature.  Every shingle emits
points of Poisson processes, one process for each of the weight intervals
[0, 1), [1, 2), [2, 4), [4, 8) ... that its count reaches; a point carries a
weight and counts only below the shingle's own.  Each register keeps the
earliest point sent to it.  Points come in order of time, so almost all
shingles are done after their first, and two signatures agree in a register
with the probability of the weighted similarity.

Equal bands of registers put documents into common buckets.  The members of a
bucket are compared with one of them, its head, so the work grows with the
members and not with their pairs.  The members that their heads did not draw in
then meet all members of their buckets that are in other classes, in blocks of
bounded size: first by signature, then by their counted shingles.  A block
returns only the links that join classes, never its pairs.
A byte of each register rules out unlike pairs; what it leaves is checked
on the texts themselves.  Texts that are word for word the same take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import IdSet
from funnelkit.llm.storage import stored
from funnelkit.llm.words import PUNCTUATION, Words, mix, ngrams, same_text, slices, words_of

BANDS, ROWS = 20, 4
# The bands take the first registers; all of them rule out unlike pairs.
REGISTERS = 128
SHINGLE = 5
# Members of a large bucket are compared in blocks of about this many.
BLOCK = 512
# Long texts count as several members, one more for so many words.
LONG = 1000
PLACE = ("bucket", "part", "apart_part")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; a shorter text is one shingle."""
    starts = same_text(words.offsets, size)
    text = np.searchsorted(words.offsets, starts, side="right") - 1
    grams = ngrams(words.hashes, size)[starts] if len(starts) else np.empty(0, np.uint64)
    count = np.diff(words.offsets)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [mix(np.uint64(count[t]) + ngrams(words.hashes[words.offsets[t] : words.offsets[t + 1]], count[t])[0]) for t in short]
    return np.append(text, short), np.append(grams, np.array(whole, np.uint64))


def _counted(text: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (grams[1:] != grams[:-1]))) if len(text) else order
    return text[first], grams[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, grams: np.ndarray, weight: np.ndarray, texts: int, size: int = REGISTERS) -> np.ndarray:
    """The arrival times in each text's registers (infinite for a text without shingles)."""
    times = np.full(texts * size, np.inf)
    level = np.zeros(len(text), dtype=np.int64)
    parts = [(text, grams, weight, level)]
    while len(more := np.flatnonzero(parts[-1][2] > (1 << parts[-1][3]))):
        parts.append(tuple(x[more] for x in parts[-1][:3]) + (parts[-1][3][more] + 1,))
    text, grams, weight, level = (np.concatenate(x) for x in zip(*parts, strict=True))
    state = mix(grams + GOLDEN * level.astype(np.uint64))
    lowest = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(lowest, 1)
    now, sent, batch = np.zeros(len(text)), 0, 1
    while len(text):
        # The next points of all open processes: when, at which weight and to which register.
        seed = state[:, None] + GOLDEN * np.arange(sent + 1, sent + batch + 1, dtype=np.uint64)
        draw = mix(seed)
        wait = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width[:, None]
        wait[:, 0] += now
        when = np.cumsum(wait, axis=1)
        draw = mix(draw ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        register = ((draw >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        at = lowest[:, None] + ((draw & np.uint64(0xFFFFFFFF)).astype(np.int64) * width[:, None] >> 32)
        counts = at < weight[:, None]
        np.minimum.at(times, (text[:, None] * size + register)[counts], when[counts])
        latest = times.reshape(texts, size).max(axis=1)
        open_ = when[:, -1] < latest[text]
        text, weight, state, lowest, width = (x[open_] for x in (text, weight, state, lowest, width))
        now, sent, batch = when[open_, -1], sent + batch, min(2 * batch, 64)
    return times.reshape(texts, size)


def _sketch(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, a 128-bit hash of its words, the hashes of its bands, a byte of each register and its
    weight in a block; none without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = words_of(batch.column(1).slice(a, b - a), PUNCTUATION, fold_case=True)
                filled = np.flatnonzero(np.diff(words.offsets))
                if not len(filled):
                    continue
                times = signatures(*_counted(*shingles(words)), b - a)[filled]
                bands = np.full((len(filled), BANDS), 0, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * GOLDEN + times[:, row : BANDS * ROWS : ROWS].view(np.uint64))
                within = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
                keys = [
                    np.add.reduceat(mix(words.hashes + GOLDEN * (2 * within + salt).astype(np.uint64)), words.offsets[filled])
                    for salt in (1, 2)
                ]
                listed = pa.ListArray.from_arrays(np.arange(len(filled) + 1, dtype=np.int32) * BANDS, pa.array(bands.view(np.int64).ravel()))
                sample = (mix(times.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)
                sample = pa.array([row.tobytes() for row in sample], pa.binary())
                weight = pa.array(1 + np.diff(words.offsets)[filled] // LONG)
                columns = [batch.column(0).take(pa.array(a + filled)), *(pa.array(k.view(np.int64)) for k in keys), listed, sample, weight]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "text_check", "bands", "sample", "weight"])

    return docs.mapInArrow(sketch, "doc_id long, text_key long, text_check long, bands array<long>, sample binary, weight long")


def overlap(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Weighted similarity of the shingles of each pair of texts."""
    sides = [shingles(words_of(texts, PUNCTUATION, fold_case=True)) for texts in (first, second)]
    pair, grams = (np.concatenate([s[i] for s in sides]) for i in (0, 1))
    own = np.arange(len(pair)) < len(sides[0][0])
    _, at, place = np.unique(mix(grams ^ mix(pair.astype(np.uint64))), return_index=True, return_inverse=True)
    a, b = (np.bincount(place[side], minlength=len(at)) for side in (own, ~own))
    both, either = (np.bincount(pair[at], f(a, b), minlength=len(first)) for f in (np.minimum, np.maximum))
    return both / np.maximum(either, 1)


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: document ids) whose texts are similar enough."""
    wanted = IdSet(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.holds(batch.column(0))))

    texts = stored(docs.mapInArrow(pick, docs.schema), "compared-texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                alike = overlap(part.column(2), part.column(3)) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(alike))

    # The second text has one row for many pairs when its group is large; Spark splits such a join.
    first = stored(pairs.join(texts.toDF("a", "text_a"), "a"), "half-pairs")
    both = first.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(check, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id it is linked to over any number of ``edges`` (a, b).

    Labels spread to neighbours and then jump to the label's own label, until
    nothing changes.  Tables are stored before each join, so that Spark can
    split the rows of a much-linked id.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label")).select("id", F.least("id", "label").alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        spread = stored(labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels")
        jumped = spread.join(spread.select(F.col("id").alias("label"), F.col("label").alias("next")), "label")
        labels = stored(jumped.select("id", "old", F.least("label", "next").alias("label")), "labels")
        changed = labels.where("label <> old").limit(1).count()
        labels = labels.select("id", "label")
        if not changed:
            return labels


def joined_classes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after further ``links`` (a, b) between classes; only the classes are linked anew."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).select("id", F.col("id").alias("label"))
    labels = stored(labels.union(ends).groupBy("id").agg(F.min("label").alias("label")), "labels")
    between = links.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b").select(F.col("from").alias("a"), F.col("to").alias("b"))
    joined = components(between).toDF("label", "joined")
    return stored(labels.join(joined, "label", "left").select("id", F.coalesce("joined", "label").alias("label")), "labels")


def with_heads(members: DataFrame, samples: DataFrame) -> DataFrame:
    """``members`` (id, bucket) of the buckets with several, each with the bucket's head and that one's sample."""
    # A head differs from bucket to bucket, so that a large group is linked in several ways.
    order = F.struct(F.xxhash64("id", "bucket"), "id")
    heads = members.groupBy("bucket").agg(F.min(order)["id"].alias("head"), F.count("*").alias("n")).where("n > 1")
    heads = heads.join(samples.select(F.col("id").alias("head"), F.col("sample").alias("head_sample")), "head").select("bucket", "head", "head_sample")
    return stored(members.join(stored(heads, "heads"), "bucket"), "shared-buckets")


def least_agreement(similarity: float) -> float:
    """As many equal registers as ``similarity`` lets expect, less four standard errors."""
    return REGISTERS * similarity - 4 * np.sqrt(REGISTERS * similarity * (1 - similarity))


def registers(samples: pa.Array) -> np.ndarray:
    """A row of register bytes per signature."""
    return np.frombuffer(b"".join(samples.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def likely_pairs(shared: DataFrame, samples: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of members and heads, without those whose signatures differ too much."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = (registers(batch.column(2)) == registers(batch.column(3))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(equal >= least_agreement(similarity)))

    pairs = shared.where("id <> head").select("id", "head", "head_sample").distinct().join(samples, "id")
    return pairs.select(F.col("id").alias("a"), F.col("head").alias("b"), "sample", "head_sample").mapInArrow(compare, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _blocks(shared: DataFrame, labels: DataFrame, samples: DataFrame) -> DataFrame:
    """Members in blocks (``bucket``, ``part``, ``apart_part``) that compare those whose bucket's head is in another class.

    ``asks`` tells the members that are apart from the others.  Over all blocks,
    each member that is apart meets every member of its bucket but the head.
    """
    known = samples.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"), "sample", "weight")
    placed = stored(shared.select("bucket", "head", "id").join(known, "id"), "placed")
    main = placed.where("id = head").select("bucket", F.col("label").alias("main"))
    placed = placed.where("id <> head").join(main, "bucket")
    placed = stored(placed.select("bucket", "id", "label", "sample", "weight", (F.col("label") != F.col("main")).alias("apart")), "placed-members")
    apart_weight = F.sum(F.when(F.col("apart"), F.col("weight")))
    parts = placed.groupBy("bucket").agg(*(F.ceil(w / BLOCK) for w in (F.sum("weight"), apart_weight)), F.count("*")).toDF("bucket", "parts", "apart_parts", "n")
    parts = stored(parts.where("apart_parts > 0 and n > 1").drop("n"), "bucket-parts")
    dealt = stored(placed.join(parts, "bucket"), "dealt-members")

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("id", "bucket"), F.col(parts))

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    member = ("id", "label", "sample")
    apart = dealt.where("apart").select("bucket", each("parts").alias("part"), own("apart_parts").alias("apart_part"), F.lit(True).alias("asks"), *member)
    others = dealt.select("bucket", own("parts").alias("part"), each("apart_parts").alias("apart_part"), F.lit(False).alias("asks"), *member)
    return apart.union(others)


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition(*PLACE).sortWithinPartitions(*PLACE)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after the other, from rows in the order of their blocks."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in PLACE])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if waiting and any(waiting[-1].column(name)[-1] != batch.column(name)[0] for name in PLACE):
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting = []
        for low, high in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(low, high - low))
            if high < batch.num_rows:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def likely_members(blocks: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``blocks`` whose signature is close to that of a row of another class on the other side."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            asks, label = block["asks"].to_numpy(), block["label"].to_numpy()
            signs = registers(block["sample"])
            one, other = np.flatnonzero(asks), np.flatnonzero(~asks)
            likely = np.zeros(len(asks), dtype=bool)
            for low in range(0, len(one), 64):
                some = one[low : low + 64]
                equal = (signs[some, None] == signs[other]).sum(axis=2)
                close = (equal >= least_agreement(similarity)) & (label[some, None] != label[other])
                likely[some] |= close.any(axis=1)
                likely[other] |= close.any(axis=0)
            if likely.any():
                yield from block.filter(pa.array(likely)).drop_columns("sample").to_batches()

    schema = "bucket long, part long, apart_part long, asks boolean, id long, label long"
    return _by_block(blocks).mapInArrow(compare, schema)


def shingle_counts(docs: DataFrame, ids: IdSet) -> DataFrame:
    """``id``, ``grams`` and ``counts``: the different shingles of the documents in ``ids`` and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(ids.holds(batch.column(0))))
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                text, grams, n = _counted(*shingles(words_of(part.column(1), PUNCTUATION, fold_case=True)))
                filled = np.unique(text)
                ends = pa.array(np.append(np.searchsorted(text, filled), len(text)).astype(np.int32))
                lists = (pa.ListArray.from_arrays(ends, pa.array(x)) for x in (grams.view(np.int64), n.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(filled)), *lists], ["id", "grams", "counts"])

    return docs.mapInArrow(count, "id long, grams array<long>, counts array<int>")


def block_links(asks: np.ndarray, label: np.ndarray, ends: np.ndarray, grams: np.ndarray, counts: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of rows that link all classes with similar members on both sides of a block, without closing circles.

    Row ``i`` has the shingles from ``ends[i]`` to ``ends[i + 1]``.
    """
    different, place = np.unique(grams, return_inverse=True)
    total = np.add.reduceat(counts, ends[:-1])
    other = np.flatnonzero(~asks)
    inside = np.repeat(~asks, np.diff(ends))
    other_place, other_counts = place[inside], counts[inside]
    starts = np.append(0, np.cumsum(np.diff(ends)[other]))[:-1]
    label, links = label.copy(), []
    for one in np.flatnonzero(asks):
        if (label[other] == label[one]).all():
            continue
        own = np.zeros(len(different), dtype=counts.dtype)
        own[place[ends[one] : ends[one + 1]]] = counts[ends[one] : ends[one + 1]]
        both = np.add.reduceat(np.minimum(own[other_place], other_counts), starts)
        for match in other[both / (total[one] + total[other] - both) >= similarity]:
            if label[match] != label[one]:
                links.append((one, match))
                label[label == label[match]] = label[one]
    return links


def further_links(members: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between the classes of ``members``, found on the shingles within each block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            grams, counts = (block[name].combine_chunks() for name in ("grams", "counts"))
            ends = np.append(0, np.cumsum(pc.list_value_length(grams).to_numpy()))
            ids, asks, label = (block[name].to_numpy() for name in ("id", "asks", "label"))
            if asks.all() or not asks.any():
                continue
            links = block_links(asks, label, ends, grams.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64), similarity)
            if links:
                pairs = ids[np.array(links)]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, side]) for side in (0, 1)], ["a", "b"])

    counts = stored(shingle_counts(docs, IdSet(members.select("id").distinct())), "shingle-counts")
    return _by_block(members.join(counts, "id")).mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id and class_id, the smallest ``doc_id`` among its near duplicates, for every row.

    Words are compared without ASCII punctuation and with A-Z lower-cased; texts
    of one to four words are alike only if equal.  A text without words (null
    and empty ones too) is alone in its class, and rows without ``doc_id`` have
    no class.  Rows that share a ``doc_id`` are in one class.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")
    rows = stored(_sketch(known), "sketches")
    same = rows.groupBy("text_key", "text_check").agg(F.min(F.struct("doc_id", "bands", "sample", "weight")).alias("first"))
    same = stored(same.select("text_key", "text_check", F.col("first.doc_id").alias("id"), "first.bands", "first.sample", "first.weight"), "different-texts")
    # Rows of one document can have different texts.
    samples = same.groupBy("id").agg(F.min("sample").alias("sample"), F.max("weight").alias("weight"))
    shared = with_heads(stored(same.select("id", F.explode("bands").alias("bucket")), "buckets"), samples)
    compared = stored(likely_pairs(shared, samples, similarity), "likely-pairs")
    links = stored(similar_pairs(compared, known, similarity), "links-to-heads")
    labels = components(links)
    apart = stored(likely_members(_blocks(shared, labels, samples), similarity), "likely-members")
    found = stored(further_links(apart, known, similarity), "further-links")
    if not found.isEmpty():
        labels = joined_classes(labels, found)

    copies = rows.join(same.select("text_key", "text_check", "id"), ["text_key", "text_check"]).select("doc_id", "id")
    classes = stored(copies, "copies").join(labels, "id", "left").select("doc_id", F.coalesce("label", "id").alias("class_id"))
    classes = classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    found = texts.select("doc_id").join(classes, "doc_id", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest ``doc_id``.

    Of rows with the same ``doc_id`` and text one is left; rows without ``doc_id`` all stay.
    """
    classes = near_duplicate_classes(docs, similarity)
    copies = IdSet(classes.where("class_id <> doc_id").select("doc_id"))
    repeated = IdSet(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))

    def kept(again: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(batch.schema.get_field_index("doc_id"))
                yield batch.filter(pa.array(~copies.holds(ids) & (repeated.holds(ids) == again)))

        return docs.mapInArrow(keep, docs.schema)

    # Only rows whose id is repeated have to be brought together.
    return kept(False).union(kept(True).dropDuplicates(["doc_id", "text"])) if len(repeated.arrays) else kept(False)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
