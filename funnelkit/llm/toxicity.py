"""Toxicity scores from positive and unlabelled examples.

Confirmed toxic documents are known, but what nobody has flagged is not
thereby clean.  A linear classifier over words and their stems (first bytes,
so that inflected forms count together) is therefore trained with the
non-negative positive-unlabelled risk: the loss that the unlabelled texts give
as negatives, less the part that the toxic ones among them account for (the
class prior times the loss of known toxic texts as negatives), and never less
than zero (Kiryo et al., 2017).

The model is fitted on a bounded sample of documents; every document is scored
on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.words import PUNCTUATION, mix, slices, words_of

TABLE_BITS = 20
STEM_BYTES = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by the high bits of a word's or stem's hash; each counts once per text."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity for every text; an empty one gets the bias alone."""
        parts = [np.empty(0)]
        for low, high in slices(texts):
            text, word = text_features(texts.slice(low, high - low), self.weights != 0)
            parts.append(np.bincount(text, self.weights[word], minlength=high - low))
        return _sigmoid(np.concatenate(parts) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature slot, each pair once, by text; only ``known`` slots if given."""
    words = words_of(texts, PUNCTUATION, fold_case=True)
    text = words.text_of_word() << TABLE_BITS
    found = []
    for salt, hashes in enumerate([words.hashes, *map(words.stems, STEM_BYTES)]):
        slot = (mix(hashes + np.uint64(salt)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        keep = slice(None) if known is None else known[slot]
        found.append((text | slot)[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)


def _text_counts(texts: pa.Array) -> np.ndarray:
    """In how many texts each feature occurs."""
    total = np.zeros(1 << TABLE_BITS, dtype=np.int64)
    for low, high in slices(texts):
        total += np.bincount(text_features(texts.slice(low, high - low))[1], minlength=len(total))
    return total


def train(
    toxic: pa.Array,
    unlabelled: pa.Array,
    prior: float,
    min_z: float = 5.0,
    steps: int = 1500,
    batch: int = 1024,
    rate: float = 0.05,
    decay: float = 1e-4,
    seed: int = 7,
) -> ToxicityModel:
    """Fit the classifier by Adam steps on the non-negative risk; the mean of the later half counts.

    Only features that toxic examples hold clearly more often than the
    unlabelled ones are used: by ``min_z`` standard errors.  The rest says little
    and would let long texts add up noise.  Without toxic or unlabelled examples the model is constant at ``prior``.
    """
    prior = float(np.clip(prior, 1e-3, 0.999))
    weights = np.zeros(1 << TABLE_BITS)
    base = float(np.log(prior / (1 - prior)))
    if not len(toxic) or not len(unlabelled):
        return ToxicityModel(weights, base)
    often, usual = (_text_counts(texts) for texts in (toxic, unlabelled))
    usual = (usual + 1) / (len(unlabelled) + 2)
    error = np.sqrt(usual * (1 - usual) / len(toxic))
    slots = np.flatnonzero(often / len(toxic) - usual > min_z * error)
    place = np.full(len(weights), -1)
    place[slots] = np.arange(len(slots))
    rows = []
    for texts in (toxic, unlabelled):
        # Only the chosen features are kept for all texts at once.
        parts = [(low, text_features(texts.slice(low, high - low), place >= 0)) for low, high in slices(texts)]
        text = np.concatenate([low + found[0] for low, found in parts])
        word = place[np.concatenate([found[1] for _, found in parts])]
        rows.append((word, np.searchsorted(text, np.arange(len(texts) + 1)), len(texts)))

    rng = np.random.default_rng(seed)
    w, m, v, mean = (np.zeros(len(slots) + 1) for _ in range(4))
    w[-1] = base

    def take(group: int, size: int) -> tuple[np.ndarray, np.ndarray, int]:
        word, starts, count = rows[group]
        chosen = rng.integers(0, count, size)
        lengths = starts[chosen + 1] - starts[chosen]
        text = np.repeat(np.arange(size), lengths)
        within = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return text, word[np.repeat(starts[chosen], lengths) + within], size

    def gradient(part: tuple[np.ndarray, np.ndarray, int], by_text: np.ndarray) -> np.ndarray:
        text, word, _ = part
        return np.append(np.bincount(word, by_text[text], minlength=len(slots)), by_text.sum())

    for step in range(1, steps + 1):
        known, other = take(0, batch), take(1, batch)
        p, u = (_sigmoid(np.bincount(x[0], w[x[1]], minlength=x[2]) + w[-1]) for x in (known, other))
        # Logistic loss as a negative is -log(1 - s), with slope s; as a positive -log(s), with slope s - 1.
        negative = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        down = gradient(other, u / batch) - prior * gradient(known, p / batch)
        g = prior * gradient(known, (p - 1) / batch) + down if negative >= 0 else -down
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if 2 * step > steps:
            mean += w / (steps - steps // 2)
    weights[slots] = mean[:-1]
    return ToxicityModel(weights, float(mean[-1]))


def held_out() -> Column:
    """A fixed fifth of the documents, by ``doc_id``, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 8000, max_unlabelled: int = 16000) -> ToxicityModel:
    """Train on at most ``max_toxic`` and ``max_unlabelled`` documents, chosen by a hash of their ids.

    The class prior is the toxic share of all labelled documents that may be learned from.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    usable = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(~held_out())
    order = F.xxhash64("doc_id")

    def sample(ids: DataFrame, most: int) -> pa.Array:
        chosen = ids.orderBy(order, "doc_id").limit(most)
        return usable.join(chosen, "doc_id", "left_semi").select("text").toArrow()["text"].combine_chunks()

    toxic = sample(known.where("toxic = 1").select("doc_id"), max_toxic)
    unlabelled = sample(usable.select("doc_id").distinct(), max_unlabelled)
    return train(toxic, unlabelled, (counts["toxic"] or 0) / max(counts["all"], 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(batch.column(1)))], ["doc_id", "score"]
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; rows are filtered in place."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).fill_null("")
            yield batch.filter(pa.array(shared.value.score(texts) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, with the mark of those kept out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
