"""Log-probabilities of texts under an interpolated modified Kneser-Ney bigram model.

The model is counted from the corpus in Spark and stored as sorted hash arrays
(see ``arrays``): the vocabulary, the word pairs, and per word what smoothing
needs.  Workers map these into memory and score whole texts.

Three discounts (for pairs seen once, twice and more often) are estimated from
the counts of counts.  What they free is given out by how many different words
a word follows, and the rest of that evenly to all words and one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import SortedArrays, write_arrays
from funnelkit.llm.storage import stored
from funnelkit.llm.words import counted, mix, slices, unmix, words_of

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word
SLICE = 1 << 21
# Per word: pairs that start with it (all, and how many seen 1, 2, 3, 4, 3 or more times), words it follows.
WORD_COUNTS = ("total", "ones", "twos", "threes", "fours", "more", "before")


def discounts(counts: list[int]) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many pairs occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(n, 0) for n in counts)
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


@dataclass
class BigramModel:
    vocabulary: SortedArrays
    pairs: SortedArrays
    words: SortedArrays
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    followed: int  # sum of ``before`` over all words
    spare: float  # share of the word distribution that all words get evenly

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: tokens, known tokens, log10 by single-word counts, log10 by the model."""
        tokens, ends = _tokens(texts)
        word, found = self.vocabulary.find(tokens.view(np.int64))
        size = len(self.vocabulary)
        base = np.log10((found["n"] + 0.5) / (self.tokens + 0.5 * (size + 1)))
        _, own = self.words.find(_word_key(word))
        before = own["before"].astype(np.float64)
        chance = np.maximum(before - self.word_discounts[np.minimum(own["before"], 3)], 0) / max(self.followed, 1)
        chance += self.spare / (size + 1)
        # The token before; a text starts after an end.
        last = np.append(self.vocabulary.find(np.array([END]).view(np.int64))[0], word[:-1])
        _, context = self.words.find(_word_key(last))
        _, pair = self.pairs.find(_pair_key(last, word))
        n = np.where((last >= 0) & (word >= 0), pair["n"], 0)
        total = np.where(last >= 0, context["total"], 0)
        freed = sum(context[c] * d for c, d in zip(("ones", "twos", "more"), self.pair_discounts[1:], strict=True))
        seen = np.maximum(n - self.pair_discounts[np.minimum(n, 3)], 0) + freed * chance
        chance = np.where(total > 0, seen / np.maximum(total, 1), chance)
        starts = np.append(0, ends[:-1] + 1)
        known = np.add.reduceat((word >= 0).astype(np.int64), starts)
        return ends + 1 - starts, known, np.add.reduceat(base, starts), np.add.reduceat(np.log10(chance), starts)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an end after each, and where the ends stand."""
    words = words_of(texts, fold_case=True)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets[1:] + np.arange(len(texts))


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix((first.astype(np.uint64) << np.uint64(32)) | (second.astype(np.uint64) & np.uint64(0xFFFFFFFF))).view(np.int64)


def _word_key(word: np.ndarray) -> np.ndarray:
    return mix(word.astype(np.uint64)).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        texts = batch.column(0)
        yield from (texts.slice(a, b - a) for a, b in slices(texts, SLICE))


def _word_counts(keys: np.ndarray, values: dict[str, np.ndarray]) -> pa.RecordBatch:
    """What a part of the pairs adds to the counts of their words."""
    pair, n = unmix(keys.view(np.uint64)), np.asarray(values["n"], dtype=np.int64)
    first, second = (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64)
    words, place = np.unique(np.append(first, second), return_inverse=True)
    start, after = place[: len(n)], place[len(n) :]
    weights = (n, n == 1, n == 2, n == 3, n == 4, n >= 3)
    columns = [np.bincount(start, w, minlength=len(words)) for w in weights] + [np.bincount(after, minlength=len(words))]
    arrays = [pa.array(_word_key(words)), *(pa.array(c.astype(np.int64)) for c in columns)]
    return pa.RecordBatch.from_arrays(arrays, ["word", *WORD_COUNTS])


def train(texts: DataFrame) -> BigramModel:
    """Count the model from the single string column of ``texts`` (no nulls).

    The vocabulary may hold up to 2**32 different words.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from counted(_tokens(part)[0].view(np.int64) for part in _parts(batches))

    def total(_: np.ndarray, values: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([int(values["n"].sum())])], ["n"])

    vocabulary, sums = write_arrays(texts.mapInArrow(words, "key long, n long"), {"n": "i8"}, "vocabulary", total, "n long")
    if len(vocabulary) >= 1 << 32:
        raise ValueError("the vocabulary has more than 2**32 words")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys(part: pa.Array) -> np.ndarray:
            word = vocabulary.find(np.append(END, _tokens(part)[0]).view(np.int64))[0]
            return _pair_key(word[:-1], word[1:])

        yield from counted(map(keys, _parts(batches)))

    schema = "word long, " + ", ".join(f"{c} long" for c in WORD_COUNTS)
    counted_pairs = texts.mapInArrow(pairs, "key long, n long")
    stored_pairs, parts = write_arrays(counted_pairs, {"n": "i8"}, "word-pairs", _word_counts, schema)
    by_word = parts.groupBy(F.col("word").alias("key")).agg(*[F.sum(c).alias(c) for c in WORD_COUNTS])
    by_word = stored(by_word, "word-counts")
    stored_words, _ = write_arrays(by_word, dict.fromkeys(WORD_COUNTS, "i8"), "words")
    often = by_word.agg(
        *[F.sum(c).alias(c) for c in ("ones", "twos", "threes", "fours", "before")],
        *[F.count_if(F.col("before") == n).alias(f"after{n}") for n in (1, 2, 3, 4)],
        F.count_if(F.col("before") >= 3).alias("after_more"),
    ).first()
    often = {name: value or 0 for name, value in often.asDict().items()}
    word_discounts = discounts([often[f"after{n}"] for n in (1, 2, 3, 4)])
    freed = np.dot(word_discounts[1:], [often["after1"], often["after2"], often["after_more"]])
    return BigramModel(
        vocabulary,
        stored_pairs,
        stored_words,
        sums.agg(F.sum("n")).first()[0] or 0,
        discounts([often[c] for c in ("ones", "twos", "threes", "fours")]),
        word_discounts,
        often["before"],
        float(freed / often["before"]) if often["before"] else 1.0,
    )


def held_out() -> Column:
    """A fixed fifth of the documents, by ``doc_id``, from which the model does not learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """One row for each row of ``docs``: tokens and log10 probabilities of its text.

    Tokens are the words (A-Z lower-cased, split at ASCII white space) and one
    end; so a null or empty text has one token.
    """
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a, b in slices(texts, SLICE):
                found = model.score(texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *map(pa.array, found)], names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, and that by single-word counts for comparison."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out()).select(F.coalesce("text", F.lit("")).alias("text")))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
