"""Removal of lines that many documents repeat.

Boilerplate (licence lines, navigation, signatures) is kept in one document
only.  The hashes of all lines seen so far lie in sorted runs, as in a
log-structured store: a batch of documents is anti-joined with the runs, and
the hashes that are new become a run of their own.  Once a level holds
``fan_out`` runs they are merged into one of the next level, so a batch meets
few runs however many came before.

Batches go from the largest ids down.  The document in which a line is first
met is thus the one that keeps it, and all its other copies are known by a
merge join of the lines with the finished runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.storage import discard, read_back, stored, write_new

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z lower-cased, nothing else changed."""
    bare = F.btrim(line, F.lit(BLANKS))
    only_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def key_hash(key: Column) -> list[Column]:
    """128 bits in two columns: with trillions of lines, 64 bits would collide."""
    return [F.xxhash64(key).alias(KEY[0]), F.xxhash64(F.lit("second"), key).alias(KEY[1])]


class LineRuns:
    """Levelled sorted runs: each line hash once, with the document that keeps it."""

    def __init__(self, spark: SparkSession, fan_out: int = 2):
        self.spark, self.fan_out = spark, fan_out
        self.levels: list[list[str]] = [[]]
        self.like: DataFrame | None = None

    def rows(self) -> DataFrame | None:
        folders = [folder for level in self.levels for folder in level]
        return self.spark.read.schema(self.like.schema).parquet(*folders) if folders else None

    def add(self, keys: DataFrame) -> None:
        """Add those of the (distinct) ``keys`` that no run holds yet."""
        known = self.rows()
        fresh = keys if known is None else keys.join(known.select(*KEY).hint("merge"), KEY, "left_anti")
        self.like = keys
        self._write(fresh, 0)

    def _write(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(write_new(rows.sortWithinPartitions(*KEY), "line-run"))
        if len(self.levels[level]) >= self.fan_out:
            merged, self.levels[level] = self.levels[level], []
            self._write(read_back(self.like, merged[0]).unionByName(
                self.spark.read.schema(self.like.schema).parquet(*merged[1:])
            ).repartition(*KEY), level + 1)
            for folder in merged:
                discard(self.spark, folder)


def _batch_bounds(docs: DataFrame, batches: int) -> list[int]:
    """Ids that cut the documents into batches of about the same size."""
    shares = [i / batches for i in range(1, batches)]
    found = docs.select(F.percentile_approx("doc_id", shares, 1000).alias("ids")).first()["ids"] if shares else None
    return sorted(set(found or []))


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int, fan_out: int) -> DataFrame:
    """doc_id and the hashes of the lines it has to lose."""
    spark = docs.sparkSession
    bounds = _batch_bounds(docs, batches)
    batch = F.lit(0)
    for bound in bounds:
        batch = batch + (F.col("doc_id") > bound).cast("int")
    key = line_key(F.col("line"))
    lines = stored(
        docs.where("doc_id is not null")
        .select("doc_id", F.explode(F.split("text", "\n", -1)).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", batch.alias("batch"), *key_hash(F.col("key"))),
        "line-hashes",
    )
    runs = LineRuns(spark, fan_out)
    for number in range(len(bounds), -1, -1):
        runs.add(lines.where(F.col("batch") == number).groupBy(*KEY).agg(F.max("doc_id").alias("keeper")))
    copies = stored(
        lines.select("doc_id", *KEY).join(runs.rows().hint("merge"), KEY).where("doc_id < keeper").select("doc_id", *KEY),
        "line-copies",
    )
    # Two steps, so that a line of very many documents is counted in parts.
    often = copies.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one")).groupBy(*KEY).agg(F.sum("one").alias("others"))
    often = stored(often.where(F.col("others") >= min_docs - 1).select(*KEY), "line-often")
    return copies.join(often.hint("merge"), KEY)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, fan_out: int = 2
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents share.

    Lines are compared without outer white space and with A-Z lower-cased, if
    that leaves ``min_chars`` code points or more.  The document with the
    largest ``doc_id`` keeps all its copies of a line; the others lose theirs.
    Returns the columns of ``docs`` with the new ``text``, and ``n_lines``
    (before) and ``n_dropped``; columns of these names are replaced.

    A null text is an empty one and has one empty line.  Rows with the same
    ``doc_id`` are parts of one document.  Rows without ``doc_id`` stay as they
    are and are not counted.  An empty table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    lost = repeated_lines(docs.select("doc_id", "text"), min_chars, min_docs, batches, fan_out)
    tag = f"_lost_{uuid.uuid4().hex}"
    lost = lost.groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias(tag))

    def stays(line: Column) -> Column:
        short = F.char_length(line) < min_chars
        return short | ~F.array_contains(F.col(tag), F.struct(*key_hash(line_key(line))))

    lines = F.split("text", "\n", -1)
    kept = F.when(F.col(tag).isNull(), lines).otherwise(F.filter(lines, stays))
    names = [c for c in docs.columns if c != "text"]
    split = docs.join(lost, "doc_id", "left").select(
        *[F.col(f"`{c}`") for c in names], F.size(lines).cast("long").alias("n_lines"), kept.alias(tag)
    )
    return split.select(
        *[F.array_join(tag, "\n").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        "n_lines",
        (F.col("n_lines") - F.size(tag)).alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
