"""Conversations rebuilt from messages that quote each other.

Replies carry the text they answer as quoted lines (``>``, ``>>`` and so on).
Each message is split by quote level.  Quoted lines are hashed in a normal form
and joined to the lines other messages in the same folder wrote themselves, so a
reply finds the message it answers.  What remains is every message's own text in
the order of replies, without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored

MARKS = re.compile(r"(?:[ \t]{0,3}>)+ ?")
WORDS = re.compile(r"\w+")


def split_quotes(text: str) -> list[tuple[int, str]]:
    """(quote level, line without its marks); level 0 is the writer's own text."""
    lines = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :]) if marks else (0, line))
    return lines


def line_hash(line: str) -> int | None:
    """Of the words alone, so that wrapping, case and punctuation don't matter; None without words."""
    words = WORDS.findall(line.lower())
    return xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63) if words else None


def parse_messages(messages: DataFrame) -> DataFrame:
    """conv_id, turn, own text, hashes of own lines, and (level, hash) of quoted lines."""
    lines = pa.list_(pa.struct([("level", pa.int32()), ("line", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for text in batch.column(2).to_pylist():
                parts = split_quotes(text)
                texts.append("\n".join(line for level, line in parts if not level).strip("\n"))
                hashed = {(level, line_hash(line)) for level, line in parts}
                found.append([{"level": a, "line": b} for a, b in sorted((x for x in hashed if x[1] is not None))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(found, lines)], ["conv_id", "turn", "text", "lines"]
            )

    texts = messages.select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(parse, "conv_id long, turn long, text string, lines array<struct<level int, line long>>")


def reply_links(parsed: DataFrame) -> DataFrame:
    """conv_id, turn and the ``parent`` turn each message answers, where its quotes tell.

    A quoted line belongs to the first message of the folder that wrote it.  The
    parent is the earlier message with most lines at the lowest quote level
    that is found; of several, the latest.
    """
    lines = stored(parsed.select("conv_id", "turn", F.explode("lines").alias("l")).select("conv_id", "turn", "l.*"), "message-lines")
    wrote = stored(lines.where("level = 0").groupBy("conv_id", "line").agg(F.min("turn").alias("parent")), "written-lines")
    found = lines.where("level > 0").join(wrote, ["conv_id", "line"]).where("parent < turn")
    votes = found.groupBy("conv_id", "turn", "level", "parent").agg(F.count("*").alias("n"))
    best = F.max(F.struct(-F.col("level"), "n", "parent"))["parent"]
    return votes.groupBy("conv_id", "turn").agg(best.alias("parent"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every message with its place among the replies and its text without quotes.

    Input: ``conv_id`` (the folder in which messages can quote each other),
    ``turn`` (their order there), ``role`` and ``text``.  Output: conv_id,
    thread (the turn that began it), depth (replies since then), turn, parent,
    role and text.  Sorted by thread, depth and turn, each message follows the
    one it answers.

    A message without quotes, or whose quotes nobody wrote before, begins a
    thread.  Null and empty texts are empty messages.  Exact repeats of a row
    count once; of rows that share conv_id and turn otherwise, the smallest text
    is used.  Rows without conv_id or turn are left out.
    """
    usable = messages.where("conv_id is not null and turn is not null")
    chosen = F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role"))
    single = usable.groupBy("conv_id", "turn").agg(chosen.alias("m")).select("conv_id", "turn", "m.*")
    single = stored(single, "messages")
    parsed = stored(parse_messages(single), "parsed-messages")
    linked = parsed.select("conv_id", "turn").join(reply_links(parsed), ["conv_id", "turn"], "left")
    # ``up`` moves towards the beginning of the thread, twice as far in each step.
    answers = F.col("parent").isNotNull()
    steps = linked.select(
        "conv_id", "turn", "parent", F.col("parent").alias("up"), answers.cast("long").alias("depth"),
        F.when(~answers, F.col("turn")).alias("thread"),
    )
    steps = stored(steps, "replies")
    while steps.where("up is not null").limit(1).count():
        above = steps.select("conv_id", *[F.col(a).alias(b) for a, b in (("turn", "up"), ("up", "next"), ("depth", "more"), ("thread", "start"))])
        moved = steps.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "turn", "parent", F.col("next").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("thread", "start").alias("thread"),
        )
        steps = stored(moved, "replies")
    texts = parsed.select("conv_id", "turn", "text").join(single.select("conv_id", "turn", "role"), ["conv_id", "turn"])
    return steps.join(texts, ["conv_id", "turn"]).select(
        "conv_id", "thread", "depth", "turn", "parent", "role", "text"
    )
