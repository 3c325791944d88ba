"""Secrets in texts, found by pattern and by how hard they are to guess.

Three patterns give the base findings: assignments to a password-like name,
access key ids and long hexadecimal strings.  Values in other credential
contexts (``DB_PASS=``, ``passphrase:``, ``Authorization: Bearer`` ...) are
reported when guessing them would take many attempts.  The guess cost is that of the cheapest way to
cut the value into common words, dates, repeats, keyboard walks and
brute-force spans, found by dynamic programming over its positions.  Common
words are those of a short list of passwords and the most frequent words of the
documents themselves.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "value")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Names after which a credential follows, beside those of ASSIGN.  A prefix can end in "_", "-" or ".", as in DB_PASS.
CONTEXT = re.compile(
    r"""(?ai:(?<![^\W_])(?:(?:pwd|pass|passphrase|passcode|credentials?|auth|bearer|(?:private|access|client|secret)[_.-]?key|api[.-]key|senha|passwort|kennwort)"""
    r"""["']?\x20*[:=]\x20*["']?(?:(?:bearer|basic)[\x20\t]+)?+|authorization["']?\x20*[:=]\x20*["']?(?:bearer|basic)[\x20\t]+))([^\s"',;]{6,})"""
)
# Without a header's name before it, "bearer" is also a common word; a token has digits.
BEARER = re.compile(r"""(?ai:(?<![^\W_])bearer[\x20\t]+)(?=[^\s"',;0-9]*[0-9])([^\s"',;]{6,})""")

# Passwords and parts of passwords that guessing programs try first, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "love", "secret",
    "user", "test", "guest", "root", "hello", "sunshine", "princess", "football", "baseball", "shadow",
    "superman", "batman", "trustno", "freedom", "whatever", "summer", "winter", "spring", "autumn", "changeme",
    "default", "access", "pass", "money", "ninja", "flower", "michael", "jordan", "charlie", "thomas",
    "example", "sample", "demo", "temp", "server", "database", "computer", "internet", "service", "account",
)
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = 20
# A value in a place where a credential can stand, in lower case.
VALUE = r"""(?:[a-z0-9_][\"']?\x20*[:=]\x20*[\"']?(?:(?:bearer|basic)[\x20\t]+)?|\b(?:bearer|basic)[\x20\t]+)[^\s\"',;]{6,}"""
# At most so many words of the documents count as common, each found in so many documents at least.
FREQUENT_WORDS, LEAST_DOCUMENTS = 20_000, 10
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in KEYBOARD_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
DATE = re.compile(
    r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d"
)


def _alphabet(text: str) -> int:
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))
    size = sum(n for test, n in kinds if any(map(test, text)))
    return size + (33 if any(not c.isalnum() for c in text) else 0) or 100


def word_ranks(docs: DataFrame) -> dict[str, int]:
    """Ranks of the common passwords and of the words that stand in most documents.

    Only whole words of the letters a to z count, so that parts of a credential
    do not.  Nor does what follows a name with ``:`` or ``=``, or the word
    "bearer" or "basic": a secret in many copied files is no common word.
    """
    prose = F.regexp_replace(F.lower("text"), VALUE, " ")
    words = docs.select(F.explode(F.array_distinct(F.split(prose, r"\s+"))).alias("word"))
    words = words.select(F.regexp_extract("word", rf"^[(\"']?([a-z]{{3,{LONGEST_WORD}}})[)\"'.,;:!?]*$", 1).alias("word")).where("word <> ''")
    often = words.groupBy("word").count().where(F.col("count") >= LEAST_DOCUMENTS)
    rows = often.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    return {row.word: rank for rank, row in enumerate(rows, 1)} | RANKS


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """log10 of the guesses needed for ``value``; 0 for an empty one.

    ``cost[i]`` is the cheapest segmentation of the first ``i`` characters.
    Runs of one character and keyboard walks are known by how far they reach
    back, words and dates have a greatest length, so the time is linear.
    """
    low = value.lower()
    per_char = math.log10(_alphabet(value))
    join = math.log10(2)  # each further span doubles what has to be tried
    cost = [0.0] + [math.inf] * len(value)
    repeat = walk = 1
    dates: dict[int, list[int]] = {}
    for start in range(len(value)):
        if value[start].isdigit() and (found := DATE.match(value, start)):
            dates.setdefault(found.end(), []).append(start)
    for end in range(1, len(value) + 1):
        best = cost[end - 1] + per_char
        if end > 1:
            repeat = repeat + 1 if value[end - 1] == value[end - 2] else 1
            walk = walk + 1 if (low[end - 2], low[end - 1]) in STEPS else 1
        for reach in (repeat, walk):
            if reach >= 3:
                best = min(best, cost[end - reach] + join + per_char + math.log10(4 * reach))
        for length in range(3, min(LONGEST_WORD, end) + 1):
            if rank := ranks.get(low[end - length : end]):
                cased = value[end - length : end] != low[end - length : end]
                best = min(best, cost[end - length] + join * (1 + cased) + math.log10(1 + rank))
        for start in dates.get(end, ()):
            best = min(best, cost[start] + join + math.log10(365 * 100))
        cost[end] = best
    return cost[-1]


def find_secrets(text: str, min_cost: float = 8.0, ranks: dict[str, int] = RANKS) -> tuple[list[tuple[int, int, int]], float]:
    """Findings as (start, kind number, end), in order, and the highest guess cost of a value.

    ``min_cost``: log10 of the guesses from which a value outside the base patterns counts.
    ``ranks``: common words, by how soon they are tried.
    """
    found, hardest, covered = [], 0.0, set()
    marked = ":" in text or "=" in text
    for match in ASSIGN.finditer(text) if marked else ():
        if len(match[2]) >= 6:
            found.append((match.start(), 0, match.end()))
            covered.add(match.end())
            hardest = max(hardest, guess_cost(match[2], ranks))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for match in chain(CONTEXT.finditer(text) if marked else (), BEARER.finditer(text)):
        cost = guess_cost(match[1], ranks)
        hardest = max(hardest, cost)
        if cost >= min_cost and match.end() not in covered:
            found.append((match.start(), 3, match.end()))
            covered.add(match.end())
    return sorted(found), hardest


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, min_cost: float = 8.0) -> DataFrame:
    """One row per document: findings by kind, their positions, the hardest value.

    ``spans`` lists kind:start:end in code points, end exclusive; ``base_sha256``
    is the SHA-256 of that list without the kind ``value``.  A null text is an
    empty one and has no findings; every row of ``docs`` gives one row.
    """
    schema = (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
        "n_value bigint, hardest_log10_guesses double"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    ranks = word_ranks(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans, hardest = find_secrets(text.as_py(), min_cost, ranks)
                counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
                base = _joined([s for s in spans if s[1] < 3])
                rows.append((*counts[:3], hashlib.sha256(base.encode()).hexdigest(), _joined(spans), counts[3], hardest))
            columns = zip(*rows, strict=True) if rows else [[] for _ in names[1:]]
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names
            )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings in every document."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
