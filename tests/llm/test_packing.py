import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from funnelkit.llm.packing import WordTokenizer, cutting_patterns, pack_documents
from tests.llm.test_words import twins

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizers")
ODD = ["", None, " \n", "Don't stop!!", "a<|endoftext|>b", "<|startoftext|> x", "É é ΑΣ ΑΣΑ", "x y z\x1cq", "日本語 𝔘 ​", "1234 a1b2", "﻿a", "a ́b"]


def direct(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_ids_equal_those_of_whole_texts():
    own, tokenizer = WordTokenizer(PATH, most=5), Tokenizer.from_file(PATH)
    texts = [t or "" for t in ODD]
    for _ in range(2):
        ids, ends = own.encode(pa.array(texts))
        assert [list(ids[a:b]) for a, b in zip(ends, ends[1:])] == [direct(tokenizer, t)[:-1] for t in texts]


def test_patterns_meet_the_demand_with_little_waste():
    rng = np.random.default_rng(2)
    sizes = np.arange(1, 129)
    demand = rng.integers(0, 400, 128)
    plan = cutting_patterns(sizes[demand > 0], demand[demand > 0], 128)
    assert (sum(p * n for p, n in plan) == demand[demand > 0]).all()
    assert all(p @ sizes[demand > 0] <= 128 for p, _ in plan)
    # Pieces of more than half a sequence can't share one, so that waste is counted as unavoidable.
    assert sum(n for _, n in plan) <= max(demand[64:].sum(), sizes @ demand / 128) * 1.02 + 5


def test_every_id_lies_in_one_place(spark):
    rng = random.Random(6)
    words = ["alpha", "Beta,", "gamma's", "déjà", "42"]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.choice((3, 50, 400, 3000)))) for _ in range(250)] + ["same text"] * 300
    rows = list(enumerate(texts)) + [(5, "again"), (None, "no id")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string").repartition(5)
    found = pack_documents(df, PATH).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        if doc == 5:
            continue
        ids = np.array(direct(tokenizer, text), "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    assert len(pieces[5]) == 2 and len(pieces[None]) == 1
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert len(sequences) <= 1.1 * sum(r.length for r in found) / 4096 + 2


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_long_words_keep_their_own_ids():
    own, tokenizer = WordTokenizer(PATH), Tokenizer.from_file(PATH)
    ids, ends = own.encode(pa.array(twins()))
    assert [list(ids[a:b]) for a, b in zip(ends, ends[1:])] == [direct(tokenizer, t)[:-1] for t in twins()]


def test_many_new_words_reach_the_tokenizer_in_short_calls(monkeypatch):
    own, tokenizer, calls = WordTokenizer(PATH), Tokenizer.from_file(PATH), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            calls.extend(len(t) for t in texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(own, "tokenizer", Watched())
    text = " ".join(f"w{i}" for i in range(25_000))
    ids, _ = own.encode(pa.array([text]))
    assert list(ids) == direct(tokenizer, text)[:-1]
    assert len(calls) > 1 and max(calls) < 250_000
