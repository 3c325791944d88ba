import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from funnelkit.llm import archives

SCHEMA = "page_id long, url string, html string, digest int"


def test_round_trip_of_odd_pages(spark, scratch):
    """Made-up pages whose text resembles archive records, with stray line ends and long bodies."""
    rng = random.Random(4)
    bits = ["\r\n", "\r", "\n", "\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "0\r\n\r\n", "é語", "plain text ", ""]
    rows = [(i, f"http://a/{i}", "".join(rng.choices(bits, k=rng.choice([0, 3, 60, 900]))), 1) for i in range(2, 200)]
    rows += [(1000 + i, None, rows[5][2] + "x" * 100, 1) for i in range(40)]
    rows += [(500, "http://a/\r\nWARC-Type: x y", None, 1), (501, None, "short", 1), (502, None, "short", 1), (503, "", "x" * 40_000, 1), (None, "", "lost", 1)]
    rows += [rows[7]] * 3
    folder = f"{scratch}/pages"
    archives.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, segment_bytes=700, chunk_bytes=64)
    found = archives.read_payloads(spark, folder).collect()
    whole = {i: (html or "").encode() for i, _, html, _ in rows if i is not None}
    first = {}
    for i, payload in sorted(whole.items()):
        first.setdefault(payload if len(payload) >= 100 else i, i)
    page = lambda name: name and int(name.split(":")[2])
    expected = {}
    for i, payload in whole.items():
        origin = first[payload if len(payload) >= 100 else i]
        expected[i] = ("response" if origin == i else "revisit", None if origin == i else origin, len(payload), hashlib.sha256(payload).hexdigest(), True)
    assert {page(r["id"]): (r["type"], page(r["refers_to"]), r["payload_bytes"], r["payload_digest"], r["complete"]) for r in found} == expected
    assert len(found) == len(expected)


def test_segments_in_other_files_and_damage(spark, scratch):
    """Made-up archives: segments apart and out of order, one missing, a wrong total, a record that breaks off."""
    block = archives.HTTP + archives.chunked(b"0123456789" * 30, 7)

    def response(name, part, **more):
        return archives.record_text({"WARC-Type": "response", "WARC-Record-ID": f"<{name}>"} | more, part) + b"\r\n\r\n"

    def continuation(name, number, part, total=None):
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}-{number}>", "WARC-Segment-Origin-ID": f"<{name}>"}
        return archives.record_text(fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part) + b"\r\n\r\n"

    start = {"WARC-Segment-Number": 1}
    first = response("good", block[:100], **start) + response("gap", block[:100], **start) + response("long", block[:100], **start)
    first += response("plain", b"HTTP/1.1 200 OK\r\n\r\nab\r\n") + response("odd", b"no response at all") + response("cut", b"x" * 500)[:300]
    second = continuation("good", 3, block[200:], len(block)) + continuation("gap", 3, block[200:], len(block)) + continuation("orphan", 2, b"x", 9)
    second += continuation("long", 2, block[100:], len(block) + 1) + continuation("good", 2, block[100:200]) * 2
    second += archives.record_text({"WARC-Type": "revisit", "WARC-Record-ID": "<lost>", "WARC-Refers-To": "<nowhere>"}, b"") + b"\r\n\r\n"
    for name, content in (("a.warc.gz", first), ("b.warc.gz", second)):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(gzip.compress(content[:400]) + gzip.compress(content[400:]))  # as crawlers do: several gzip members
    found = {r["id"]: (r["payload_bytes"], r["complete"]) for r in archives.read_payloads(spark, scratch).collect()}
    nothing = (None, False)
    assert found == {"good": (300, True), "plain": (4, True), "gap": nothing, "long": nothing, "odd": nothing, "cut": nothing, "lost": nothing}


def test_no_pages(spark, scratch):
    archives.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert archives.read_payloads(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("body", [b"", b"5\r\nab", b"zz\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"2\r\nab\r\n"])
def test_broken_framing(body):
    assert archives.unchunked(body) is None


def test_whole_table(spark, sf_small):
    found = archives.archived_pages(spark, sf_small).select("page_id", "payload_digest").collect()
    pages = spark.read.parquet(f"{sf_small}/pages.parquet").select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256))
    assert sorted(map(tuple, found)) == sorted(map(tuple, pages.collect()))
