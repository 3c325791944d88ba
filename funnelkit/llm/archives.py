"""Web archives (WARC 1.1): pages written as records, and whole payloads read back.

Pages with equal payloads are stored once; the others refer to the first.  Long
records are cut into segments: the first is the record itself, the rest are
``continuation`` records that name its id and their number and may lie in any
file.  Reading gathers the segments of a record, checks them against the stated
total length and removes the chunked framing of the HTTP transfer.

Spark's text files serve as containers, with the line ends of the format as
separators.  So archives lie in any store that Spark reads, a lost executor
leaves no half-written file, and a reader never holds a whole archive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored
from funnelkit.session import state_folder

END = b"\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = "id string, type string, refers_to string, origin string, segment long, total long, block binary"
PAYLOAD = "payload_bytes long, payload_digest string, complete boolean"
FREQUENT_SHARE = 1000  # a digest of more than one in so many pages is frequent


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload inside a chunked transfer, or None where the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(END, at)
        size = re.match(rb"\s*([0-9A-Fa-f]+)\s*(;|$)", body[at:end]) if end >= 0 else None
        if size is None:
            return None
        length, at = int(size[1], 16), end + 2
        if length == 0:
            return b"".join(parts)
        if body[at + length : at + length + 2] != END:
            return None
        parts.append(body[at : at + length])
        at += length + 2


def payload_of(block: bytes) -> bytes | None:
    """The body of an HTTP response, freed of its transfer framing; None where it is broken."""
    head, gap, body = block.partition(END + END)
    if not gap:
        return None
    framed = re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", head.replace(END, b"\n"))
    return unchunked(body) if framed else body


def record_text(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + END + END + block


def records_of_page(page, captured: str, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records that store one page: a revisit, or a response and its continuations."""
    shared = {"WARC-Date": captured, "WARC-Target-URI": page.url, "WARC-Payload-Digest": f"sha256:{page.digest}"}
    kind = {"WARC-Record-ID": f"<{page.id}>", "Content-Type": "application/http; msgtype=response"}
    if page.first is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record_text({"WARC-Type": "revisit", **kind, **shared, "WARC-Refers-To": f"<{page.first}>", "WARC-Profile": profile}, HTTP)
        return
    block = HTTP + chunked(page.payload, chunk_bytes)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield record_text({"WARC-Type": "response", **kind, **shared, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{page.id}:{number}>", **shared}
        own |= {"WARC-Segment-Origin-ID": f"<{page.id}>", "WARC-Segment-Number": number}
        yield record_text(own | {"WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def page_record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"), F.lit(":"), digest)


def write_archives(
    pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 100, segment_bytes: int = 8192, chunk_bytes: int = 4096
) -> None:
    """Store pages (``page_id``, ``url``, ``html``) as gzip-compressed archives in a new folder.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest ``page_id`` is stored whole and the others revisit it.  A null html
    is an empty payload, a null url leaves its header out, and each space or
    control character in a url becomes ``%20``.  Pages without ``page_id``
    are left out.  Rows that repeat both id and html are read back as one page.
    """
    url = F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20")
    rows = pages.where(F.col("page_id").isNotNull()).select("page_id", url.alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= least_bytes
    groups = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("least"), F.count("*").alias("copies"))
    groups = stored(groups.where("copies > 1"), "equal-payloads")
    total = groups.agg(F.sum("copies")).first()[0] or 0
    # A page of a frequent payload finds its group without a shuffle; there are FREQUENT_SHARE such groups at most.
    often = groups.where(F.col("copies") * FREQUENT_SHARE > total).select(F.col("digest").alias("often"), F.col("least").alias("often_least"))
    rest = groups.where(F.col("copies") * FREQUENT_SHARE <= total).select(F.col("digest").alias("key"), "least")
    rows = rows.join(F.broadcast(often), (F.col("digest") == F.col("often")) & large, "left")
    alone = F.concat(F.lit("page "), F.col("page_id").cast("string"))
    rows = rows.withColumn("key", F.when(F.col("often").isNull() & large, F.col("digest")).otherwise(alone)).join(rest, "key", "left")
    least = F.coalesce("often_least", "least")
    first = F.when(least != F.col("page_id"), page_record_id(least, F.col("digest")))
    rows = rows.select(page_record_id(F.col("page_id"), F.col("digest")).alias("id"), "url", "digest", "payload", first.alias("first"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch.astype(object).where(batch.notna(), None).itertuples():
                yield pd.DataFrame({"record": list(records_of_page(page, captured, segment_bytes, chunk_bytes))})

    records = rows.mapInPandas(written, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def parse_lines(lines: Iterator[bytes]) -> Iterator[tuple]:
    """The records of one archive, given its lines without their line ends.

    What isn't a record is skipped.  A record that breaks off has no block.
    """
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        for field in lines:
            if not field:
                break
            name, _, value = field.partition(b":")
            fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
        number = {n: int(v) if (v := fields.get(n, b"")) and v.isdecimal() else None for n in (b"content-length", b"warc-segment-number", b"warc-segment-total-length")}
        wanted, parts, size = number[b"content-length"] or 0, [], 0
        while size < wanted and (part := next(lines, None)) is not None:
            parts.append(part)
            size += len(part) + 2
        block = END.join([*parts, b""])[:wanted] if size >= wanted else None
        names = {n: fields[n].strip("<>") if n in fields else None for n in (b"warc-record-id", b"warc-refers-to", b"warc-segment-origin-id")}
        yield (
            names[b"warc-record-id"], fields.get(b"warc-type"), names[b"warc-refers-to"], names[b"warc-segment-origin-id"],
            number[b"warc-segment-number"], number[b"warc-segment-total-length"], block,
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzip-compressed archives in a folder, segments apart."""
    lines = spark.read.option("lineSep", "\r\n").text(folder)
    lines = lines.select(F.col("value").cast("binary").alias("line"), "_metadata.file_path", "_metadata.file_block_start")
    columns = [field.split()[0] for field in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def archives() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                if batch["file_block_start"].any():
                    raise ValueError("an archive was split between tasks: archives must be compressed with gzip")
                yield from zip(batch["file_path"], batch["line"], strict=True)

        rows, following = [], archives()
        item = next(following, None)
        while item is not None:
            path, waiting = item[0], [item]
            item = None

            def of_file() -> Iterator[bytes]:
                nonlocal item
                yield waiting.pop()[1]
                for item in following:
                    if item[0] != path:
                        return
                    yield item[1]
                item = None

            for record in parse_lines(of_file()):
                rows.append(record)
                if len(rows) == 256:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    return lines.mapInPandas(parse, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """id, type, refers_to, block: segments joined to the records that they continue.

    ``block`` is null where a segment is missing or the length isn't the stated one.
    Repeated segments count once.  Continuations without their record are left out.
    """
    whole = records.where(F.col("segment").isNull()).select("id", "type", "refers_to", "block")
    origin = F.when(F.col("type") == "continuation", F.col("origin")).otherwise(F.col("id"))
    parts = records.where(F.col("segment").isNotNull()).groupBy(origin.alias("id")).agg(
        F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"), F.max("refers_to").alias("refers_to"),
        F.max("total").alias("total"), F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
    )
    numbers_fit = F.col("parts.segment") == F.sequence(F.lit(1).cast("long"), F.size("parts").cast("long"))
    joined = F.aggregate("parts.block", F.lit(b""), lambda all_, part: F.concat(all_, part))
    parts = parts.where(F.col("type").isNotNull()).withColumn("block", F.when(numbers_fit, joined))
    return whole.unionByName(parts.select("id", "type", "refers_to", F.when(F.octet_length("block") == F.col("total"), F.col("block")).alias("block")))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """id, type, refers_to, payload_bytes, payload_digest, complete: a row for each response and revisit.

    A revisit has the payload of the record it refers to.  ``complete`` is false,
    and the payload's columns are null, where segments are missing, the framing is
    broken or the record referred to is absent.  A repeated record counts once.
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [payload_of(b) if b is not None and t == "response" else None for b, t in zip(batch["block"], batch["type"], strict=True)]
            yield batch.drop(columns="block").assign(
                payload_bytes=pd.Series([None if p is None else len(p) for p in found], dtype="Int64"),
                payload_digest=[None if p is None else hashlib.sha256(p).hexdigest() for p in found],
            )

    records = reassembled(read_records(spark, folder)).where(F.col("type").isin("response", "revisit"))
    rows = stored(records.mapInPandas(measured, "id string, type string, refers_to string, payload_bytes long, payload_digest string"), "archived-payloads")
    rows = rows.dropDuplicates(["id"])
    revisits = rows.where("type = 'revisit'").select("id", "type", "refers_to")
    # As when writing: the few records that many revisits name are looked up without a shuffle.
    named = revisits.groupBy("refers_to").count()
    total = revisits.count()
    payloads = rows.where("type = 'response'").select(F.col("id").alias("refers_to"), "payload_bytes", "payload_digest")
    payloads = stored(named.join(payloads, "refers_to"), "revisited-payloads")
    often = payloads.where(F.col("count") * FREQUENT_SHARE > total).select(F.col("refers_to").alias("often"), F.struct("payload_bytes", "payload_digest").alias("a"))
    rest = payloads.where(F.col("count") * FREQUENT_SHARE <= total).select(F.col("refers_to").alias("key"), F.struct("payload_bytes", "payload_digest").alias("b"))
    revisits = revisits.join(F.broadcast(often), F.col("refers_to") == F.col("often"), "left")
    revisits = revisits.withColumn("key", F.when(F.col("often").isNull(), F.col("refers_to")).otherwise(F.concat(F.lit("record "), "id"))).join(rest, "key", "left")
    revisits = revisits.select("id", "type", "refers_to", F.coalesce("a", "b").alias("p")).select("id", "type", "refers_to", "p.payload_bytes", "p.payload_digest")
    return rows.where("type = 'response'").unionByName(revisits).withColumn("complete", F.col("payload_digest").isNotNull())


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, read the archives back and report what they hold.

    page_id, payload_bytes, payload_digest, record_type, refers_to (the page that
    holds the payload of a revisit), complete.  Archives go to ``folder`` (new), by
    default below the session's shared folder.
    """
    folder = state_folder(spark, "archives", folder) + "/warc"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"), folder)
    found = read_payloads(spark, folder)

    def page(name: str) -> Column:
        return F.split(name, ":")[2].cast("long")

    return found.select(page("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "complete")
