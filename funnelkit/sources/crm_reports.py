"""CRM report pages: landed page files and a direct, paged report source.

The CRM serves each report page by page, as an envelope
``{"data": {"records": [...], "meta": {"currentPage", "lastPage", "total"}}}``
or ``{"errors": [{"message"}]}``.

* :func:`scan_report_pages` reads pages already landed as JSON lines (one page
  per line, with its page number), flattens the records in page order, skips
  null records, reads a page fetched twice only once, and returns the error
  pages separately so no failed page goes unnoticed.
* :class:`CrmReportSource` is a Spark Python data source that reads a report
  for a date range straight from the service: one input partition per page, so
  the pages are fetched in parallel by the executors.  The page fetcher is
  supplied by the caller (transport, authentication and retries are theirs).
"""

from __future__ import annotations

import datetime as dt
import gc
import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DateType, MapType, StructType, TimestampNTZType, TimestampType

from funnelkit import schemas

PAGE_SIZE = 400
TASKS_PER_CORE = 32
META = "struct<currentPage:bigint,lastPage:bigint,total:bigint>"


def envelope_schema(table: str) -> str:
    record = StructType.fromDDL(schemas.TABLES[table]).simpleString()
    return (
        f"fetch string, page bigint, data struct<records:array<{record}>,meta:{META}>, "
        "errors array<struct<message:string>>"
    )


def scan_report_pages(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(records in page order with page and position, error pages with their messages).

    Several fetches may lie in one folder, told apart by ``fetch`` (a field or a
    partition folder) if the landing job writes it.  A page landed twice with the
    same content is read once; pages that share only their number are all kept.
    A failed page is reported unless its fetch also has a good copy of it.
    """
    pages = spark.read.schema(envelope_schema(table)).json(path)
    good = F.coalesce(F.size("errors"), F.lit(0)) <= 0
    once = pages.where(good).groupBy("fetch", "page", F.xxhash64("data")).agg(F.any_value("data").alias("data"))
    messages = F.array_join(F.transform("errors", lambda e: e["message"]), "; ")
    failed = (
        pages.groupBy("fetch", "page")
        .agg(F.bool_or(good).alias("good"), F.max(messages).alias("message"))
        .where("not good")
        .select("page", "message")
    )
    records = (
        once
        .select("page", F.posexplode("data.records").alias("position", "r"))
        .where(F.col("r").isNotNull())
        .select("page", "position", "r.*")
    )
    return records, failed


# ----------------------------------------------------------- direct source

FetchPage = Callable[[str, int, dict], dict]


def _convert(value, dtype):
    """Envelope values (JSON-like) to the Python values Spark expects."""
    if value is None:
        return None
    if isinstance(dtype, StructType):
        return tuple(_convert(value.get(f.name) if isinstance(value, dict) else value[i], f.dataType)
                     for i, f in enumerate(dtype.fields))
    if isinstance(dtype, ArrayType):
        return [_convert(v, dtype.elementType) for v in value]
    if isinstance(dtype, MapType):
        return {k: _convert(v, dtype.valueType) for k, v in value.items()}
    if isinstance(dtype, (TimestampNTZType, TimestampType)) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    return value


def _whole_page(records: list, schema: StructType) -> pa.RecordBatch | None:
    """The records of a page as one Arrow batch, built column by column.

    None if a value is not of its declared type (a number in a text field, say):
    such pages are converted value by value.
    """
    columns = []
    arrow = to_arrow_schema(schema)
    try:
        for field, kind in zip(schema.fields, arrow.types):
            values = [r.get(field.name) for r in records]
            if isinstance(field.dataType, (TimestampNTZType, DateType)):
                values = [_convert(v, field.dataType) for v in values]
                if any(getattr(v, "tzinfo", None) for v in values):
                    return None
            columns.append(pa.array(values, kind))
    except (AttributeError, OverflowError, TypeError, ValueError):
        return None
    return pa.RecordBatch.from_arrays(columns, schema=arrow)


class PagePartition(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class CrmReportReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType, fetch_page: FetchPage):
        self.options = dict(options)
        self.schema = schema
        self.fetch_page = fetch_page
        self.attempts = int(self.options.get("attempts", "3"))
        self.backoff = float(self.options.get("backoff_seconds", "1"))

    def _fetch(self, page: int) -> dict:
        last_error = None
        for attempt in range(self.attempts):
            envelope = self.fetch_page(self.options["report"], page, self.options)
            if not envelope.get("errors"):
                return envelope
            last_error = "; ".join(str(e.get("message")) for e in envelope["errors"])
            time.sleep(self.backoff * (2 ** attempt))
        # Fail the task (Spark retries it) rather than silently dropping a page.
        raise RuntimeError(f"report page {page} failed: {last_error}")

    def partitions(self):
        meta = self._fetch(1)["data"]["meta"]
        return [PagePartition(p) for p in range(1, int(meta["lastPage"] or 0) + 1)]

    def read(self, partition: PagePartition):
        # Spark's Python workers collect garbage after every task. Going through all
        # loaded libraries takes longer than a page, so these are left out from now on.
        if not gc.get_freeze_count():
            gc.freeze()
        records = [r for r in self._fetch(partition.page)["data"]["records"] or [] if r is not None]
        batch = _whole_page(records, self.schema)
        if batch is not None:
            yield batch
        else:
            yield from (_convert(r, self.schema) for r in records)


class CrmReportSource(DataSource):
    """Spark data source ``crm_report``: options report (table name), start, end
    (ISO dates) and by ('created' or 'start'); pages come from ``fetch_page``."""

    fetch_page: FetchPage | None = None

    @classmethod
    def name(cls) -> str:
        return "crm_report"

    def schema(self) -> str:
        return schemas.TABLES[self.options["report"]]

    def reader(self, schema: StructType) -> DataSourceReader:
        fetch = type(self).fetch_page
        if fetch is None:
            raise ValueError("register the source with register_report_source(spark, fetch_page)")
        return CrmReportReader(self.options, schema, fetch)


def register_report_source(spark: SparkSession, fetch_page: FetchPage) -> None:
    """Register ``crm_report`` with the caller's page fetcher."""
    source = type("BoundCrmReportSource", (CrmReportSource,), {"fetch_page": staticmethod(fetch_page)})
    spark.dataSource.register(source)


def read_report(
    spark: SparkSession,
    fetch_page: FetchPage,
    report: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    by: str = "created",
) -> DataFrame:
    """A report, optionally for a date range, read page-parallel from the CRM service.

    Each page is a partition of the source.  Long reports have far more pages than
    cores, so a task takes several of them, one after the other: starting a task and
    writing a file for every page would take longer than reading it.
    """
    register_report_source(spark, fetch_page)
    reader = spark.read.format("crm_report").option("report", report).option("by", by)
    for bound, day in (("start", start), ("end", end)):
        if day:
            reader = reader.option(bound, day.isoformat())
    return reader.load().coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
