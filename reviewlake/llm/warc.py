"""Write web pages as WARC archives, and read archives through a Spark data source.

An archive is a row of records: named fields, a blank line, and a block, which
for a page is its HTTP response.  A page whose payload an earlier id already has
becomes a ``revisit`` record, which keeps the HTTP headers and refers to that
page instead of repeating its payload.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith

from reviewlake import session
from reviewlake.llm.tables import stored

END = "\r\n"
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: What the data source returns, and the named field that each column comes from.
FIELDS = {
    "record_type": b"warc-type", "record_id": b"warc-record-id", "refers_to": b"warc-refers-to", "uri": b"warc-target-uri",
    "date": b"warc-date", "payload_digest": b"warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, payload binary"

#: Files are dealt to tasks by size, about this many bytes to each.
TASK_BYTES = 128 << 20
#: A batch is sent on when its payloads reach this size.
BATCH_BYTES = 8 << 20


def sha1_base32(payload: Column | str) -> Column:
    """SHA-1 of a payload in upper-case base32, as archives spell it."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, captured_at: datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page into archive files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is a ``response`` and the others are revisits of it.  A null
    payload is empty, a null url is left out, and a page with a null id is a
    response.  Rows that repeat the smallest id are responses too.

    Only ids and digests are grouped, and payloads that no other page has drop
    out there, so payloads themselves are shuffled only if too many pages are
    copies for the planner to send their digests to every task.
    """
    held = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    held = held.withColumn("bytes", F.octet_length("html")).withColumn("digest", sha1_base32("html"))
    copies = held.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = stored(copies.where("n > 1").drop("n"), "page-copies")
    captured_at = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)

    def urn(column: str) -> Column:
        return F.format_string(RECORD_ID.format("%s"), F.coalesce(F.url_encode(F.col(column).cast("string")), F.lit("")))

    revisit = F.coalesce(F.col("first") < F.col("id"), F.lit(False))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "bytes", F.lit(END + END))
    fields = F.concat_ws(
        END, F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), urn("id")), F.lit(f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first"))), F.when(revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit(END))
    records = held.join(copies, "digest", "left").withColumn("http", http)
    records = records.select(F.concat(fields, "http", F.when(revisit, "").otherwise(F.col("html"))))
    # A record ends with two line ends, which the text writer puts after each row.
    records.write.option("lineSep", END + END).text(path)


class Files(InputPartition):
    """Archive files that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads the fields of each record first, and its payload only if the record is wanted."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true") == "true"
        self.task_bytes = int(options.get("taskBytes", TASK_BYTES))
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of named fields with constants; Spark applies the others."""
        for test in filters:
            name = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if name in FIELDS and isinstance(test, (EqualTo, In, StringStartsWith)):
                values = test.value if isinstance(test, In) else (test.value,)
                self.tests.append((name, "starts" if isinstance(test, StringStartsWith) else "is", tuple(values)))
            else:
                yield test

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and f.size and not f.base_name.startswith((".", "_")))
        tasks, room = [], 0
        for path, size in files:
            if size > room or not tasks:
                tasks.append(Files([]))
                room = self.task_bytes
            tasks[-1].paths.append(path)
            room -= size
        return tasks or [Files([])]

    def wanted(self, row: dict[str, str | None]) -> bool:
        return all(row[name] is not None and (row[name].startswith(values) if how == "starts" else row[name] in values)
                   for name, how, values in self.tests)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([*((name, pa.string()) for name in FIELDS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                for row in self.records(gzip.GzipFile(fileobj=raw) if packed else io.BufferedReader(raw, 1 << 20), path):
                    rows.append(row)
                    held += 1000 + len(row["payload"] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, file: io.BufferedIOBase, path: str) -> Iterator[dict]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: no record starts with {line[:40]!r}")
            fields = named_fields(file)
            left = int(fields[b"content-length"])
            row = {name: fields[field].decode() if field in fields else None for name, field in FIELDS.items()}
            row |= {"payload_bytes": left, "payload": None}
            if self.wanted(row):
                if fields.get(b"content-type", b"").startswith(b"application/http") and left:
                    start = file.tell()
                    file.readline()
                    http = named_fields(file)
                    left -= file.tell() - start
                    row["payload_bytes"] = int(http.get(b"content-length", left))
                if self.payloads and row["record_type"] != "revisit":
                    row["payload"], left = file.read(left), 0
                yield row
            file.seek(left, io.SEEK_CUR)


def named_fields(file: io.BufferedIOBase) -> dict[bytes, bytes]:
    """Lines of names and values up to a blank line; names in lower case."""
    fields = {}
    while line := file.readline().strip():
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
    return fields


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record of all archives in a folder.

    Files may be plain or packed with gzip.  Option ``payloads`` (default true)
    says whether payloads are read; ``payload_bytes`` is their length all the
    same, also for revisits, whose payload is null.  ``taskBytes`` is how many
    bytes of files one task reads.  Folders can be in any store that pyarrow opens.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder; filters on named fields are applied before payloads are read."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def page_id(urn: str) -> Column:
    """The page's id, as text, from a record's id; null if the page had none."""
    before, after = RECORD_ID.split("{}")
    return F.url_decode(F.nullif(F.regexp_extract(urn, f"^{before}(.*){after}$", 1), F.lit("")))


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    session.prepare(spark)
    path = session.new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    records = read_archives(spark, path)
    # A payload that was read speaks for itself; a revisit has only what its fields say.
    return records.select(
        page_id("record_id").cast("long").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(sha1_base32("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page_id("refers_to").cast("long").alias("refers_to"))
