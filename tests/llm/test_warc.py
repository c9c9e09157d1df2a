"""Archives written and read back, against rows worked out in plain Python."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.warc import pages_archived, read_archives, write_archives

PAGES = [
    (7, "http://a.example/", "<p>ä\r\n\r\nWARC/1.1\r\n</p>"), (3, "http://b.example/x y", "<p>ä\r\n\r\nWARC/1.1\r\n</p>"), (4, None, None),
    (9, "http://c.example/\r\nWARC-Type: evil", ""), (1, "u", "x" * 300_000), (2, "u", "\r\n\r\n"), (5, "u", "short"), (6, "u", "short"),
]


def expected(rows, min_bytes=0):
    first = {}
    for i, _, html in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= min_bytes and first[html or ""] != i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((i, len(data), digest, "revisit" if again else "response", first[html or ""] if again else None))
    return sorted(out)


def test_every_page_comes_back(spark, tmp_path):
    rows = PAGES + [PAGES[0], PAGES[1]]  # repeated rows
    columns = "page_id long, url string, html string, bytes int, digest string"
    spark.createDataFrame([(*r, 0, "") for r in rows], columns).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(tuple(r) for r in pages_archived(spark, str(tmp_path)).collect()) == expected(rows)


def test_short_payloads_are_never_revisits(spark):
    path = session.new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, min_bytes=10)
    kinds = {r.record_id: r.record_type for r in read_archives(spark, path).collect()}
    assert kinds == {f"<urn:page:{i}>": kind for i, _, _, kind, _ in expected(PAGES, 10)}


def test_fields_and_payloads_are_whole_and_filters_reach_the_reader(spark):
    path = session.new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    records = read_archives(spark, path)
    payloads = {r.record_id: bytes(r.payload).decode() for r in records.where("payload is not null").collect()}
    assert payloads == {f"<urn:page:{i}>": h or "" for i, _, h in PAGES if i not in (7, 9, 6)}
    assert records.where("record_id = '<urn:page:9>'").first().uri == "http://c.example/%0D%0AWARC-Type: evil"
    some = records.where(F.col("record_type").isin("revisit") & F.col("uri").startswith("http://a") & (F.col("payload_bytes") > 1))
    assert [r.refers_to for r in some.collect()] == ["<urn:page:3>"]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "payload_bytes" in plan.split("Filter")[1].split("\n")[0] and "revisit" not in plan.split("Filter")[1].split("\n")[0]
    assert read_archives(spark, path, payloads=False).where("payload is not null").isEmpty()


def test_packed_archives_and_text_that_is_none(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) * 2)
    assert [(r.record_type, bytes(r.payload)) for r in read_archives(spark, str(tmp_path)).collect()] == [("warcinfo", b"abc")] * 2
    (tmp_path / "b.warc").write_bytes(b"no archive")
    with pytest.raises(Exception, match="no record starts with"):
        read_archives(spark, str(tmp_path)).collect()


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert pages_archived(spark, str(tmp_path)).count() == 0
