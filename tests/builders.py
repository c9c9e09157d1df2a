"""Write small export tables that a test builds, as Parquet files."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from reviewlake.plans.entities import ATTRIBUTE_FIELDS, HOURS_FIELDS

STR = pa.string()
I64 = pa.int64()
F64 = pa.float64()

SCHEMAS = {
    "reviews": [("review_id", STR), ("user_id", STR), ("business_id", STR), ("stars", F64), ("useful", I64),
                ("funny", I64), ("cool", I64), ("text", STR), ("date", STR)],
    "users": [("user_id", STR), ("name", STR), ("review_count", I64), ("member_since", STR), ("useful", I64),
              ("funny", I64), ("cool", I64), ("elite", STR), ("friends", STR), ("fans", I64),
              ("average_stars", F64)],
    "tips": [("user_id", STR), ("business_id", STR), ("text", STR), ("date", STR), ("compliment_count", I64)],
    "checkins": [("business_id", STR), ("date", STR)],
    "checkin_events": [("business_id", STR), ("timestamp", STR)],
    "businesses": [("business_id", STR), ("name", STR), ("address", STR), ("city", STR), ("state", STR),
                   ("postal_code", STR), ("latitude", F64), ("longitude", F64), ("stars", F64),
                   ("review_count", I64), ("is_open", I64),
                   ("attributes", pa.struct([(f, STR) for f in ATTRIBUTE_FIELDS])), ("categories", STR),
                   ("hours", pa.struct([(f, STR) for f in HOURS_FIELDS]))],
    "landed_files": [("generation", I64), ("bucket", STR), ("name", STR), ("size", I64), ("content_type", STR),
                     ("time_created", pa.timestamp("us", tz="UTC")), ("updated", pa.timestamp("us", tz="UTC"))],
    "partner_listings": [("listing_id", I64), ("name", STR), ("address", STR), ("city", STR), ("state", STR),
                         ("postal_code", STR), ("latitude", F64), ("longitude", F64)],
    "file_lines": [("generation", I64), ("line_no", I64), ("line", STR)],
}


def write_table_file(name: str, rows: list[dict], path: str) -> None:
    """One export table's rows as a Parquet file at ``path``."""
    schema = pa.schema(SCHEMAS[name])
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), path)


def write_tables(tables: dict[str, list[dict]]) -> str:
    """A fresh folder holding one Parquet file per given table."""
    folder = tempfile.mkdtemp(prefix="reviewlake-tables-")
    for name, rows in tables.items():
        write_table_file(name, rows, os.path.join(folder, f"{name}.parquet"))
    return folder
