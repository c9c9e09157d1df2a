"""Erasing users from stored tables."""

from pathlib import Path

from pyspark.sql import DataFrameWriter

from reviewlake.plans import erasure
from reviewlake.sources.files import parquet_scan
from tests.builders import write_tables
from tests.conftest import tables


def stored_rows(spark, lake, schemas):
    out = {}
    for entity, schema in schemas.items():
        out["silver", entity] = parquet_scan(spark, lake.silver(entity), schema).collect()
        out["gold", entity] = spark.table(lake.gold_table(entity)).collect()
    return {k: sorted(map(repr, v)) for k, v in out.items()}


def test_only_the_users_rows_go(spark):
    review = {"business_id": "x", "stars": 3.0}
    d = write_tables({
        "users": [{"user_id": u, "name": "n", "member_since": "2015-01-01"} for u in ("a", "A", "b")],
        "reviews": [review | {"review_id": "1", "user_id": "a", "date": "2020-01-01"}, review | {"review_id": "2", "user_id": "b", "date": "2020-01-01"},
                    review | {"review_id": "3", "user_id": "a", "date": None}, review | {"review_id": "4", "user_id": "b", "date": None},
                    review | {"review_id": "5", "user_id": "b", "date": "2021-01-01"}],
        "tips": [{"user_id": "a", "business_id": "x", "text": "t", "date": "2019-01-01"}, {"user_id": "b", "business_id": "x", "text": "t", "date": "2018-01-01"}],
    })
    lake, schemas = erasure.personal_lake(spark, d)
    before = stored_rows(spark, lake, schemas)
    report = {(r.layer, r.entity): (r.rows_removed, r.rows_left) for r in erasure.erase_users(spark, lake, schemas, ["a", "nobody"]).collect()}
    assert report == {(layer, e): n for layer in ("silver", "gold") for e, n in (("user", (1, 2)), ("review", (2, 3)), ("tip", (1, 1)))}
    after = stored_rows(spark, lake, schemas)
    assert after == {k: [r for r in v if "user_id='a'" not in r] for k, v in before.items()}
    again = erasure.erase_users(spark, lake, schemas, ["a"]).collect()
    assert all(r.rows_removed == 0 and r.rows_left == len(after[r.layer, r.entity]) for r in again)


def test_most_frequent_reviewer_by_default(spark):
    rows = {(r.layer, r.entity): r for r in erasure.user_erasure(spark, tables("odd")).collect()}
    assert len(rows) == 6 and rows["silver", "review"].rows_removed == rows["gold", "review"].rows_removed > 1


def test_empty_tables(spark):
    d = write_tables({"users": [], "reviews": [], "tips": []})
    assert all(r.rows_removed == r.rows_left == 0 for r in erasure.user_erasure(spark, d).collect())


def test_rows_that_stay_are_not_shuffled_and_fill_no_more_files(spark, monkeypatch):
    d = write_tables({
        "users": [{"user_id": f"u{i}", "name": "n", "member_since": f"{2010 + i % 5}-01-01"} for i in range(50)],
        "reviews": [{"review_id": str(i), "user_id": f"u{i % 7}", "business_id": "x", "stars": 3.0, "date": f"{2010 + i % 9}-01-01" if i % 10 else None}
                    for i in range(700)],
        "tips": [{"user_id": f"u{i % 7}", "business_id": "x", "text": str(i), "date": f"{2010 + i % 4}-01-01"} for i in range(70)],
    })
    lake, schemas = erasure.personal_lake(spark, d)
    files = lambda: {f.parent: len([*f.parent.glob("*.parquet")]) for f in Path(lake.root.removeprefix("file:")).rglob("*.parquet")}
    before, plans, write = files(), [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    erasure.erase_users(spark, lake, schemas, ["u3"])
    assert len(plans) == 12 and not any("Repartition" in p or "Rebalance" in p for p in plans)
    after = files()
    assert after.keys() == before.keys() and all(after[k] <= before[k] for k in before)
