"""Cleaning operators: DataFrame in, DataFrame out.

Deduplication is written as an aggregation, never as a window: the row that
survives for a key is the minimum of a struct that orders rows by the other
columns, NULLs last.  ``min`` is decomposable, so each map task first keeps
one row per key and only those survivors are shuffled.  A key holding a third
of all rows therefore costs one row per map task in the shuffle, not a third
of the data in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reviewlake.functions.columns import hash_fraction_keep

CORRUPT_COLUMN = "_corrupt_record"


def drop_corrupt(df: DataFrame, marker: str = CORRUPT_COLUMN) -> DataFrame:
    """Remove rows the JSON reader marked malformed, and the marker column."""
    if marker not in df.columns:
        return df
    return df.where(F.col(marker).isNull()).drop(marker)


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row if any listed column is NULL; empty strings are kept.

    Written as ``IS NOT NULL`` conjuncts, which reach the Parquet scan as
    pushed filters.
    """
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def require_non_empty(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row if any listed column is NULL or ``""``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    return df.where(cond)


def sample_records(df: DataFrame, fraction: float, key: str | None = None, seed: int = 0) -> DataFrame:
    """Keep about ``fraction`` of the rows, repeatably.

    With a key, a row is kept when its key's md5 draw falls below the
    fraction, so all rows of one key are kept or lost together.  Without a
    key, Spark's seeded Bernoulli sample is used.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(hash_fraction_keep(key, fraction, seed))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns by name; absent names are ignored."""
    return df.drop(*cols)


def copy_partition_column(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Copy a column so its value also stays inside the data files."""
    return df.withColumn(dst, F.col(src))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _order_leaves(path: str, dtype: DataType, prefix: str) -> list[str]:
    """SQL for (is-NULL flag, value) pairs in field order; structs expanded."""
    out = [f"'{prefix}_n', {path} IS NULL"]
    if isinstance(dtype, StructType):
        for i, f in enumerate(dtype.fields):
            out += _order_leaves(f"{path}.{_quote(f.name)}", f.dataType, f"{prefix}_{i}")
    else:
        out.append(f"'{prefix}_v', {path}")
    return out


def _from_leaves(dtype: DataType, prefix: str) -> str:
    """SQL that reads a value back from the leaves of a sort key named ``_best``."""
    if not isinstance(dtype, StructType):
        return f"_best.{prefix}_v"
    fields = ", ".join(f"'{f.name}', {_from_leaves(f.dataType, f'{prefix}_{i}')}" for i, f in enumerate(dtype.fields))
    return f"CASE WHEN NOT _best.{prefix}_n THEN named_struct({fields}) END"


def nulls_last_key_sql(df: DataFrame, cols: Iterable[str]) -> str:
    """SQL for a struct whose ascending order is the columns' order, NULLs last.

    Struct columns compare field by field, their NULL fields last as well.
    Built as one expression so the JVM parses it once.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    leaves: list[str] = []
    for i, c in enumerate(cols):
        leaves += _order_leaves(_quote(c), types[c], f"k{i}")
    return "named_struct(" + ", ".join(leaves) + ")"


def dedup_by_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep one row per key: the first by the other columns in name order.

    The other columns are compared ascending, NULLs last, so the survivor is
    the same whatever the partitioning or input order.  Its values are read
    back from what was compared, so the shuffle carries each of them once.
    """
    keys = list(keys)
    others = sorted(c for c in df.columns if c not in keys)
    if not others:
        return df.dropDuplicates(keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.groupBy(*keys).agg(F.expr(f"min({nulls_last_key_sql(df, others)}) AS _best"))
    values = [f"{_from_leaves(types[c], f'k{i}')} AS {_quote(c)}" for i, c in enumerate(others)]
    return out.selectExpr(*[_quote(k) for k in keys], *values).select(*df.columns)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; NULLs compare equal."""
    return df.distinct()
