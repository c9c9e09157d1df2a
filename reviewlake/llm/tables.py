"""Shared pieces of operators that run in several Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewlake import session

#: Bytes of a table that is sent to every task; a larger one is shuffled instead.
BROADCAST_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so that it is computed once."""
    path = session.new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table of numbers and strings for broadcast if it is small enough, else leave it."""
    lengths = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType == StringType()]
    size = sum(lengths, F.lit(8 * len(df.columns)))
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= limit else df


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each key together, from rows sorted by their first ``keys`` integer columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([c.to_numpy() for c in batch.columns[:keys]], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(values[a])
            if held and key != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_batches(held)


def forest(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each row's component."""
    root = np.arange(len(linked))
    while True:
        nearest = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
        nearest = nearest[nearest]
        if (nearest == root).all():
            return root
        root = nearest
