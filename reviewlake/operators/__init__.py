"""DataFrame operators: cleaning, deduplication, generators, graphs."""

from reviewlake.operators.clean import (
    copy_partition_column,
    dedup_by_key,
    dedup_rows,
    drop_columns,
    drop_corrupt,
    require_non_empty,
    require_not_null,
    sample_records,
)

__all__ = [
    "copy_partition_column",
    "dedup_by_key",
    "dedup_rows",
    "drop_columns",
    "drop_corrupt",
    "require_non_empty",
    "require_not_null",
    "sample_records",
]
