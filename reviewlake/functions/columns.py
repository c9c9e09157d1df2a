"""Column functions: parsing, counting and hashing, all JVM built-ins.

Every function maps columns to a column, so it works on any table and stays
inside whole-stage code generation.  Bad input gives NULL (``try_*``), never
an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp spellings accepted by the lenient parser: a date, a date and time
# with a space, or ISO 8601 with T, an optional fraction and an optional Z or
# numeric offset.
LENIENT_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}$"
    r"|^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    r"|^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
)

# The one pattern of long-form check-in timestamps.
CHECKIN_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Leading or trailing Unicode white space, tabs included.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Parse a date, a date and time, or an ISO 8601 instant; else NULL.

    Offsets shift the instant to UTC; a value without a zone is read in the
    session zone, which jobs pin to UTC.
    """
    s = _col(c)
    return F.when(s.rlike(LENIENT_TIMESTAMP_PATTERN), F.try_to_timestamp(s))


def parse_timestamp_format(c: str | Column, fmt: str = CHECKIN_TIMESTAMP_FORMAT) -> Column:
    """Parse with one exact pattern; any other spelling gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def year_of(c: str | Column) -> Column:
    """Calendar year of a timestamp, used as a partition key."""
    return F.year(_col(c))


def text_length(c: str | Column) -> Column:
    """Unicode code points of a text, spaces included; NULL stays NULL."""
    return F.char_length(_col(c))


def list_count(c: str | Column, sep: str = ",") -> Column:
    """Number of pieces of a packed list, counted literally.

    ``""`` and ``"None"`` count as one piece and ``"a,b,"`` as three, so a user
    whose friend list is empty counts as having one friend.  NULL gives -1,
    which keeps the count non-NULL.
    """
    return F.coalesce(F.array_size(F.split(_col(c), sep)), F.lit(-1))


def engagement(*cols: str | Column) -> Column:
    """Per-row sum of vote counts; NULL when any vote is NULL or on overflow."""
    total = _col(cols[0]).try_cast("bigint")
    for c in cols[1:]:
        total = F.try_add(total, _col(c).try_cast("bigint"))
    return total


def nonzero_flag(c: str | Column) -> Column:
    """True when a numeric flag is non-zero, false when 0, NULL when NULL."""
    v = _col(c).try_cast("double")
    return F.when(v.isNotNull(), v != 0)


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding Unicode white space, tabs included."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def hash_fraction_keep(key: str | Column, fraction: float, seed: int | str = 0) -> Column:
    """Repeatable per-key draw: true for about ``fraction`` of the keys.

    A key is kept when the first 8 hex digits of md5('<seed>:<key>'), read as
    an unsigned number, are below ``fraction * 2^32``.  NULL keys are never kept.
    """
    return hash_unit(key, seed) < F.lit(float(fraction) * 4294967296.0)


def hash_unit(key: str | Column, seed: int | str = 0) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_labels(c: str | Column, sep: str = ",") -> Column:
    """Distinct non-empty labels of a packed list, each stripped of white space."""
    pieces = F.transform(F.split(_col(c), sep), lambda t: strip_ws(t))
    return F.array_distinct(F.filter(pieces, lambda t: t != ""))


def split_tokens(c: str | Column, sep: str = ",") -> Column:
    """Non-empty stripped tokens of a packed list, repeats kept, in order."""
    pieces = F.transform(F.split(_col(c), sep), lambda t: strip_ws(t))
    return F.filter(pieces, lambda t: t != "")
