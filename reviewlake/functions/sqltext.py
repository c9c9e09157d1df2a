"""Pieces of portable SQL used to state, in plain SQL, what queries return.

The reference SQL constants next to each query are written for an engine
that reads the raw export tables under their own names; these helpers
spell the shared rules (timestamp spellings, survivor order) once.
"""

from __future__ import annotations


def lenient_timestamp(col: str) -> str:
    """A date, a date and time, or ISO 8601 with T (offsets shifted to UTC)."""
    return (
        f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
        f"THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?$') "
        f"THEN try_cast({col} AS TIMESTAMP) "
        f"WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:?\\d{{2}})$') "
        f"THEN try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


def exact_timestamp(col: str) -> str:
    """The one check-in spelling yyyy-MM-dd HH:mm:ss, else NULL."""
    return (
        f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def nulls_last_order(columns: list[str], struct_fields: dict[str, list[str]] | None = None) -> str:
    """ORDER BY list: columns ascending, NULLs last; structs field by field."""
    struct_fields = struct_fields or {}
    parts = []
    for c in columns:
        if c in struct_fields:
            parts.append(f"({c} IS NULL)")
            parts += [f"{c}.\"{f}\" NULLS LAST" for f in struct_fields[c]]
        else:
            parts.append(f"{c} NULLS LAST")
    return ", ".join(parts)


# Unicode white space: separators, ASCII controls \t-\r and U+0085.
WHITE_SPACE_CLASS = r"[\s\pZ\x{85}\x{0B}]"


def strip_white_space(col: str) -> str:
    """Remove surrounding Unicode white space, as the Spark side does."""
    return f"regexp_replace({col}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"
