"""Text pieces for DuckDB reference queries that state what a query returns.

They mirror the column expressions of `flightlab.functions.text` so that tests can
check the Spark plans against an independent engine over the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable

# DuckDB regular expression for a decimal number with surrounding white space.
NUMBER_RE = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"
CLOCK_RE = r"'[0-9]{1,4}'"


def q(name: str) -> str:
    return f'"{name}"'


def null_if_missing(c: str) -> str:
    return f"CASE WHEN {q(c)} IN ('NA', '') THEN NULL ELSE {q(c)} END"


def lenient_number(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, {NUMBER_RE}) THEN "
            f"TRY_CAST(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


def clock_hour(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {CLOCK_RE}) THEN CAST({expr} AS INTEGER) // 100 END"


def clock_minute(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {CLOCK_RE}) THEN CAST({expr} AS INTEGER) % 100 END"


def columns(names: Iterable[str]) -> str:
    return ", ".join(q(n) for n in names)
