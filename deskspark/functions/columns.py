"""Column expressions shared by the operators.

All comparisons are exact: statuses, roles and severities are never trimmed or
case-folded, and NULL never matches a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven ticket statuses, in workflow order.
TICKET_STATUSES = ["new", "assigned", "in_progress", "on_hold", "validation", "complete", "closed"]

# Project statuses counted by the project summary.
PROJECT_STATUSES = ["active", "completed", "on_hold"]

# Account roles.
ROLES = ["user", "engineer", "user_master", "super_admin"]

# Ranked severities; every other value sorts after these and ties.
SEVERITY_ORDER = ["critical", "high", "medium", "low"]

ADMIN = "super_admin"
MASTER = "user_master"
ENGINEER = "engineer"
USER = "user"


def is_true(c: Column | str) -> Column:
    """True only for a stored true; NULL counts as false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(False))


def is_false(c: Column | str) -> Column:
    """True only for a stored false; NULL is neither true nor false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~c, F.lit(False))


def eq(c: Column | str, value) -> Column:
    """Exact equality that is false, never NULL, when either side is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    v = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(c == v, F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def status_count(status: str, col: str = "status") -> Column:
    return count_where(eq(col, status))


def completion_days() -> Column:
    """Whole days from creation to the recorded end date (can be negative)."""
    return F.datediff(F.col("actual_end_date"), F.col("created_date"))


def avg_completion_days() -> Column:
    """Mean completion days over rows with an end date; NULL when there is none."""
    return F.avg(completion_days()).cast("double").alias("avg_completion_days")


def status_counts(col: str = "status", suffix: str = "_tickets") -> list[Column]:
    """One count per ticket status, named ``{status}{suffix}``."""
    return [status_count(s, col).alias(f"{s}{suffix}") for s in TICKET_STATUSES]


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month and of the next month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(col: str, year: int, month: int) -> Column:
    """Half-open month range on a zone-less time stamp; pushes down to Parquet."""
    start, end = month_bounds(year, month)
    c = F.col(col)
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    """A datetime; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value)
    return dt.datetime.fromisoformat(text) if len(text) > 10 else dt.datetime.fromisoformat(text[:10])


def ts_lit(value) -> Column:
    """A zone-less time stamp literal; built from text so no zone conversion applies."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def epoch_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a zone-less time stamp, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MILLISECOND", ts_lit("1970-01-01 00:00:00"), c)


def midnight(col: str) -> Column:
    """Midnight of the column's date, as a zone-less time stamp."""
    return F.to_date(F.col(col)).cast("timestamp_ntz")


def severity_rank() -> Column:
    """Sort key: ranked severities first in their order, then all others tied."""
    expr = F.lit(len(SEVERITY_ORDER))
    for i, sev in reversed(list(enumerate(SEVERITY_ORDER))):
        expr = F.when(eq("severity", sev), F.lit(i)).otherwise(expr)
    return expr
