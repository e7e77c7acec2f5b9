"""Ticket reports kept current from the rows that changed.

``count_tickets`` reduces the tickets table once to sums per month, severity, issue type and
status. After a log of changes, ``update_totals`` subtracts the changed tickets as they were
and adds them as they are, so the work follows the log and not the table. The reports below
read these sums alone and equal those of ``reports`` over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.ranking import materialize
from deskspark.operators.ticket_changes import apply_ticket_commands

GROUPS = ["year", "month", "severity", "issue_type", "status"]
SUMS = ["tickets", "ended", "days"]


def count_tickets(tickets: DataFrame) -> DataFrame:
    """Per group: tickets, those with an end date, and the sum of their completion days."""
    return (
        tickets.select(
            F.year("created_at").alias("year"), F.month("created_at").alias("month"), "severity", "issue_type", "status",
            C.completion_days().alias("_days"),
        )
        .groupBy(*GROUPS)
        .agg(
            F.count(F.lit(1)).alias("tickets"), F.count("_days").alias("ended"), F.coalesce(F.sum("_days"), F.lit(0)).alias("days")
        )
    )


def update_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The sums once the tickets in ``before`` have become those in ``after``.

    Both hold whole ticket rows, and only changed ones are needed: a new ticket stands in
    ``after`` alone, a deleted one in ``before`` alone. Groups without tickets go.
    """
    gone = count_tickets(before).select(*GROUPS, *[(-F.col(c)).alias(c) for c in SUMS])
    signed = totals.unionByName(gone).unionByName(count_tickets(after))
    return signed.groupBy(*GROUPS).agg(*[F.sum(c).alias(c) for c in SUMS]).filter("tickets <> 0")


def totals_after_commands(totals: DataFrame, ticket_commands: DataFrame, users: DataFrame, tickets: DataFrame) -> DataFrame:
    """The sums after a log of status, assign and approve commands on ``tickets``, which
    ``totals`` counts. Only tickets that the log names are replayed and counted again."""
    ids = ticket_commands.select(F.col("ticket_id").alias("id")).distinct()
    before = materialize(tickets.join(ids, "id", "left_semi"), "named-tickets")
    return update_totals(totals, before, apply_ticket_commands(ticket_commands, users, before).tables["tickets"])


def _count(status: str) -> Column:
    return F.coalesce(F.sum(F.when(C.eq("status", status), F.col("tickets"))), F.lit(0))


def _mean_days() -> Column:
    return (F.sum("days") / F.nullif(F.sum("ended"), F.lit(0))).alias("avg_completion_days")


def _outcome_stats(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(
        F.sum("tickets").alias("total_count"), _count("complete").alias("completed_count"), _count("closed").alias("closed_count"),
        _mean_days(),
    )


def severity_stats(totals: DataFrame) -> DataFrame:
    """Per exact severity: totals, completed, closed and mean completion days."""
    return _outcome_stats(totals, "severity").orderBy(C.severity_rank(), F.col("severity").asc_nulls_last())


def issue_type_stats(totals: DataFrame) -> DataFrame:
    """Per exact issue type: the severity measures, largest total first."""
    return _outcome_stats(totals, "issue_type").orderBy(F.col("total_count").desc(), F.col("issue_type").asc_nulls_last())


def monthly_status_history(totals: DataFrame) -> DataFrame:
    """Ticket counts by creation month and current status."""
    return totals.filter("year is not null").groupBy("year", "month", "status").agg(F.sum("tickets").alias("count"))


def ticket_summary(totals: DataFrame) -> DataFrame:
    """One row: total tickets, one count per workflow status and mean completion days."""
    return totals.agg(
        F.coalesce(F.sum("tickets"), F.lit(0)).alias("total_tickets"), *[_count(s).alias(f"{s}_tickets") for s in C.TICKET_STATUSES],
        _mean_days(),
    )
