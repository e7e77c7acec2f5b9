"""Composite runs: the whole desk request log, and the nightly end-to-end refresh.

The mixed desk log takes effect in seq order, as if its commands came one by one. Account
commands are replayed first, with what they need of the others (``operators.account_log``).
That tells who every actor was at each command, and the other ops follow in families. What one
op changes for another is passed on as points in the log: a deleted project is gone for later
updates and its code is free for later claims. Commands name rows that were stored before the
log, since the ids of rows that it creates are only known afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.commands import Applied, remove
from deskspark.functions.parallel import side_by_side
from deskspark.functions.ranking import materialize
from deskspark.operators import (
    account_log,
    dashboards,
    desk_changes,
    listings,
    notification_changes,
    quality,
    reports,
    ticket_changes,
)
from deskspark.sources import schemas, snapshot
from deskspark.sources.tables import read_table


def _tag(applied: Applied, op: str) -> DataFrame:
    return applied.outcomes.select("seq", F.lit(op).alias("op"), "outcome")


def _all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def apply_desk_log(desk_commands: DataFrame, tables: dict[str, DataFrame]) -> Applied:
    """Apply every op of the desk request log; returns (seq, op, outcome) and the tables.

    Once the accounts are known, no family of ops reads the table that another one changes.
    Their outcomes are found side by side; their tables are computed when they are written.
    """
    t = dict(tables)
    accounts = account_log.replay_account_log(desk_commands, t)
    users = t["users"]
    dc = materialize(account_log.roles_during(desk_commands, users, accounts.outcomes), "commands")

    def changed(name: str, create: Applied, update: Applied, delete: Applied, ops: list[str]) -> tuple[DataFrame, DataFrame]:
        gone = delete.outcomes.filter(F.col("outcome") == "ok").select(F.col("target_id").alias("id"))
        outcomes = _all([_tag(applied, op) for applied, op in zip([create, update, delete], ops)])
        return materialize(outcomes, f"outcomes-{name}"), remove(update.tables[name], gone).unionByName(create.added[name])

    def projects() -> tuple[DataFrame, DataFrame]:
        deleted = desk_changes.delete_projects(dc, users, t["projects"], t["tickets"])
        gone = desk_changes.deletion_points(deleted.outcomes)
        created = desk_changes.create_projects(dc, users, t["projects"], gone)
        updated = desk_changes.update_projects(dc, users, t["projects"], gone)
        return changed("projects", created, updated, deleted, ["create_project", "update_project", "delete_project"])

    def comments() -> tuple[DataFrame, DataFrame]:
        deleted = desk_changes.delete_comments(dc, users, t["comments"])
        created = desk_changes.add_comments(dc, users, t["tickets"], t["comments"])
        updated = desk_changes.edit_comments(dc, users, t["comments"], desk_changes.deletion_points(deleted.outcomes))
        return changed("comments", created, updated, deleted, ["add_comment", "edit_comment", "delete_comment"])

    def products() -> tuple[DataFrame, DataFrame]:
        # Products go with their master's account.
        left = accounts.outcomes.filter("op = 'delete_user' and outcome = 'ok'").select(F.col("after.id").alias("user_master_id"), F.col("seq").alias("_del_seq"))
        orphaned = t["product_info"].join(left, "user_master_id").select(F.col("id").alias("target_id"), "_del_seq")
        deleted = desk_changes.delete_products(dc, users, t["product_info"], orphaned)
        created = desk_changes.create_products(dc, users, t["product_info"])
        gone = desk_changes.deletion_points(deleted.outcomes).unionByName(orphaned)
        updated = desk_changes.update_products(dc, users, t["product_info"], gone)
        outcomes, kept = changed("product_info", created, updated, deleted, ["create_product", "update_product", "delete_product"])
        return outcomes, kept.join(left, "user_master_id", "left_anti").select(kept.columns)

    def notifications() -> tuple[DataFrame, DataFrame]:
        inbox = notification_changes.apply_inbox_commands(dc, users, t["notifications"])
        return materialize(inbox.outcomes, "outcomes-inbox"), inbox.tables["notifications"]

    families = {"projects": projects, "comments": comments, "product_info": products, "notifications": notifications}
    done = dict(zip(families, side_by_side(families.values())))
    known = dc.select("seq", "op").dropDuplicates(["seq"])
    labelled = _all([accounts.outcomes.select("seq", "op", "outcome"), *[outcomes for outcomes, _ in done.values()]])
    unknown_ops = known.join(labelled.select("seq"), "seq", "left_anti").select("seq", "op", F.lit("invalid").alias("outcome"))
    new = {"users": accounts.tables["users"]} | {name: table for name, (_, table) in done.items()}
    return Applied(labelled.unionByName(unknown_ops), t | new)


def _refreshed(t: dict[str, DataFrame], as_of: dt.date) -> dict[str, Callable[[], DataFrame]]:
    """What makes every report and dashboard, by output name; ``system_summary`` holds the one-row summaries."""
    u, p, tk, pi = t["users"], t["projects"], t["tickets"], t["product_info"]
    return {
        "monthly_ticket_status": partial(reports.monthly_ticket_status, tk, as_of),
        "monthly_project_status": partial(reports.monthly_project_status, p, as_of),
        "monthly_user_roles": partial(reports.monthly_user_roles, u, as_of),
        "severity_stats": partial(reports.severity_stats, tk),
        "issue_type_stats": partial(reports.issue_type_stats, tk),
        "engineer_performance": partial(reports.engineer_performance, u, tk),
        "project_status_matrix": partial(reports.project_status_matrix, p, u, tk),
        "tenant_stats": partial(reports.tenant_stats, u, p, tk, pi),
        "monthly_ticket_status_history": partial(reports.monthly_ticket_status_history, tk),
        "system_summary": partial(reports.system_summary, u, p, tk, pi, as_of),
        "daily_ticket_trend": partial(reports.daily_ticket_trend, tk, p, u, as_of),
        "owned_project_count": partial(dashboards.owned_project_count, u, p),
        "recent_created_tickets": partial(dashboards.recent_created_tickets, tk, p),
        "creator_status_counts": partial(dashboards.creator_status_counts, tk, p),
        "recent_assigned_tickets": partial(dashboards.recent_assigned_tickets, tk, p, u),
        "assignee_status_counts": partial(dashboards.assignee_status_counts, tk),
        "assignee_project_load": partial(dashboards.assignee_project_load, tk, p),
        "tenant_member_counts": partial(dashboards.tenant_member_counts, u),
        "tenant_status_counts": partial(dashboards.tenant_status_counts, tk, p, u),
        "tenant_product_counts": partial(dashboards.tenant_product_counts, u, pi),
        "verified_role_counts": partial(dashboards.verified_role_counts, u),
        "ticket_status_counts": partial(dashboards.ticket_status_counts, tk),
        "active_project_counts": partial(dashboards.active_project_counts, p),
        "engineer_workload": partial(dashboards.engineer_workload, u, tk),
        "upcoming_tickets": partial(dashboards.upcoming_tickets, tk, p, u, as_of),
        "first_response_times": partial(reports.first_response_times, tk, t["comments"], p, u),
        "expiring_products": partial(listings.expiring_products, pi, u, p, tk, as_of),
        "role_dashboard": partial(dashboards.role_dashboard, u, p, tk, pi),
    }


def nightly_desk_refresh(spark: SparkSession, root: str, dest: str, as_of) -> DataFrame:
    """Load and check the tables, apply the ticket creation, ticket change and desk logs,
    check constraints on the result, write the new snapshot, then refresh every report
    and dashboard from it. Returns one row per written output with its row count."""
    tables = {name: read_table(spark, root, name, check=True) for name in schemas.ALL_TABLES}
    desk = {name: tables[name] for name in schemas.DESK_TABLES}

    created = ticket_changes.create_tickets(tables["new_tickets"], desk["users"], desk["projects"], desk["tickets"])
    changed = ticket_changes.apply_ticket_commands(tables["ticket_commands"], desk["users"], created.tables["tickets"])
    # The desk log reads tickets but changes none, so they go into the snapshot at once.
    snapshot.write_table(changed.tables["tickets"], f"{dest}/tables", "tickets")
    desk["tickets"] = snapshot.read_back(spark, f"{dest}/tables", "tickets")
    applied = apply_desk_log(tables["desk_commands"], desk)
    outcomes = _all([_tag(created, "create_ticket"), _tag(changed, "ticket_command"), applied.outcomes])

    others = {name: df for name, df in applied.tables.items() if name != "tickets"}
    side_by_side([partial(snapshot.write_tables, others, f"{dest}/tables"), partial(snapshot.write_table, outcomes, dest, "outcomes")])
    fresh = {name: snapshot.read_back(spark, f"{dest}/tables", name) for name in schemas.DESK_TABLES}

    def check() -> str:
        violations = quality.check_constraints(fresh["users"], fresh["projects"], fresh["tickets"], fresh["comments"], fresh["product_info"])
        return snapshot.write_table(violations, dest, "violations")

    reported = _refreshed(fresh, as_of)

    def report(name: str) -> str:
        return snapshot.write_table(reported[name](), f"{dest}/reports", name)

    # The longest reports stand last in the list, so they begin first.
    names = ["violations", *reversed(reported)]
    paths = side_by_side([check, *[partial(report, name) for name in names[1:]]])
    written = {"outcomes": f"{dest}/outcomes.parquet"} | dict(zip(names, paths))
    for name in schemas.DESK_TABLES:
        written[f"tables/{name}"] = f"{dest}/tables/{name}.parquet"
    parts = [
        spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        for name, path in written.items()
    ]
    return _all(parts)
