"""Physical plans have the intended shape: pushed filters, pruned columns, no Python
UDF, and no nested-loop or cartesian join on tables that grow."""

import contextlib
import io
import re

import pytest

from deskspark.plans import jobs

READ_ONLY = [
    "monthly_ticket_status", "monthly_ticket_status_history", "engineer_performance", "project_status_matrix",
    "severity_stats", "issue_type_stats", "tenant_stats", "user_summary", "ticket_summary", "product_summary",
    "system_summary", "daily_ticket_trend", "owned_project_count", "recent_created_tickets", "creator_status_counts",
    "recent_assigned_tickets", "assignee_project_load", "tenant_member_counts", "tenant_status_counts",
    "tenant_product_counts", "engineer_workload", "upcoming_tickets", "role_dashboard", "ticket_list", "my_tickets",
    "ticket_details", "project_details", "comment_threads", "product_details", "user_profiles", "notification_feed",
    "unread_counts", "pending_approvals", "visible_tickets", "visible_comments", "authorize_requests",
    "check_constraints", "cascade_delete", "screen_attachments", "attachment_manifest", "number_tickets",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_and_no_pairwise_join(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in text, f"{name} plans {bad}"
    assert "BroadcastNestedLoopJoin" not in text, f"{name} plans a nested-loop join"


def test_month_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.monthly_ticket_status(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "LessThan(created_at" in text


def test_report_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.severity_stats(spark, sf001))
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert set(schema.removeprefix("struct<").removesuffix(">").split(",")) == {
        "severity:string", "status:string", "created_date:date", "actual_end_date:date"
    }


def test_constraints_scan_each_table_once_but_for_uniqueness(spark, sf001):
    text = plan(jobs.check_constraints(spark, sf001))
    assert text.count("comments.parquet") == 1 and text.count("tickets.parquet") <= 4


def test_valid_references_stay_where_they_are_read(spark, sf001):
    # A parent id is shuffled once per task, and rows meet the missing ones by broadcast.
    text = plan(jobs.check_constraints(spark, sf001))
    rows = text[: text.index("(1) ")]
    assert "BroadcastHashJoin LeftOuter" in rows and "SortMergeJoin LeftOuter" not in rows


def test_role_dashboard_scans_tickets_twice(spark, sf001):
    assert plan(jobs.role_dashboard(spark, sf001)).count("tickets.parquet") == 2


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(jobs.recent_created_tickets(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def exchanges(df) -> list[str]:
    """How rows are dealt out at each shuffle of the plan; broadcast tables are not shuffled."""
    return re.findall(r"(?<!Broadcast)Exchange\n(?:.+\n)*?Arguments: (\w+)\(", plan(df))


def test_comments_move_once_to_be_numbered_and_ordered(spark, sf001):
    # The accounts are small here and joined where the comments are read.
    assert exchanges(jobs.comment_threads(spark, sf001)) == ["rangepartitioning"]


def test_notifications_move_once_to_be_ranked(spark, sf001):
    # Copies are dropped where a user's notifications are ranked; tickets and projects are small here.
    assert exchanges(jobs.notification_feed(spark, sf001)) == ["hashpartitioning"]


def test_month_reports_prune_partitions_of_a_snapshot(spark, sf01):
    import os
    import tempfile

    from deskspark.sources import snapshot
    from deskspark.sources.tables import load_tables

    d = load_tables(spark, sf01)
    dest = os.path.join(tempfile.mkdtemp(prefix="pruned-"), "snap")
    snapshot.write_tables({name: d.table(name) for name in ("users", "projects", "tickets")}, dest)
    for name in ("monthly_ticket_status", "daily_ticket_trend"):
        pruned = getattr(jobs, name)(spark, dest)
        assert "PartitionFilters: [isnotnull(created_month" in plan(pruned)
        whole = getattr(jobs, name)(spark, sf01)
        assert sorted(map(tuple, pruned.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
