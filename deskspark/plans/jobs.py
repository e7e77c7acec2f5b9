"""Jobs: each loads the desk tables under ``root`` and runs one operator.

Every job is a function of ``(spark, root)`` returning a DataFrame. Jobs that change
tables write the new tables and the outcome of every command to a fresh folder under
the shared work folder (``deskspark.session.work_dir``) and return the outcomes as read
back from there, so the returned frame does not recompute the change.

Report parameters default to ``AS_OF``, the last day covered by the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.commands import Applied
from deskspark.functions.ranking import materialize
from deskspark.operators import access, attachments, customers, dashboards, listings, quality, reports
from deskspark.operators import account_changes, desk_changes, notification_changes, ticket_changes, ticket_totals
from deskspark.session import new_output_dir
from deskspark.sources import schemas, snapshot
from deskspark.sources.tables import load_tables, read_table

AS_OF = dt.date(2025, 12, 31)


def _desk(spark: SparkSession, root: str):
    return load_tables(spark, root)


def persist(spark: SparkSession, applied: Applied, kind: str) -> DataFrame:
    """Write the changed tables and the outcomes to a new folder; return the outcomes."""
    dest = new_output_dir(spark, kind)
    snapshot.write_tables(applied.tables, dest)
    snapshot.write_table(applied.outcomes, dest, "outcomes")
    return spark.read.parquet(f"{dest}/outcomes.parquet")


# ------------------------------------------------------------------ reports


def _month_tickets(spark, root):
    """Tickets of AS_OF's month only, pruned to that month's folder when partitioned."""
    return read_table(spark, root, "tickets", check=False, months=[f"{AS_OF:%Y-%m}"])


def monthly_ticket_status(spark, root):
    return reports.monthly_ticket_status(_month_tickets(spark, root), AS_OF)


def monthly_project_status(spark, root):
    return reports.monthly_project_status(_desk(spark, root).projects, AS_OF)


def monthly_user_roles(spark, root):
    return reports.monthly_user_roles(_desk(spark, root).users, AS_OF)


def monthly_ticket_status_history(spark, root):
    return reports.monthly_ticket_status_history(_desk(spark, root).tickets)


def engineer_performance(spark, root):
    d = _desk(spark, root)
    return reports.engineer_performance(d.users, d.tickets)


def engineer_performance_range(spark, root):
    """Engineer performance over tickets created from the start of AS_OF's year to AS_OF
    (a date bound means its midnight); engineers without such tickets are left out."""
    d = _desk(spark, root)
    return reports.engineer_performance(d.users, d.tickets, dt.date(AS_OF.year, 1, 1), AS_OF)


def project_status_matrix(spark, root):
    d = _desk(spark, root)
    return reports.project_status_matrix(d.projects, d.users, d.tickets)


def severity_stats(spark, root):
    return reports.severity_stats(_desk(spark, root).tickets)


def issue_type_stats(spark, root):
    return reports.issue_type_stats(_desk(spark, root).tickets)


def tenant_stats(spark, root):
    d = _desk(spark, root)
    return reports.tenant_stats(d.users, d.projects, d.tickets, d.product_info)


def first_response_times(spark, root):
    d = _desk(spark, root)
    return reports.first_response_times(d.tickets, d.comments, d.projects, d.users)


def user_summary(spark, root):
    return reports.user_summary(_desk(spark, root).users)


def project_summary(spark, root):
    return reports.project_summary(_desk(spark, root).projects)


def ticket_summary(spark, root):
    return reports.ticket_summary(_desk(spark, root).tickets)


def product_summary(spark, root):
    return reports.product_summary(_desk(spark, root).product_info, AS_OF)


def system_summary(spark, root):
    d = _desk(spark, root)
    return reports.system_summary(d.users, d.projects, d.tickets, d.product_info, AS_OF)


def daily_ticket_trend(spark, root):
    d = _desk(spark, root)
    return reports.daily_ticket_trend(_month_tickets(spark, root), d.projects, d.users, AS_OF)


# ------------------------------------------------------------------ dashboards


def owned_project_count(spark, root):
    d = _desk(spark, root)
    return dashboards.owned_project_count(d.users, d.projects)


def recent_created_tickets(spark, root):
    d = _desk(spark, root)
    return dashboards.recent_created_tickets(d.tickets, d.projects)


def creator_status_counts(spark, root):
    d = _desk(spark, root)
    return dashboards.creator_status_counts(d.tickets, d.projects)


def recent_assigned_tickets(spark, root):
    d = _desk(spark, root)
    return dashboards.recent_assigned_tickets(d.tickets, d.projects, d.users)


def assignee_status_counts(spark, root):
    return dashboards.assignee_status_counts(_desk(spark, root).tickets)


def assignee_project_load(spark, root):
    d = _desk(spark, root)
    return dashboards.assignee_project_load(d.tickets, d.projects)


def tenant_member_counts(spark, root):
    return dashboards.tenant_member_counts(_desk(spark, root).users)


def tenant_status_counts(spark, root):
    d = _desk(spark, root)
    return dashboards.tenant_status_counts(d.tickets, d.projects, d.users)


def tenant_product_counts(spark, root):
    d = _desk(spark, root)
    return dashboards.tenant_product_counts(d.users, d.product_info)


def verified_role_counts(spark, root):
    return dashboards.verified_role_counts(_desk(spark, root).users)


def ticket_status_counts(spark, root):
    return dashboards.ticket_status_counts(_desk(spark, root).tickets)


def active_project_counts(spark, root):
    return dashboards.active_project_counts(_desk(spark, root).projects)


def engineer_workload(spark, root):
    d = _desk(spark, root)
    return dashboards.engineer_workload(d.users, d.tickets)


def upcoming_tickets(spark, root):
    d = _desk(spark, root)
    return dashboards.upcoming_tickets(d.tickets, d.projects, d.users, AS_OF)


def role_dashboard(spark, root):
    d = _desk(spark, root)
    return dashboards.role_dashboard(d.users, d.projects, d.tickets, d.product_info)


# ------------------------------------------------------------------ listings


def ticket_list(spark, root):
    d = _desk(spark, root)
    return listings.ticket_list(d.tickets, d.projects, d.users)


def my_tickets(spark, root):
    d = _desk(spark, root)
    return listings.my_tickets(d.users, d.tickets, d.projects)


def ticket_details(spark, root):
    d = _desk(spark, root)
    return listings.ticket_details(d.view_requests, d.users, d.tickets, d.projects)


def my_projects(spark, root):
    return listings.my_projects(_desk(spark, root).projects)


def project_list(spark, root):
    d = _desk(spark, root)
    return listings.project_list(d.projects, d.users)


def project_details(spark, root):
    d = _desk(spark, root)
    return listings.project_details(d.view_requests, d.users, d.projects, d.tickets)


def comment_threads(spark, root):
    d = _desk(spark, root)
    return listings.comment_threads(d.comments, d.users)


def tenant_products(spark, root):
    return listings.tenant_products(_desk(spark, root).product_info)


def product_list(spark, root):
    d = _desk(spark, root)
    return listings.product_list(d.product_info, d.users)


def product_details(spark, root):
    d = _desk(spark, root)
    return listings.product_details(d.view_requests, d.users, d.product_info)


def user_directory(spark, root):
    return listings.user_directory(_desk(spark, root).users)


def engineer_roster(spark, root):
    return listings.engineer_roster(_desk(spark, root).users)


def tenant_members(spark, root):
    return listings.tenant_members(_desk(spark, root).users)


def user_profiles(spark, root):
    d = _desk(spark, root)
    return listings.user_profiles(d.view_requests, d.users)


def notification_feed(spark, root):
    d = _desk(spark, root)
    return listings.notification_feed(d.notifications, d.tickets, d.projects)


def unread_counts(spark, root):
    d = _desk(spark, root)
    return listings.unread_counts(d.users, d.notifications)


def pending_approvals(spark, root):
    return listings.pending_approvals(_desk(spark, root).users)


# ------------------------------------------------------------------ access and quality


def visible_tickets(spark, root):
    d = _desk(spark, root)
    return access.visible_tickets(d.users, d.tickets)


def visible_comments(spark, root):
    d = _desk(spark, root)
    return access.visible_comments(d.users, d.tickets, d.comments)


def visible_projects(spark, root):
    d = _desk(spark, root)
    return access.visible_projects(d.users, d.projects)


def visible_products(spark, root):
    d = _desk(spark, root)
    return access.visible_products(d.users, d.product_info)


def expiring_products(spark, root):
    d = _desk(spark, root)
    return listings.expiring_products(d.product_info, d.users, d.projects, d.tickets, AS_OF)


def account_eligibility(spark, root):
    return access.account_eligibility(_desk(spark, root).users)


def authorize_requests(spark, root):
    d = _desk(spark, root)
    return access.authorize_requests(d.view_requests, d.users, d.tickets, d.projects, d.product_info, d.comments)


def check_ticket_constraints(spark, root):
    d = _desk(spark, root)
    return quality.check_ticket_constraints(d.tickets, d.projects, d.users)


def check_account_constraints(spark, root):
    return quality.check_account_constraints(_desk(spark, root).users)


def check_constraints(spark, root):
    d = _desk(spark, root)
    return quality.check_constraints(d.users, d.projects, d.tickets, d.comments, d.product_info)


def cascade_delete(spark, root):
    d = _desk(spark, root)
    named = d.desk_commands.filter(F.col("op") == "delete_user").select(F.col("target_id").alias("id"))
    return quality.cascade_delete(named, d.users, d.projects, d.tickets, d.comments, d.product_info)


# ------------------------------------------------------------------ attachments


def attachment_inventory(spark, root):
    return attachments.attachment_inventory(_desk(spark, root).stored_files)


def screen_attachments(spark, root):
    return attachments.screen_attachments(_desk(spark, root).uploads)


def attachment_manifest(spark, root):
    return attachments.attachment_manifest(_desk(spark, root).uploads)


# ------------------------------------------------------------------ ticket changes


def ingest_ticket_commands(spark, root):
    """Split the raw ticket log into clean commands and quarantined ones, both written."""
    d = _desk(spark, root)
    labels = ticket_changes.ingest_ticket_commands(d.ticket_commands)
    clean = d.ticket_commands.dropDuplicates(["seq"]).join(labels.filter("kept").select("seq"), "seq", "left_semi")
    quarantined = d.ticket_commands.dropDuplicates(["seq"]).join(labels.filter(~F.col("kept")), "seq", "inner")
    dest = new_output_dir(spark, "ingest-ticket-commands")
    snapshot.write_table(clean.orderBy("seq"), dest, "ticket_commands")
    snapshot.write_table(quarantined.orderBy("seq"), dest, "quarantine")
    snapshot.write_table(labels, dest, "outcomes")
    return spark.read.parquet(f"{dest}/outcomes.parquet")


def number_tickets(spark, root):
    d = _desk(spark, root)
    return ticket_changes.number_tickets(d.new_tickets, d.projects, d.tickets)


def create_tickets(spark, root):
    d = _desk(spark, root)
    return persist(spark, ticket_changes.create_tickets(d.new_tickets, d.users, d.projects, d.tickets), "create-tickets")


def set_ticket_status(spark, root):
    d = _desk(spark, root)
    applied = ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets, ops=("status",))
    return persist(spark, applied, "set-ticket-status")


def assign_tickets(spark, root):
    d = _desk(spark, root)
    applied = ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets, ops=("assign",))
    return persist(spark, applied, "assign-tickets")


def approve_tickets(spark, root):
    d = _desk(spark, root)
    applied = ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets, ops=("approve",))
    return persist(spark, applied, "approve-tickets")


def replay_ticket_commands(spark, root):
    d = _desk(spark, root)
    return persist(spark, ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets), "replay-ticket-commands")


def ticket_history(spark, root):
    """Write every version of every ticket as a table and return it."""
    d = _desk(spark, root)
    return materialize(ticket_changes.ticket_history(d.ticket_commands, d.users, d.tickets), "ticket-history")


def ticket_totals_after_commands(spark, root):
    """Count the stored tickets, then bring the sums up to date from the command log alone."""
    d = _desk(spark, root)
    totals = materialize(ticket_totals.count_tickets(d.tickets), "ticket-totals")
    return ticket_totals.totals_after_commands(totals, d.ticket_commands, d.users, d.tickets)


# ------------------------------------------------------------------ project, comment, product changes


def create_projects(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.create_projects(d.desk_commands, d.users, d.projects), "create-projects")


def update_projects(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.update_projects(d.desk_commands, d.users, d.projects), "update-projects")


def delete_projects(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.delete_projects(d.desk_commands, d.users, d.projects, d.tickets), "delete-projects")


def add_comments(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.add_comments(d.desk_commands, d.users, d.tickets, d.comments), "add-comments")


def edit_comments(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.edit_comments(d.desk_commands, d.users, d.comments), "edit-comments")


def delete_comments(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.delete_comments(d.desk_commands, d.users, d.comments), "delete-comments")


def create_products(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.create_products(d.desk_commands, d.users, d.product_info), "create-products")


def update_products(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.update_products(d.desk_commands, d.users, d.product_info), "update-products")


def delete_products(spark, root):
    d = _desk(spark, root)
    return persist(spark, desk_changes.delete_products(d.desk_commands, d.users, d.product_info), "delete-products")


# ------------------------------------------------------------------ account and inbox changes


def register_users(spark, root):
    d = _desk(spark, root)
    return persist(spark, account_changes.register_users(d.desk_commands, d.users), "register-users")


def verify_users(spark, root):
    d = _desk(spark, root)
    return persist(spark, account_changes.verify_users(d.desk_commands, d.users), "verify-users")


def approve_masters(spark, root):
    d = _desk(spark, root)
    return persist(spark, account_changes.approve_masters(d.desk_commands, d.users), "approve-masters")


def approve_members(spark, root):
    d = _desk(spark, root)
    return persist(spark, account_changes.approve_members(d.desk_commands, d.users), "approve-members")


def patch_profiles(spark, root):
    d = _desk(spark, root)
    return persist(spark, account_changes.patch_profiles(d.desk_commands, d.users), "patch-profiles")


def patch_users(spark, root):
    d = _desk(spark, root)
    return persist(spark, account_changes.patch_users(d.desk_commands, d.users), "patch-users")


def delete_users(spark, root):
    d = _desk(spark, root)
    applied = account_changes.delete_users(d.desk_commands, d.users, d.projects, d.tickets, d.comments, d.product_info)
    return persist(spark, applied, "delete-users")


def mark_read(spark, root):
    d = _desk(spark, root)
    return persist(spark, notification_changes.mark_read(d.desk_commands, d.users, d.notifications), "mark-read")


def mark_all_read(spark, root):
    d = _desk(spark, root)
    return persist(spark, notification_changes.mark_all_read(d.desk_commands, d.users, d.notifications), "mark-all-read")


def delete_notifications(spark, root):
    d = _desk(spark, root)
    applied = notification_changes.delete_notifications(d.desk_commands, d.users, d.notifications)
    return persist(spark, applied, "delete-notifications")


def clear_notifications(spark, root):
    d = _desk(spark, root)
    applied = notification_changes.clear_notifications(d.desk_commands, d.users, d.notifications)
    return persist(spark, applied, "clear-notifications")


# ------------------------------------------------------------------ tables in and out


def load_desk_tables(spark, root):
    """Read all twelve tables under their declared schemas (failing on a mismatch),
    store them typed in a new folder, and report the row counts read."""
    tables = {name: read_table(spark, root, name, check=True) for name in schemas.ALL_TABLES}
    dest = new_output_dir(spark, "desk-tables")
    snapshot.write_tables(tables, dest)
    out = None
    for name in schemas.ALL_TABLES:
        part = snapshot.read_back(spark, dest, name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        part = part.select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def save_desk_snapshot(spark, root):
    d = _desk(spark, root)
    tables = {name: d.table(name) for name in schemas.DESK_TABLES}
    return snapshot.save_desk_snapshot(spark, tables, new_output_dir(spark, "desk-snapshot"))


def export_customer_data(spark, root):
    """Write each customer's rows of the six desk tables apart; returns their counts."""
    d = _desk(spark, root)
    tables = {name: d.table(name) for name in schemas.DESK_TABLES}
    return customers.export_customer_data(spark, tables, new_output_dir(spark, "customer-data"))


def export_report_json(spark, root):
    """Export the engineer performance report as JSON lines and read the lines back."""
    d = _desk(spark, root)
    dest = new_output_dir(spark, "engineer-performance-json")
    snapshot.export_json(reports.engineer_performance(d.users, d.tickets), dest)
    return snapshot.read_json_lines(spark, dest)


# ------------------------------------------------------------------ streams


def stream_ticket_commands(spark, root):
    """Read the ticket change log as a stream and keep the changed tickets current."""
    from deskspark.streaming import tickets as stream

    d = _desk(spark, root)
    out = new_output_dir(spark, "ticket-command-stream")
    source = stream.read_log_stream(spark, root, "ticket_commands")
    stream.run_ticket_command_stream(spark, source, d.users, d.tickets, out, f"{out}/_checkpoint")
    return stream.ticket_stream_state(spark, out, d.tickets)


def stream_ticket_creation(spark, root):
    """Read ticket creation requests as a stream; number and append the accepted ones."""
    from deskspark.streaming import tickets as stream

    d = _desk(spark, root)
    out = new_output_dir(spark, "ticket-creation-stream")
    source = stream.read_log_stream(spark, root, "new_tickets")
    stream.run_creation_stream(spark, source, d.users, d.projects, d.tickets, out, f"{out}/_checkpoint")
    return stream.creation_stream_outcomes(spark, out).select("seq", "outcome", "ticket_number")


# ------------------------------------------------------------------ composite runs


def apply_desk_commands(spark, root):
    """Apply the whole desk request log and write the new snapshot; returns (seq, op, outcome)."""
    from deskspark.plans.refresh import apply_desk_log

    d = _desk(spark, root)
    applied = apply_desk_log(d.desk_commands, {name: d.table(name) for name in schemas.DESK_TABLES})
    return persist(spark, applied, "desk-commands")


def nightly_desk_refresh(spark, root):
    """Load, apply all change logs, check, write the snapshot and refresh the reports."""
    from deskspark.plans.refresh import nightly_desk_refresh as run

    return run(spark, root, new_output_dir(spark, "nightly"), AS_OF)
