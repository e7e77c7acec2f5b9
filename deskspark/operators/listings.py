"""Joined listings of tickets, projects, products, accounts, comments and notifications.

Per-viewer lists answer for every viewer at once with the viewer id as a key column.
Single-row lookups are answered for a whole log of read requests by joining the log to
the target table and labelling each request with its access outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.ranking import SLICE_ROWS, crowded, crowded_positions, top_k
from deskspark.sources import schemas

USER_DIRECTORY_COLUMNS = ["id", "username", "email", "role", "level", "is_verified", "user_master_id", "created_at"]


def _names(users: DataFrame, key: str, name: str) -> DataFrame:
    return users.select(F.col("id").alias(key), F.col("username").alias(name))


def _project_names(projects: DataFrame) -> DataFrame:
    return projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"), F.col("code").alias("project_code"))


def enriched_tickets(tickets: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Tickets with project name and code, creator and assignee names; tickets whose
    project or creator is missing are left out."""
    return (
        tickets.join(_project_names(projects), "project_id", "inner")
        .join(_names(users, "creator_id", "creator_name"), "creator_id", "inner")
        .join(_names(users, "assigned_engineer_id", "assigned_engineer_name"), "assigned_engineer_id", "left")
    )


def ticket_list(tickets: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """All tickets with project and people names, newest first."""
    cols = schemas.TICKETS.fieldNames() + ["project_name", "project_code", "creator_name", "assigned_engineer_name"]
    return enriched_tickets(tickets, projects, users).select(*cols).orderBy(
        F.col("created_at").desc_nulls_last(), F.col("id").asc()
    )


def my_tickets(users: DataFrame, tickets: DataFrame, projects: DataFrame) -> DataFrame:
    """Per account: assigned tickets for engineers, created tickets for every other role.

    The joins that bring the names of creator and assignee also bring their roles, which
    say whose lists a ticket stands in: one pass over the tickets, then up to two rows each.
    """

    def people(key: str, name: str, engineer: str) -> DataFrame:
        return users.select(F.col("id").alias(key), F.col("username").alias(name), C.eq("role", C.ENGINEER).alias(engineer))

    t = (
        tickets.join(_project_names(projects), "project_id", "inner")
        .join(people("creator_id", "creator_name", "_by_engineer"), "creator_id", "inner")
        .join(people("assigned_engineer_id", "assigned_engineer_name", "_to_engineer"), "assigned_engineer_id", "left")
    )
    viewers = F.array(F.when(F.col("_to_engineer"), F.col("assigned_engineer_id")), F.when(~F.col("_by_engineer"), F.col("creator_id")))
    return t.select(
        F.explode(F.array_compact(viewers)).alias("viewer_id"), "id", "ticket_number", "title", "severity", "status", "created_at",
        "project_name", "project_code", "creator_name", "assigned_engineer_name",
    ).orderBy("viewer_id", F.col("created_at").desc_nulls_last(), F.col("id").asc())


def _actors(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"), F.lit(True).alias("_known"))


def _staff(role_col: str = "actor_role"):
    return C.eq(role_col, C.ADMIN) | C.eq(role_col, C.ENGINEER)


def ticket_details(view_requests: DataFrame, users: DataFrame, tickets: DataFrame, projects: DataFrame) -> DataFrame:
    """Ticket-read requests answered with an outcome and, when allowed, the enriched ticket."""
    reqs = view_requests.filter(C.eq("resource", "ticket") & C.eq("action", "read"))
    # Only requested tickets are enriched: the request log is far smaller than the tickets.
    asked = tickets.join(reqs.select(F.col("target_id").alias("id")).distinct(), "id", "left_semi")
    t = enriched_tickets(asked, projects, users).select(
        F.col("id").alias("target_id"), "creator_id", "assigned_engineer_id", "ticket_number", "title", "status",
        "project_name", "project_code", "creator_name", "assigned_engineer_name", F.lit(True).alias("_found"),
    )
    j = reqs.join(_actors(users), "actor_id", "left").join(t, "target_id", "left")
    outcome = (
        F.when(~C.is_true("_known"), "unknown_actor")
        .when(~C.is_true("_found"), "not_found")
        .when(~(C.eq("creator_id", F.col("actor_id")) | C.eq("assigned_engineer_id", F.col("actor_id")) | _staff()), "forbidden")
        .otherwise("ok")
    )
    j = j.withColumn("outcome", outcome)
    shown = ["ticket_number", "title", "status", "project_name", "project_code", "creator_name", "assigned_engineer_name"]
    return j.select(
        "seq", "outcome", F.col("target_id").alias("ticket_id"),
        *[F.when(F.col("outcome") == "ok", F.col(c)).alias(c) for c in shown],
    )


def my_projects(projects: DataFrame) -> DataFrame:
    """Every project under its owner, newest first."""
    return projects.orderBy("owner_id", F.col("created_at").desc_nulls_last(), F.col("id").asc())


def project_list(projects: DataFrame, users: DataFrame) -> DataFrame:
    """Projects with an existing owner, plus the owner's name, newest first."""
    return projects.join(_names(users, "owner_id", "owner_name"), "owner_id", "inner").select(
        *schemas.PROJECTS.fieldNames(), "owner_name"
    ).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())


def project_details(view_requests: DataFrame, users: DataFrame, projects: DataFrame, tickets: DataFrame) -> DataFrame:
    """Project-read requests answered with an outcome and the project with owner name and ticket count."""
    reqs = view_requests.filter(C.eq("resource", "project") & C.eq("action", "read"))
    asked = reqs.select(F.col("target_id").alias("project_id")).distinct()
    counts = (
        tickets.select("project_id")
        .join(asked, "project_id", "left_semi")
        .groupBy(F.col("project_id").alias("target_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    p = projects.join(_names(users, "owner_id", "owner_name"), "owner_id", "inner").select(
        F.col("id").alias("target_id"), "owner_id", "name", "code", "status", "owner_name", F.lit(True).alias("_found")
    )
    # Only requested projects need a count: the semi join keeps the aggregate's join input small.
    j = reqs.join(_actors(users), "actor_id", "left").join(p, "target_id", "left").join(counts, "target_id", "left")
    outcome = (
        F.when(~C.is_true("_known"), "unknown_actor")
        .when(~C.is_true("_found"), "not_found")
        .when(~(C.eq("owner_id", F.col("actor_id")) | _staff()), "forbidden")
        .otherwise("ok")
    )
    j = j.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    return j.select(
        "seq", "outcome", F.col("target_id").alias("project_id"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("name", "code", "status", "owner_name")],
        F.when(ok, F.coalesce("_n", F.lit(0))).cast("bigint").alias("ticket_count"),
    )


def comment_threads(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Per ticket: its comments oldest first, numbered, with the author's name.

    A ticket with too many comments for one task is numbered day by day; a crowded day is cut
    by ever shorter times, and a crowded time stamp by id.
    """
    c = comments.join(_names(users, "author_id", "author_name"), "author_id", "inner")
    times = [F.date_trunc(unit, "created_at") for unit in ("day", "hour", "second", "millisecond")]
    numbered = crowded_positions(
        c, "ticket_id", [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
        levels=[*times, F.col("created_at"), F.floor(F.col("id") / SLICE_ROWS)],
    )
    return numbered.select(
        "ticket_id", "position", "id", "author_id", "author_name", "content", "attachment_path", "attachment_name",
        "created_at",
    )


def tenant_products(product_info: DataFrame) -> DataFrame:
    """Every installed product under its master, newest first."""
    return product_info.orderBy("user_master_id", F.col("created_at").desc_nulls_last(), F.col("id").asc())


def product_list(product_info: DataFrame, users: DataFrame) -> DataFrame:
    """Products whose master exists, with the master's name, newest first."""
    return product_info.join(_names(users, "user_master_id", "user_master_name"), "user_master_id", "inner").select(
        *schemas.PRODUCT_INFO.fieldNames(), "user_master_name"
    ).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())


def expiring_products(
    product_info: DataFrame, users: DataFrame, projects: DataFrame, tickets: DataFrame, as_of: dt.date, days: int = 30
) -> DataFrame:
    """Installed products whose support has ended or ends within ``days`` of ``as_of``, with
    the customer's name and e-mail and its open tickets about a product of that name.

    Names are compared without outer spaces and in lower case. Tickets are counted per
    customer and name before they are joined, and only for names that expire.
    """
    due = product_info.filter(F.col("eos_date") <= F.date_add(F.lit(as_of), days))
    due = due.withColumn("_name", F.lower(F.trim("product_name")))
    open_status = F.col("status").isNotNull() & ~F.col("status").isin("complete", "closed")
    asked = tickets.filter(open_status & F.col("product_name").isNotNull()).select("project_id", F.lower(F.trim("product_name")).alias("_name"))
    asked = asked.join(due.select("_name").distinct(), "_name", "left_semi").groupBy("project_id", "_name").agg(F.count(F.lit(1)).alias("_n"))
    owners = projects.select(F.col("id").alias("project_id"), "owner_id").join(
        users.select(F.col("id").alias("owner_id"), "user_master_id"), "owner_id"
    )
    asked = asked.join(owners, "project_id").groupBy("user_master_id", "_name").agg(F.sum("_n").alias("_open"))
    masters = users.select(F.col("id").alias("user_master_id"), F.col("username").alias("master_name"), F.col("email").alias("master_email"))
    found = due.join(masters, "user_master_id", "left").join(asked, ["user_master_id", "_name"], "left")
    return found.select(
        "id", "user_master_id", "master_name", "master_email", "product_name", "version", "eos_date",
        F.date_diff("eos_date", F.lit(as_of)).alias("days_left"), F.coalesce("_open", F.lit(0)).cast("bigint").alias("open_tickets"),
    ).orderBy("eos_date", "id")


def product_details(view_requests: DataFrame, users: DataFrame, product_info: DataFrame) -> DataFrame:
    """Product-read requests answered with an outcome and the product with its master's name."""
    reqs = view_requests.filter(C.eq("resource", "product") & C.eq("action", "read"))
    p = product_info.join(_names(users, "user_master_id", "user_master_name"), "user_master_id", "inner").select(
        F.col("id").alias("target_id"), "user_master_id", "product_name", "version", "eos_date", "monitoring_solution",
        "user_master_name", F.lit(True).alias("_found"),
    )
    j = reqs.join(_actors(users), "actor_id", "left").join(p, "target_id", "left")
    outcome = (
        F.when(~C.is_true("_known"), "unknown_actor")
        .when(~C.is_true("_found"), "not_found")
        .when(~(C.eq("user_master_id", F.col("actor_id")) | _staff()), "forbidden")
        .otherwise("ok")
    )
    j = j.withColumn("outcome", outcome)
    shown = ["product_name", "version", "eos_date", "monitoring_solution", "user_master_name"]
    return j.select(
        "seq", "outcome", F.col("target_id").alias("product_id"),
        *[F.when(F.col("outcome") == "ok", F.col(c)).alias(c) for c in shown],
    )


def user_directory(users: DataFrame) -> DataFrame:
    """All accounts without tokens or approval flags, newest first."""
    return users.select(*USER_DIRECTORY_COLUMNS).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())


def engineer_roster(users: DataFrame) -> DataFrame:
    """Verified engineers by username (binary order), then id."""
    return (
        users.filter(C.eq("role", C.ENGINEER) & C.is_true("is_verified"))
        .select("id", "username", "email", "level", "is_verified")
        .orderBy(F.col("username").asc_nulls_last(), "id")
    )


def tenant_members(users: DataFrame) -> DataFrame:
    """Per master: its member accounts of any role, newest first."""
    masters = users.filter(C.eq("role", C.MASTER)).select(F.col("id").alias("master_id"))
    members = users.select(
        F.col("user_master_id").alias("master_id"), "id", "username", "email", "role", "level", "is_verified", "created_at"
    )
    return members.join(masters, "master_id", "inner").orderBy(
        "master_id", F.col("created_at").desc_nulls_last(), F.col("id").asc()
    )


def user_profiles(view_requests: DataFrame, users: DataFrame) -> DataFrame:
    """User-read requests: one's own account, or any for admins; the directory row when allowed."""
    reqs = view_requests.filter(C.eq("resource", "user") & C.eq("action", "read"))
    target = users.select(
        F.col("id").alias("target_id"), F.lit(True).alias("_found"),
        *[F.col(c).alias(f"_t_{c}") for c in USER_DIRECTORY_COLUMNS],
    )
    j = reqs.join(_actors(users), "actor_id", "left").join(target, "target_id", "left")
    outcome = (
        F.when(~C.is_true("_known"), "unknown_actor")
        .when(~C.eq("target_id", F.col("actor_id")) & ~C.eq("actor_role", C.ADMIN), "forbidden")
        .when(~C.is_true("_found"), "not_found")
        .otherwise("ok")
    )
    j = j.withColumn("outcome", outcome)
    return j.select(
        "seq", "outcome", *[F.when(F.col("outcome") == "ok", F.col(f"_t_{c}")).alias(c) for c in USER_DIRECTORY_COLUMNS]
    )


def distinct_notifications(notifications: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Notification rows repeated exactly count as one notification.

    Where each user's rows are sorted by ``order`` already, and it covers all columns, copies stand
    side by side: the first of them is the one whose row number is its rank.
    """
    if order is None:
        return notifications.dropDuplicates()
    w = Window.partitionBy("user_id").orderBy(*order)
    numbered = notifications.withColumns({"_row": F.row_number().over(w), "_rank": F.rank().over(w)})
    return numbered.filter(F.col("_row") == F.col("_rank")).drop("_row", "_rank")


def notification_feed(notifications: DataFrame, tickets: DataFrame, projects: DataFrame, k: int = 50) -> DataFrame:
    """Per user: the k newest notifications with the related ticket number or project name.

    With a ticket id set, the name is that ticket's number (NULL when the ticket is gone,
    even if a project is named); otherwise the project's name.
    """
    n = notifications.filter(F.col("user_id").isNotNull())
    # Copies meet when their user's notifications are ranked; only very many are dropped before.
    if not crowded(n, "id").isEmpty():
        n = distinct_notifications(n)
    # Distinct notifications may share an id and time; the remaining columns settle the order.
    tie_break = [F.col(c).asc_nulls_last() for c in ("ticket_id", "project_id", "title", "message", "is_read", "read_at")]
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last(), *tie_break]
    ranked = distinct_notifications(top_k(n, "user_id", order, k, ties=True), order)
    # Projects that share an id give a row each, also where the ticket names the notification.
    shared = crowded(projects, "id", limit=1).select(F.col("id").alias("_pid"), F.explode(F.sequence(F.lit(1), "_n")))
    ranked = ranked.join(shared, F.col("ticket_id").isNotNull() & (F.col("project_id") == F.col("_pid")), "left")
    # Tickets and projects are looked up in one join, by the id that names the notification.
    items = tickets.select(F.lit(True).alias("_is_ticket"), F.col("id").alias("_item"), F.col("ticket_number").alias("related_item_name"))
    items = items.unionByName(projects.select(F.lit(False).alias("_is_ticket"), F.col("id").alias("_item"), F.col("name").alias("related_item_name")))
    j = ranked.withColumns({"_is_ticket": F.col("ticket_id").isNotNull(), "_item": F.coalesce("ticket_id", "project_id")})
    return j.join(items, ["_is_ticket", "_item"], "left").select(
        "user_id", F.col("rank").cast("int"), "id", "ticket_id", "project_id", "title", "message", "is_read", "read_at",
        "created_at", "related_item_name",
    )


def unread_counts(users: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per account: notifications whose is_read is exactly false (0 when none)."""
    unread = (
        distinct_notifications(notifications)
        .filter(C.is_false("is_read"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("unread_count"))
    )
    return users.select(F.col("id").alias("user_id")).join(unread, "user_id", "left").select(
        "user_id", F.coalesce("unread_count", F.lit(0)).cast("bigint").alias("unread_count")
    )


def pending_approvals(users: DataFrame) -> DataFrame:
    """Per approver, verified accounts awaiting approval, oldest first.

    The admin list (approver_id NULL) holds masters awaiting admin approval; each master's
    list holds its own members with role user awaiting master approval.
    """
    cols = ["id", "username", "email", "created_at"]
    verified = users.filter(C.is_true("is_verified"))
    admin = verified.filter(C.eq("role", C.MASTER) & C.is_false("is_approved_by_super_admin")).select(
        F.lit(None).cast("bigint").alias("approver_id"), *cols
    )
    masters = users.filter(C.eq("role", C.MASTER)).select(F.col("id").alias("approver_id"))
    members = verified.filter(C.eq("role", C.USER) & C.is_false("is_approved_by_user_master")).select(
        F.col("user_master_id").alias("approver_id"), *cols
    )
    return admin.unionByName(members.join(masters, "approver_id", "inner").select("approver_id", *cols)).orderBy(
        F.col("approver_id").asc_nulls_first(), F.col("created_at").asc_nulls_last(), "id"
    )
