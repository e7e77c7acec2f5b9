"""Access rules as table-wide entitlements.

These compute who may read or change what; they do not stop anyone who can read the
underlying files. Role tests are exact (``Engineer`` is not ``engineer``) and a NULL
comparison denies: an unassigned ticket is nobody's assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C

OUTCOMES = ["ok", "unknown_actor", "not_found", "forbidden"]


def is_staff(role: Column | str) -> Column:
    return C.eq(role, C.ADMIN) | C.eq(role, C.ENGINEER)


def _non_staff(users: DataFrame) -> DataFrame:
    return users.filter(~is_staff("role")).select(F.col("id").alias("viewer_id"))


def visible_tickets(users: DataFrame, tickets: DataFrame) -> DataFrame:
    """(viewer, ticket) for every non-staff account and ticket it created or is assigned.

    The creator rows and the assignee rows are unioned instead of joining on an OR; a
    ticket assigned to its own creator is emitted once because the assignee branch
    skips it.
    """
    created = tickets.select(F.col("creator_id").alias("viewer_id"), F.col("id").alias("ticket_id"))
    assigned = tickets.filter(
        F.col("assigned_engineer_id").isNotNull() & ~F.col("assigned_engineer_id").eqNullSafe(F.col("creator_id"))
    ).select(F.col("assigned_engineer_id").alias("viewer_id"), F.col("id").alias("ticket_id"))
    return created.unionByName(assigned).join(_non_staff(users), "viewer_id", "left_semi")


def visible_comments(users: DataFrame, tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """(viewer, comment) for non-staff accounts: comments inherit their ticket's visibility."""
    vt = visible_tickets(users, tickets)
    return vt.join(comments.select("ticket_id", F.col("id").alias("comment_id")), "ticket_id", "inner").select(
        "viewer_id", "comment_id"
    )


def visible_projects(users: DataFrame, projects: DataFrame) -> DataFrame:
    """(viewer, project) for every non-staff account and project it owns."""
    owned = projects.select(F.col("owner_id").alias("viewer_id"), F.col("id").alias("project_id"))
    return owned.join(_non_staff(users), "viewer_id", "left_semi")


def visible_products(users: DataFrame, product_info: DataFrame) -> DataFrame:
    """(viewer, product) for every non-staff account and product registered under it."""
    held = product_info.select(F.col("user_master_id").alias("viewer_id"), F.col("id").alias("product_id"))
    return held.join(_non_staff(users), "viewer_id", "left_semi")


def visible_rows(
    table: str,
    users: DataFrame,
    tickets: DataFrame | None = None,
    comments: DataFrame | None = None,
    projects: DataFrame | None = None,
    product_info: DataFrame | None = None,
) -> DataFrame:
    """Entitlement pairs for a table by name: tickets, comments, projects or product_info."""
    if table == "tickets":
        return visible_tickets(users, tickets)
    if table == "comments":
        return visible_comments(users, tickets, comments)
    if table == "projects":
        return visible_projects(users, projects)
    if table == "product_info":
        return visible_products(users, product_info)
    raise ValueError(f"no row-level rule for {table}")


def account_eligibility(users: DataFrame) -> DataFrame:
    """Per account: 'eligible' to sign in, or the first blocker in order."""
    label = (
        F.when(~C.is_true("is_verified"), "unverified")
        .when(C.eq("role", C.MASTER) & ~C.is_true("is_approved_by_super_admin"), "awaiting_admin")
        .when(C.eq("role", C.USER) & ~C.is_true("is_approved_by_user_master"), "awaiting_master")
        .otherwise("eligible")
    )
    return users.select("id", "role", label.alias("eligibility"))


def authorize_requests(
    view_requests: DataFrame,
    users: DataFrame,
    tickets: DataFrame,
    projects: DataFrame,
    product_info: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Label each logged read, update or delete request.

    Checked in order: the actor must exist; role gates and self checks come before the
    target's existence; row ownership comes after it. Rules per resource:

    * ticket: read by creator, assignee or staff; update (status) by the assignee or an
      admin; delete by an admin.
    * comments (a ticket's thread): read as the ticket; a comment may be changed by its
      author and deleted by its author or an admin, so a thread may be changed by an
      account that wrote all of it, and deleted by that account or an admin.
    * project: read by owner or staff; update or delete by owner or admin.
    * product: read by its master or staff; update or delete by its master or admin.
    * user: read or update oneself, or any as admin; delete only by an admin, never oneself.

    Unknown resources or actions are 'forbidden'. Every table is cut to the rows that the
    requests name before anything is joined.
    """

    def asked(table: DataFrame, resources: list[str], owner: str, holder: str | None = None) -> DataFrame:
        """The requested rows of a table, once for each resource that it answers for."""
        ids = view_requests.filter(F.col("resource").isin(*resources)).select(F.col("target_id").alias("id")).distinct()
        return table.join(ids, "id", "left_semi").select(
            F.explode(F.array(*[F.lit(x) for x in resources])).alias("_res"), F.col("id").alias("_target"),
            F.col(owner).alias("_owner"), (F.col(holder) if holder else F.lit(None).cast("bigint")).alias("_holder"),
            F.lit(True).alias("_found"),
        )

    acting = users.join(view_requests.select(F.col("actor_id").alias("id")).distinct(), "id", "left_semi")
    actors = acting.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"), F.lit(True).alias("_known"))
    targets = (
        asked(tickets, ["ticket", "comments"], "creator_id", "assigned_engineer_id")
        .unionByName(asked(projects, ["project"], "owner_id"))
        .unionByName(asked(product_info, ["product"], "user_master_id"))
        .unionByName(asked(users, ["user"], "id"))
    )
    changed = view_requests.filter((F.col("resource") == "comments") & (F.col("action") != "read"))
    changed = changed.select(F.col("target_id").alias("ticket_id")).distinct()
    writers = (
        comments.join(changed, "ticket_id", "left_semi")
        .groupBy(F.col("ticket_id").alias("target_id"))
        .agg(F.min("author_id").alias("_first"), F.max("author_id").alias("_last"))
        .select("target_id", F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias("_writer"))
    )
    r = view_requests.join(actors, "actor_id", "left").join(
        targets, (view_requests["resource"] == targets["_res"]) & (view_requests["target_id"] == targets["_target"]), "left"
    ).join(writers, "target_id", "left")
    res, act, me = F.col("resource"), F.col("action"), F.col("actor_id")
    admin = C.eq("actor_role", C.ADMIN)
    staff = is_staff("actor_role")
    owner = C.eq("_owner", me)
    holder = C.eq("_holder", me)
    self_ = C.eq("target_id", me)
    known = res.isin("ticket", "comments", "project", "product", "user") & act.isin("read", "update", "delete")
    gate = (
        F.when(~known, False)
        .when((res == "user") & (act == "delete"), admin & ~self_)
        .when((res == "user"), admin | self_)
        .when((res == "ticket") & (act == "delete"), admin)
        .otherwise(True)
    )
    allowed = (
        F.when(res.isin("ticket", "comments") & (act == "read"), owner | holder | staff)
        .when((res == "ticket") & (act == "update"), holder | admin)
        .when((res == "ticket") & (act == "delete"), admin)
        .when(res == "comments", C.eq("_writer", me) | (admin & (act == "delete")))
        .when((res == "project") & (act == "read"), owner | staff)
        .when(res == "project", owner | admin)
        .when((res == "product") & (act == "read"), owner | staff)
        .when(res == "product", owner | admin)
        .when(res == "user", F.lit(True))
        .otherwise(False)
    )
    outcome = (
        F.when(~C.is_true("_known"), "unknown_actor")
        .when(~gate, "forbidden")
        .when(~C.is_true("_found"), "not_found")
        .when(~allowed, "forbidden")
        .otherwise("ok")
    )
    return r.select("seq", "actor_id", "resource", "action", "target_id", outcome.alias("outcome"))
