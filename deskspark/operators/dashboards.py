"""Role dashboards, computed for every account in one job.

Each panel answers for all ids at once with the id as a key column. One-row panels
left join from the accounts so an id without data gets zeros; grouped panels leave
empty groups out. Global panels (admin) are computed once, never per viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.ranking import top_k


def _zero(cols):
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def owned_project_count(users: DataFrame, projects: DataFrame) -> DataFrame:
    """Per account: number of projects it owns (0 when none)."""
    owned = projects.groupBy(F.col("owner_id").alias("user_id")).agg(F.count(F.lit(1)).alias("project_count"))
    return users.select(F.col("id").alias("user_id")).join(owned, "user_id", "left").select("user_id", *_zero(["project_count"]))


def _with_project(tickets: DataFrame, projects: DataFrame) -> DataFrame:
    p = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"), F.col("code").alias("project_code"))
    return tickets.join(p, "project_id", "inner")


def _newest_first():
    return [F.col("created_at").desc_nulls_last(), F.col("ticket_id").desc()]


def recent_created_tickets(tickets: DataFrame, projects: DataFrame, k: int = 5) -> DataFrame:
    """Per creator: the k newest tickets they created, with project name and code."""
    t = _with_project(tickets.withColumnRenamed("id", "ticket_id"), projects)
    ranked = top_k(t, "creator_id", _newest_first(), k)
    return ranked.select(
        "creator_id", F.col("rank").cast("int"), "ticket_id", "ticket_number", "title", "status", "created_at",
        "project_name", "project_code",
    )


def creator_status_counts(tickets: DataFrame, projects: DataFrame) -> DataFrame:
    """Per creator and exact status: tickets created in existing projects."""
    live = tickets.join(projects.select(F.col("id").alias("project_id")), "project_id", "left_semi")
    return live.groupBy("creator_id", "status").agg(F.count(F.lit(1)).alias("count"))


def recent_assigned_tickets(tickets: DataFrame, projects: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Per assignee: the k newest assigned tickets with project name, code and creator name."""
    creators = users.select(F.col("id").alias("creator_id"), F.col("username").alias("creator_name"))
    t = _with_project(
        tickets.filter(F.col("assigned_engineer_id").isNotNull()).withColumnRenamed("id", "ticket_id"), projects
    ).join(creators, "creator_id", "inner")
    ranked = top_k(t, "assigned_engineer_id", _newest_first(), k)
    return ranked.select(
        F.col("assigned_engineer_id").alias("engineer_id"), F.col("rank").cast("int"), "ticket_id", "ticket_number",
        "title", "status", "created_at", "project_name", "project_code", "creator_name",
    )


def assignee_status_counts(tickets: DataFrame) -> DataFrame:
    """Per assignee and exact status: assigned tickets."""
    return (
        tickets.filter(F.col("assigned_engineer_id").isNotNull())
        .groupBy(F.col("assigned_engineer_id").alias("engineer_id"), "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def assignee_project_load(tickets: DataFrame, projects: DataFrame, ordered: bool = True) -> DataFrame:
    """Per assignee and project: assigned and completed tickets; equal project names stay
    apart. Busiest first unless ``ordered`` is false (callers that regroup the rows)."""
    load = (
        tickets.filter(F.col("assigned_engineer_id").isNotNull())
        .groupBy(F.col("assigned_engineer_id").alias("engineer_id"), "project_id")
        .agg(F.count(F.lit(1)).alias("ticket_count"), C.status_count("complete").alias("completed_count"))
    )
    names = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    out = load.join(names, "project_id", "inner").select(
        "engineer_id", "project_id", "project_name", "ticket_count", "completed_count"
    )
    return out.orderBy(F.col("ticket_count").desc(), "engineer_id", "project_id") if ordered else out


def tenant_member_counts(users: DataFrame) -> DataFrame:
    """Per master: members and verified members (zeros when none)."""
    masters = users.filter(C.eq("role", C.MASTER)).select(F.col("id").alias("master_id"))
    members = users.filter(F.col("user_master_id").isNotNull()).groupBy(F.col("user_master_id").alias("master_id")).agg(
        F.count(F.lit(1)).alias("total_users"), C.count_where(C.is_true("is_verified")).alias("verified_users")
    )
    return masters.join(members, "master_id", "left").select("master_id", *_zero(["total_users", "verified_users"]))


def tenant_status_counts(tickets: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Per master and exact status: tickets in projects owned by the master's members."""
    per_project = tickets.groupBy("project_id", "status").agg(F.count(F.lit(1)).alias("n"))
    owners = users.select(F.col("id").alias("owner_id"), F.col("user_master_id").alias("master_id")).filter(
        F.col("master_id").isNotNull()
    )
    tenants = projects.select(F.col("id").alias("project_id"), "owner_id").join(owners, "owner_id", "inner")
    return (
        per_project.join(tenants, "project_id", "inner")
        .groupBy("master_id", "status")
        .agg(F.sum("n").cast("bigint").alias("count"))
    )


def tenant_product_counts(users: DataFrame, product_info: DataFrame) -> DataFrame:
    """Per master: installed products and monitored ones (zeros when none)."""
    masters = users.filter(C.eq("role", C.MASTER)).select(F.col("id").alias("master_id"))
    products = product_info.groupBy(F.col("user_master_id").alias("master_id")).agg(
        F.count(F.lit(1)).alias("total_products"),
        C.count_where(C.is_true("monitoring_solution")).alias("monitoring_products"),
    )
    return masters.join(products, "master_id", "left").select("master_id", *_zero(["total_products", "monitoring_products"]))


def verified_role_counts(users: DataFrame) -> DataFrame:
    """Verified accounts per exact role."""
    return users.filter(C.is_true("is_verified")).groupBy("role").agg(F.count(F.lit(1)).alias("count"))


def ticket_status_counts(tickets: DataFrame) -> DataFrame:
    """All tickets per exact status; NULL is its own group."""
    return tickets.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def active_project_counts(projects: DataFrame) -> DataFrame:
    """One row: total projects and active ones."""
    return projects.agg(
        F.count(F.lit(1)).alias("total_projects"), C.count_where(C.eq("status", "active")).alias("active_projects")
    )


def engineer_workload(users: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per engineer account, verified or not: assigned and completed tickets, busiest first."""
    load = (
        tickets.filter(F.col("assigned_engineer_id").isNotNull())
        .groupBy(F.col("assigned_engineer_id").alias("engineer_id"))
        .agg(F.count(F.lit(1)).alias("assigned_tickets"), C.status_count("complete").alias("completed_tickets"))
    )
    engineers = users.filter(C.eq("role", C.ENGINEER)).select(F.col("id").alias("engineer_id"), "username")
    return (
        engineers.join(load, "engineer_id", "left")
        .select("engineer_id", "username", *_zero(["assigned_tickets", "completed_tickets"]))
        .orderBy(F.col("assigned_tickets").desc(), "engineer_id")
    )


def upcoming_tickets(tickets: DataFrame, projects: DataFrame, users: DataFrame, as_of, days: int = 7, k: int = 10) -> DataFrame:
    """Per viewer, the k open tickets due soonest up to ``as_of + days`` (overdue included).

    Users see tickets they created, engineers tickets assigned to them, and one admin list
    (viewer_id NULL) sees every open ticket; masters and other roles get nothing.
    """
    horizon = F.date_add(C.date_lit(as_of), days)
    status = F.col("status")
    open_ = (
        tickets.filter(
            F.col("requested_end_date").isNotNull()
            & (F.col("requested_end_date") <= horizon)
            & status.isNotNull()
            & ~status.isin("complete", "closed")
        )
        .select(
            F.col("id").alias("ticket_id"), "ticket_number", "title", "status", "requested_end_date", "project_id",
            "creator_id", "assigned_engineer_id",
        )
    )
    open_ = _with_project(open_, projects).drop("project_code")
    names = users.select(F.col("id").alias("uid"), "username")
    roles = users.select(F.col("id").alias("viewer_id"), F.col("role").alias("viewer_role"))
    order = [F.col("requested_end_date").asc(), F.col("ticket_id").asc()]
    cols = ["ticket_id", "ticket_number", "title", "status", "requested_end_date", "project_name"]

    created = open_.join(roles.filter(C.eq("viewer_role", C.USER)), open_["creator_id"] == roles["viewer_id"], "inner")
    user_lists = top_k(created, "viewer_id", order, k).select(
        "viewer_role", "viewer_id", "rank", *cols, F.lit(None).cast("string").alias("creator_name"),
        F.lit(None).cast("string").alias("assigned_engineer_name"),
    )

    with_creator = open_.join(names.withColumnRenamed("uid", "creator_id").withColumnRenamed("username", "creator_name"), "creator_id", "inner")
    assigned = with_creator.join(
        roles.filter(C.eq("viewer_role", C.ENGINEER)), with_creator["assigned_engineer_id"] == roles["viewer_id"], "inner"
    )
    engineer_lists = top_k(assigned, "viewer_id", order, k).select(
        "viewer_role", "viewer_id", "rank", *cols, "creator_name", F.lit(None).cast("string").alias("assigned_engineer_name")
    )

    admin = (
        with_creator.join(
            names.withColumnRenamed("uid", "assigned_engineer_id").withColumnRenamed("username", "assigned_engineer_name"),
            "assigned_engineer_id",
            "left",
        )
        .orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select(
            F.lit(C.ADMIN).alias("viewer_role"), F.lit(None).cast("bigint").alias("viewer_id"), "rank", *cols,
            "creator_name", "assigned_engineer_name",
        )
    )
    return user_lists.unionByName(engineer_lists).unionByName(admin).withColumn("rank", F.col("rank").cast("int"))


def _ticket_cells(users: DataFrame, projects: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per account, and once for all (user_id null), its ticket counts by status and, by role,
    the load per project or the workload of all engineers. One scan of tickets counts it all."""
    masters = users.select(F.col("id").alias("owner_id"), F.col("user_master_id").alias("master_id"))
    p = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"), "owner_id").join(masters, "owner_id", "left")
    facts = tickets.select("creator_id", "assigned_engineer_id", "project_id", "status", F.lit(1).alias("n"))
    # Engineers without tickets count nothing, but are listed.
    idle = users.filter(C.eq("role", C.ENGINEER)).select(F.col("id").alias("assigned_engineer_id"), F.lit(0).alias("n"))
    facts = facts.unionByName(idle, allowMissingColumns=True).join(p.drop("owner_id").withColumn("live", F.lit(1)), "project_id", "left")
    creator, engineer, master, status = (F.col(c) for c in ("creator_id", "assigned_engineer_id", "master_id", "status"))
    project = [F.col("project_id"), F.col("project_name")]
    sets = [[creator, status], [engineer, status], [engineer, *project], [master, status], [engineer], [status]]
    cells = facts.groupingSets(sets, creator, engineer, master, status, *project).agg(
        F.grouping_id().alias("kind"), F.sum("n").alias("count"), F.coalesce(F.sum(F.col("n") * F.col("live")), F.lit(0)).alias("live"),
        C.status_count("complete").alias("completed"),
    )
    # Bits of the columns that a set leaves out, first column highest.
    created, held, load, tenant, work, overall = 0b011011, 0b101011, 0b101100, 0b110011, 0b101111, 0b111011
    kind, role = F.col("kind"), F.col("role")
    people = users.select(F.col("id").alias("person"), "role", "username")
    cells = cells.withColumn("person", F.coalesce("creator_id", "assigned_engineer_id", "master_id")).join(people, "person", "left")
    own = ((kind == created) & C.eq(role, C.USER)) | ((kind == held) & C.eq(role, C.ENGINEER)) | ((kind == tenant) & C.eq(role, C.MASTER))
    number = F.when(kind.isin(created, tenant), F.col("live")).otherwise(F.col("count"))
    by_status = F.when((own | (kind == overall)) & (number > 0), F.struct("status", number.alias("count")))
    per_project = F.when(
        (kind == load) & C.eq(role, C.ENGINEER) & (F.col("live") > 0),
        F.struct("project_id", "project_name", F.col("live").alias("ticket_count"), F.col("completed").alias("completed_count")),
    )
    workload = F.when(
        (kind == work) & C.eq(role, C.ENGINEER),
        F.struct((-F.col("count")).alias("order"), F.col("person").alias("engineer_id"), "username", F.col("count").alias("assigned_tickets"), F.col("completed").alias("completed_tickets")),
    )
    cells = cells.select(
        F.when(~kind.isin(work, overall), F.col("person")).alias("user_id"), by_status.alias("by_status"), per_project.alias("load"), workload.alias("workload")
    ).filter("by_status is not null or load is not null or workload is not null")
    return cells.groupBy("user_id").agg(*[F.sort_array(F.collect_list(c)).alias(c) for c in ("by_status", "load", "workload")])


def _recent_tickets(users: DataFrame, projects: DataFrame, tickets: DataFrame, k: int) -> DataFrame:
    """Per user the k newest created tickets, per engineer the k newest assigned ones, in one
    scan of tickets."""
    creators = users.select(F.col("id").alias("creator_id"), F.col("username").alias("creator_name"), F.lit(True).alias("_known"))
    t = _with_project(tickets.withColumnRenamed("id", "ticket_id"), projects).join(creators, "creator_id", "left")
    shown = ["ticket_id", "ticket_number", "title", "status", "created_at", "project_name", "project_code", "creator_name"]
    viewers = F.array(
        F.struct(F.col("creator_id").alias("user_id"), F.lit(C.USER).alias("role")),
        F.struct(F.when(F.col("_known"), F.col("assigned_engineer_id")).alias("user_id"), F.lit(C.ENGINEER).alias("role")),
    )
    t = t.select(*shown, F.inline(viewers)).join(users.select(F.col("id").alias("user_id"), "role"), ["user_id", "role"], "left_semi")
    ranked = top_k(t, "user_id", _newest_first(), k).withColumn("rank", F.col("rank").cast("int"))
    return ranked.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", *shown))).alias("recent"))


def role_dashboard(users: DataFrame, projects: DataFrame, tickets: DataFrame, product_info: DataFrame, k: int = 5) -> DataFrame:
    """One nested dashboard row per account with the panels of its role.

    * user: owned project count, the k newest created tickets, created tickets by status;
    * engineer: the k newest assigned tickets, assigned tickets by status, per-project load;
    * user_master: member counts, members' tickets by status, product counts;
    * super_admin: verified accounts by role, tickets by status, project totals and the workload
      of every engineer, busiest first.

    Other roles get a row with every panel NULL. Tickets are scanned twice: once for all
    counts, once for the newest ones.
    """
    accounts = users.select(F.col("id").alias("user_id"), "role")
    counts = _ticket_cells(users, projects, tickets).withColumnRenamed("user_id", "_of")
    # All admins share the counts without an account.
    mine = F.when(~C.eq("role", C.ADMIN), F.col("user_id")).eqNullSafe(F.col("_of"))
    members = tenant_member_counts(users).join(tenant_product_counts(users, product_info), "master_id").withColumnRenamed("master_id", "user_id")
    out = (
        accounts.join(counts, mine, "left")
        .join(_recent_tickets(users, projects, tickets, k), "user_id", "left")
        .join(owned_project_count(users.filter(C.eq("role", C.USER)), projects), "user_id", "left")
        .join(members, "user_id", "left")
    )
    # Global and one row each: scalar subqueries, no join.
    roles = verified_role_counts(users).agg(F.sort_array(F.collect_list(F.struct("role", "count")))).scalar()
    totals = active_project_counts(projects).select(F.struct("total_projects", "active_projects")).scalar()

    recent = F.coalesce("recent", F.array())
    statuses = F.coalesce("by_status", F.array()).alias("status_counts")
    panels = {
        C.USER: F.struct("project_count", F.transform(recent, lambda t: t.dropFields("creator_name")).alias("recent_tickets"), statuses),
        C.ENGINEER: F.struct(recent.alias("recent_tickets"), statuses, F.coalesce("load", F.array()).alias("project_load")),
        C.MASTER: F.struct("total_users", "verified_users", statuses, "total_products", "monitoring_products"),
        C.ADMIN: F.struct(
            roles.alias("verified_roles"), statuses, totals["total_projects"].alias("total_projects"), totals["active_projects"].alias("active_projects"),
            F.transform(F.coalesce("workload", F.array()), lambda w: w.dropFields("order")).alias("engineer_workload"),
        ),
    }
    names = {C.USER: "user_panel", C.ENGINEER: "engineer_panel", C.MASTER: "master_panel", C.ADMIN: "admin_panel"}
    return out.select("user_id", "role", *[F.when(C.eq("role", role), panel).alias(names[role]) for role, panel in panels.items()])
