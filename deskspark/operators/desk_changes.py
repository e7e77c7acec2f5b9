"""Change logs for projects, comments and installed products.

Each operator takes the desk command log, keeps the commands of its op (one per seq)
and returns one outcome per command plus the new table. Order matters only in three
shapes, all solved without a loop:

* creation with a unique code: per code, the first acceptable claim wins and later
  ones are duplicates (an aggregate per code, joined back);
* deletion: per target, the first command that would succeed deletes; later ones
  find nothing;
* overwrite: per target, the last accepted command's values stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.commands import (
    Applied,
    distinct_commands,
    first_failure,
    new_ids,
    null_when_not_ok,
    overwrite,
    remove,
    too_long,
    with_actor,
)


_NEVER = (1 << 63) - 1


def _first_success(c: DataFrame, would_succeed: Column, key: str = "target_id") -> DataFrame:
    """Adds ``_done_before``: an earlier command on the same key already succeeded.

    Only the first command that would succeed does; the earliest seq per key comes from a
    partial aggregate, so a hot key does not gather in one task.
    """
    first = c.filter(would_succeed).groupBy(key).agg(F.min("seq").alias("_first"))
    return c.join(first, key, "left").withColumn("_done_before", C.is_true(F.col("_first") < F.col("seq")))


def _deleted_before(c: DataFrame, deletions: DataFrame | None, key: str = "target_id") -> tuple[DataFrame, Column]:
    """Joins the accepted-delete point of each target; the column flags later commands."""
    if deletions is None:
        return c, F.lit(False)
    d = deletions.select(F.col("target_id").alias(key), F.col("_del_seq"))
    return c.join(d, key, "left"), C.is_true(F.col("_del_seq") < F.col("seq"))


def deletion_points(outcomes: DataFrame) -> DataFrame:
    """Per target, the seq of the accepted delete (for later commands in a mixed log)."""
    return outcomes.filter(F.col("outcome") == "ok").groupBy("target_id").agg(F.min("seq").alias("_del_seq"))


# ---------------------------------------------------------------- projects


def create_projects(desk_commands: DataFrame, users: DataFrame, projects: DataFrame, deletions: DataFrame | None = None) -> Applied:
    """Create projects; a code already taken, or claimed by an earlier accepted command,
    is a duplicate. The requester owns the new, active project. Once a stored project is
    deleted (``deletions``), its code is free again."""
    c = with_actor(distinct_commands(desk_commands, "create_project"), users).select(
        "seq", "ts", "actor_id", "actor_known", F.col("project.name").alias("name"),
        F.col("project.description").alias("description"), F.col("project.code").alias("code"),
    )
    held = projects.select("code", F.col("id").alias("target_id"))
    held, _ = _deleted_before(held.withColumn("seq", F.lit(0)), deletions)
    until = F.coalesce("_del_seq", F.lit(_NEVER)) if deletions is not None else F.lit(_NEVER)
    c = c.join(held.groupBy("code").agg(F.max(until).alias("_until")), "code", "left")
    c = c.withColumn("_taken", C.is_true(F.col("_until") > F.col("seq"))).drop("_until")
    invalid = F.col("name").isNull() | F.col("code").isNull() | too_long("name", 100) | too_long("code", 20)
    c = _first_success(c, F.col("actor_known") & ~C.is_true("_taken") & ~invalid, key="code")
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (C.is_true("_taken") | F.col("_done_before"), "duplicate"),
                (invalid, "invalid"),
            ]
        ),
    )
    ok = c.filter(F.col("outcome") == "ok")
    ok = ok.withColumn("project_id", new_ids(ok, projects))
    rows = ok.select(
        F.col("project_id").alias("id"), "name", "description", "code", F.col("actor_id").alias("owner_id"),
        F.lit("active").alias("status"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    outcomes = c.select("seq", "outcome", "code").join(ok.select("seq", "project_id"), "seq", "left")
    return Applied(outcomes, {"projects": projects.unionByName(rows)}, {"projects": rows})


def update_projects(desk_commands: DataFrame, users: DataFrame, projects: DataFrame, deletions: DataFrame | None = None) -> Applied:
    """Overwrite name, description and status (NULLs included) by owner or admin."""
    c = with_actor(distinct_commands(desk_commands, "update_project"), users)
    p = projects.select(F.col("id").alias("target_id"), F.col("owner_id").alias("_owner"), F.lit(True).alias("_found"))
    c = c.join(p, "target_id", "left")
    c, gone = _deleted_before(c, deletions)
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.is_true("_found") | gone, "not_found"),
                (~(C.eq("_owner", F.col("actor_id")) | C.eq("actor_role", C.ADMIN)), "forbidden"),
                (F.col("project.name").isNull() | C.is_true(F.char_length("project.name") > 100), "invalid"),
            ]
        ),
    ).select(
        "seq", "ts", "target_id", "outcome", F.col("project.name").alias("name"),
        F.col("project.description").alias("description"), F.col("project.status").alias("status"),
    )
    cols = ["name", "description", "status"]
    last = (
        c.filter(F.col("outcome") == "ok")
        .groupBy(F.col("target_id").alias("id"))
        .agg(F.max_by(F.struct(*cols, F.col("ts").alias("updated_at")), F.col("seq")).alias("_v"))
        .select("id", *[F.col(f"_v.{x}").alias(x) for x in cols + ["updated_at"]])
    )
    outcomes = c.select("seq", F.col("target_id").alias("project_id"), "outcome", *null_when_not_ok(cols))
    return Applied(outcomes, {"projects": overwrite(projects, last, "id", cols + ["updated_at"])})


def delete_projects(desk_commands: DataFrame, users: DataFrame, projects: DataFrame, tickets: DataFrame) -> Applied:
    """Delete projects by owner or admin, refused while any ticket refers to them."""
    c = with_actor(distinct_commands(desk_commands, "delete_project"), users)
    p = projects.select(F.col("id").alias("target_id"), F.col("owner_id").alias("_owner"), F.lit(True).alias("_found"))
    deps = tickets.select(F.col("project_id").alias("target_id")).distinct().withColumn("_deps", F.lit(True))
    c = c.join(p, "target_id", "left").join(deps, "target_id", "left")
    found, allowed = C.is_true("_found"), C.eq("_owner", F.col("actor_id")) | C.eq("actor_role", C.ADMIN)
    c = _first_success(c, F.col("actor_known") & found & allowed & ~C.is_true("_deps"))
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~found | F.col("_done_before"), "not_found"),
                (~allowed, "forbidden"),
                (C.is_true("_deps"), "has_dependents"),
            ]
        ),
    )
    outcomes = c.select("seq", "target_id", "outcome")
    gone = outcomes.filter(F.col("outcome") == "ok").select(F.col("target_id").alias("id"))
    return Applied(outcomes, {"projects": remove(projects, gone)})


# ---------------------------------------------------------------- comments


def add_comments(desk_commands: DataFrame, users: DataFrame, tickets: DataFrame, comments: DataFrame) -> Applied:
    """Add comments to tickets the author may read; an attachment name gives the path
    ``/uploads/{epoch ms of ts}_{name}``."""
    c = with_actor(distinct_commands(desk_commands, "add_comment"), users).select(
        "seq", "ts", "actor_id", "actor_role", "actor_known", F.col("comment.ticket_id").alias("ticket_id"),
        F.col("comment.content").alias("content"), F.col("comment.attachment_name").alias("attachment_name"),
    )
    t = tickets.select(
        F.col("id").alias("ticket_id"), F.col("creator_id").alias("_creator"),
        F.col("assigned_engineer_id").alias("_assignee"), F.lit(True).alias("_found"),
    )
    names = users.select(F.col("id").alias("actor_id"), F.col("username").alias("_author_name"))
    c = c.join(t, "ticket_id", "left").join(names, "actor_id", "left")
    me = F.col("actor_id")
    reader = C.eq("_creator", me) | C.eq("_assignee", me) | C.eq("actor_role", C.ADMIN) | C.eq("actor_role", C.ENGINEER)
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.is_true("_found"), "not_found"),
                (~reader, "forbidden"),
                (F.col("content").isNull() | too_long("attachment_name", 100), "invalid"),
            ]
        ),
    )
    has_file = F.coalesce(F.char_length("attachment_name") > 0, F.lit(False))
    path = F.when(has_file, F.concat(F.lit("/uploads/"), C.epoch_millis("ts").cast("string"), F.lit("_"), F.col("attachment_name")))
    c = c.withColumn("attachment_path", path).withColumn("_att_name", F.when(has_file, F.col("attachment_name")))
    ok = c.filter(F.col("outcome") == "ok")
    ok = ok.withColumn("comment_id", new_ids(ok, comments))
    rows = ok.select(
        F.col("comment_id").alias("id"), "ticket_id", F.col("actor_id").alias("author_id"), "content", "attachment_path",
        F.col("_att_name").alias("attachment_name"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    outcomes = c.select(
        "seq", "outcome", *null_when_not_ok(["ticket_id", "attachment_path"]),
        F.when(F.col("outcome") == "ok", F.col("_author_name")).alias("author_name"),
    ).join(ok.select("seq", "comment_id"), "seq", "left")
    return Applied(outcomes, {"comments": comments.unionByName(rows)}, {"comments": rows})


def edit_comments(desk_commands: DataFrame, users: DataFrame, comments: DataFrame, deletions: DataFrame | None = None) -> Applied:
    """Replace a comment's content; only its author may (admins too are refused)."""
    c = with_actor(distinct_commands(desk_commands, "edit_comment"), users)
    cm = comments.select(F.col("id").alias("target_id"), F.col("author_id").alias("_author"), F.lit(True).alias("_found"))
    c = c.join(cm, "target_id", "left")
    c, gone = _deleted_before(c, deletions)
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.is_true("_found") | gone, "not_found"),
                (~C.eq("_author", F.col("actor_id")), "forbidden"),
                (F.col("comment.content").isNull(), "invalid"),
            ]
        ),
    ).select("seq", "ts", "target_id", "outcome", F.col("comment.content").alias("content"))
    last = (
        c.filter(F.col("outcome") == "ok")
        .groupBy(F.col("target_id").alias("id"))
        .agg(F.max_by(F.struct("content", F.col("ts").alias("updated_at")), F.col("seq")).alias("_v"))
        .select("id", "_v.content", "_v.updated_at")
    )
    outcomes = c.select("seq", "target_id", "outcome", *null_when_not_ok(["content"]))
    return Applied(outcomes, {"comments": overwrite(comments, last, "id", ["content", "updated_at"])})


def delete_comments(desk_commands: DataFrame, users: DataFrame, comments: DataFrame) -> Applied:
    """Delete comments on request by their author or an admin."""
    c = with_actor(distinct_commands(desk_commands, "delete_comment"), users)
    cm = comments.select(F.col("id").alias("target_id"), F.col("author_id").alias("_author"), F.lit(True).alias("_found"))
    c = c.join(cm, "target_id", "left")
    found, allowed = C.is_true("_found"), C.eq("_author", F.col("actor_id")) | C.eq("actor_role", C.ADMIN)
    c = _first_success(c, F.col("actor_known") & found & allowed)
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~found | F.col("_done_before"), "not_found"),
                (~allowed, "forbidden"),
            ]
        ),
    )
    outcomes = c.select("seq", "target_id", "outcome")
    gone = outcomes.filter(F.col("outcome") == "ok").select(F.col("target_id").alias("id"))
    return Applied(outcomes, {"comments": remove(comments, gone)})


# ---------------------------------------------------------------- installed products

PRODUCT_FIELDS = ["product_name", "version", "license_info", "eos_date", "monitoring_solution", "patch_history"]


def create_products(desk_commands: DataFrame, users: DataFrame, product_info: DataFrame) -> Applied:
    """Register products for the requesting master; a missing monitoring flag is false."""
    c = with_actor(distinct_commands(desk_commands, "create_product"), users).select(
        "seq", "ts", "actor_id", "actor_role", "actor_known", *[F.col(f"product.{f}").alias(f) for f in PRODUCT_FIELDS]
    )
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.eq("actor_role", C.MASTER), "forbidden"),
                (F.col("product_name").isNull() | too_long("product_name", 100) | too_long("version", 50), "invalid"),
            ]
        ),
    ).withColumn("monitoring_solution", F.coalesce("monitoring_solution", F.lit(False)))
    ok = c.filter(F.col("outcome") == "ok")
    ok = ok.withColumn("product_id", new_ids(ok, product_info))
    rows = ok.select(
        F.col("product_id").alias("id"), F.col("actor_id").alias("user_master_id"), *PRODUCT_FIELDS,
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    outcomes = c.select("seq", "outcome", *null_when_not_ok(["product_name", "monitoring_solution"])).join(
        ok.select("seq", "product_id"), "seq", "left"
    )
    return Applied(outcomes, {"product_info": product_info.unionByName(rows)}, {"product_info": rows})


def update_products(desk_commands: DataFrame, users: DataFrame, product_info: DataFrame, deletions: DataFrame | None = None) -> Applied:
    """Overwrite all six product fields (NULLs included) by its master or an admin."""
    c = with_actor(distinct_commands(desk_commands, "update_product"), users)
    p = product_info.select(F.col("id").alias("target_id"), F.col("user_master_id").alias("_master"), F.lit(True).alias("_found"))
    c = c.join(p, "target_id", "left")
    c, gone = _deleted_before(c, deletions)
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.is_true("_found") | gone, "not_found"),
                (~(C.eq("_master", F.col("actor_id")) | C.eq("actor_role", C.ADMIN)), "forbidden"),
                (F.col("product.product_name").isNull() | C.is_true(F.char_length("product.product_name") > 100), "invalid"),
            ]
        ),
    ).select("seq", "ts", "target_id", "outcome", *[F.col(f"product.{f}").alias(f) for f in PRODUCT_FIELDS])
    last = (
        c.filter(F.col("outcome") == "ok")
        .groupBy(F.col("target_id").alias("id"))
        .agg(F.max_by(F.struct(*PRODUCT_FIELDS, F.col("ts").alias("updated_at")), F.col("seq")).alias("_v"))
        .select("id", *[F.col(f"_v.{x}").alias(x) for x in PRODUCT_FIELDS + ["updated_at"]])
    )
    outcomes = c.select("seq", "target_id", "outcome", *null_when_not_ok(PRODUCT_FIELDS))
    return Applied(outcomes, {"product_info": overwrite(product_info, last, "id", PRODUCT_FIELDS + ["updated_at"])})


def delete_products(desk_commands: DataFrame, users: DataFrame, product_info: DataFrame, deletions: DataFrame | None = None) -> Applied:
    """Delete installed products on request by their master or an admin. ``deletions`` names
    products that went for another reason, and when."""
    c = with_actor(distinct_commands(desk_commands, "delete_product"), users)
    p = product_info.select(F.col("id").alias("target_id"), F.col("user_master_id").alias("_master"), F.lit(True).alias("_found"))
    c = c.join(p, "target_id", "left")
    c, gone = _deleted_before(c, deletions)
    found, allowed = C.is_true("_found") & ~gone, C.eq("_master", F.col("actor_id")) | C.eq("actor_role", C.ADMIN)
    c = _first_success(c, F.col("actor_known") & found & allowed)
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~found | F.col("_done_before"), "not_found"),
                (~allowed, "forbidden"),
            ]
        ),
    )
    outcomes = c.select("seq", "target_id", "outcome")
    gone = outcomes.filter(F.col("outcome") == "ok").select(F.col("target_id").alias("id"))
    return Applied(outcomes, {"product_info": remove(product_info, gone)})
