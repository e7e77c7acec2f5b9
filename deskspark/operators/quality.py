"""Declared-constraint checks and referential deletes over whole tables.

The stored tables carry no constraints, so these find every NOT NULL, length,
uniqueness and foreign-key violation in one pass per rule family, and compute which
rows a cascade of deletes would remove or clear.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.functions.ranking import materialize
from deskspark.sources import schemas


def _violations(rows: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), rows)


def _unique(df: DataFrame, col: str) -> DataFrame:
    """Every row whose value is shared with another row (exact comparison)."""
    shared = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return (
        df.join(shared.select(col), col, "left_semi")
        .select("id", F.lit(col).alias("column"), F.lit("unique").alias("rule"))
    )


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    """One scan of a table: its NOT NULL and length violations, and every reference as a
    violation that stands only if its parent is missing.

    Each rule yields a tag or NULL, and the non-NULL tags are exploded. Tags without a
    parent carry the row's own id in its place, so that a later join spreads them evenly.
    """

    def tag(c, rule, parent="", key="id"):
        return F.struct(
            F.lit(c).alias("column"), F.lit(rule).alias("rule"), F.lit(parent).alias("parent"),
            F.col(key).cast("bigint").alias("parent_id"),
        )

    flagged = F.array(
        *[F.when(F.col(c).isNull(), tag(c, "not_null")) for c in schemas.NOT_NULL[name]],
        *[F.when(F.char_length(F.col(c)) > F.lit(n), tag(c, "length")) for c, n in schemas.LENGTH_LIMITS[name].items()],
        *[F.when(F.col(c).isNotNull(), tag(c, "foreign_key", p, c)) for c, p in schemas.FOREIGN_KEYS.get(name, {}).items()],
    )
    return df.select(F.lit(name).alias("table_name"), "id", F.explode(flagged).alias("_v")).filter("_v is not null").select("table_name", "id", "_v.*")


def missing_parents(children: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """The (parent, parent_id) pairs that rows of ``children`` refer to and ``parents`` lack.

    References and held ids meet in one aggregate, so each task sends a parent once
    however many of its rows refer to it.
    """
    named = [
        df.select(
            F.inline(F.array(*[F.struct(F.lit(p).alias("parent"), F.col(c).cast("bigint").alias("parent_id")) for c, p in schemas.FOREIGN_KEYS[name].items()]))
        ).filter("parent_id is not null").withColumn("_held", F.lit(False))
        for name, df in children.items()
    ]
    held = [
        df.select(F.lit(p).alias("parent"), F.col("id").cast("bigint").alias("parent_id"), F.lit(True).alias("_held"))
        for p, df in parents.items()
    ]
    met = _violations([*named, *held]).groupBy("parent", "parent_id").agg(F.max("_held").alias("_held"))
    return met.filter("not _held").select("parent", "parent_id")


def _table_checks(names: list[str], tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the named tables; ``tables`` also holds those they refer to.

    Missing parents are written to the work folder first. Their size is then known when rows
    look them up: Spark broadcasts a few, and moves the references between tasks only if
    there are many.
    """
    found = _violations([_row_rules(name, tables[name]) for name in names])
    children = {name: tables[name] for name in names if schemas.FOREIGN_KEYS.get(name)}
    if children:
        parents = {p: tables[p] for name in children for p in schemas.FOREIGN_KEYS[name].values()}
        missing = materialize(missing_parents(children, parents), "missing_parents").withColumn("_missing", F.lit(True))
        found = found.join(missing, ["parent", "parent_id"], "left").filter("rule <> 'foreign_key' or _missing")
    shared = [
        _unique(tables[name], c).select(F.lit(name).alias("table_name"), "*") for name in names for c in schemas.UNIQUE.get(name, [])
    ]
    return _violations([found.select("table_name", "id", "column", "rule"), *shared])


def check_ticket_constraints(tickets: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Every violation of the tickets table's declared rules: (id, column, rule)."""
    return _table_checks(["tickets"], {"tickets": tickets, "projects": projects, "users": users}).drop("table_name")


def check_account_constraints(users: DataFrame) -> DataFrame:
    """Every violation of the users table's declared rules; the master link has no foreign key."""
    return _table_checks(["users"], {"users": users}).drop("table_name")


def check_constraints(users: DataFrame, projects: DataFrame, tickets: DataFrame, comments: DataFrame, product_info: DataFrame) -> DataFrame:
    """Every violation across the desk tables: (table_name, id, column, rule)."""
    tables = {"users": users, "projects": projects, "tickets": tickets, "comments": comments, "product_info": product_info}
    return _table_checks(list(tables), tables)


def cascade_delete(
    user_ids: DataFrame, users: DataFrame, projects: DataFrame, tickets: DataFrame, comments: DataFrame, product_info: DataFrame
) -> DataFrame:
    """Rows removed or cleared when the accounts in ``user_ids`` (column ``id``) are deleted.

    A user takes the projects they own, the tickets they created, the comments they wrote
    and the products of which they are master; a project takes its tickets and a ticket
    its comments. Remaining tickets assigned to a deleted user are cleared. Member
    accounts and notifications are untouched. The chain is fixed and shallow, so it is a
    few semi joins, never a graph search.
    """
    gone_users = users.select("id").join(user_ids.select("id").distinct(), "id", "left_semi")
    uid = gone_users.select(F.col("id").alias("_u"))
    gone_projects = projects.join(uid, projects["owner_id"] == uid["_u"], "left_semi").select("id")
    pid = gone_projects.select(F.col("id").alias("_p"))
    by_creator = tickets.join(uid, tickets["creator_id"] == uid["_u"], "left_semi").select("id")
    by_project = tickets.join(pid, tickets["project_id"] == pid["_p"], "left_semi").select("id")
    gone_tickets = by_creator.unionByName(by_project).distinct()
    tid = gone_tickets.select(F.col("id").alias("_t"))
    by_author = comments.join(uid, comments["author_id"] == uid["_u"], "left_semi").select("id")
    by_ticket = comments.join(tid, comments["ticket_id"] == tid["_t"], "left_semi").select("id")
    gone_comments = by_author.unionByName(by_ticket).distinct()
    gone_products = product_info.join(uid, product_info["user_master_id"] == uid["_u"], "left_semi").select("id")
    cleared = (
        tickets.join(uid, tickets["assigned_engineer_id"] == uid["_u"], "left_semi")
        .select("id")
        .join(gone_tickets, "id", "left_anti")
    )

    def tag(df, table, effect):
        return df.select(F.lit(table).alias("table_name"), "id", F.lit(effect).alias("effect"))

    return _violations(
        [
            tag(gone_users, "users", "deleted"),
            tag(gone_projects, "projects", "deleted"),
            tag(gone_tickets, "tickets", "deleted"),
            tag(gone_comments, "comments", "deleted"),
            tag(gone_products, "product_info", "deleted"),
            tag(cleared, "tickets", "cleared"),
        ]
    )
