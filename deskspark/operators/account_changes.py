"""Account changes: sign-up, verification, approval, profile edits and deletion.

Usernames and e-mails are unique as exact strings. Within a log, a name is taken by the
stored accounts and by earlier accepted commands, and a rename or deletion frees it, so
sign-ups, edits and deletions are replayed in order by ``operators.account_log``.
Verifications and approvals need no order and are joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.commands import Applied, distinct_commands, first_failure, null_when_not_ok, overwrite, with_actor
from deskspark.functions.ranking import positions
from deskspark.operators.account_log import replay_account_log


def verify_users(desk_commands: DataFrame, users: DataFrame) -> Applied:
    """A command whose token matches a user's verification token verifies that user and
    clears the token, so each token works once.

    Where several users share a token, they are verified in the order of their ids, one per
    command; commands that find no holder left find nothing.
    """
    c = distinct_commands(desk_commands, "verify").select("seq", "token")
    asks = positions(c.filter(F.col("token").isNotNull()), "token", [F.col("seq").asc()], slice_by=F.col("seq"), name="_k")
    holders = users.join(asks.select(F.col("token").alias("verification_token")).distinct(), "verification_token", "left_semi")
    holders = holders.select("id", F.col("verification_token").alias("token"))
    holders = positions(holders, "token", [F.col("id").asc()], slice_by=F.col("id"), name="_k")
    matched = asks.join(holders, ["token", "_k"], "inner").select("seq", F.col("id").alias("user_id"))
    outcomes = c.join(matched, "seq", "left").select(
        "seq", F.when(F.col("user_id").isNotNull(), "ok").otherwise("not_found").alias("outcome"), "user_id"
    )
    done = matched.select(F.col("user_id").alias("id"), F.lit(True).alias("is_verified"), F.lit(None).cast("string").alias("verification_token"))
    return Applied(outcomes, {"users": overwrite(users, done, "id", ["is_verified", "verification_token"])})


def _approve(c: DataFrame, users: DataFrame, flag: str) -> Applied:
    outcomes = c.select("seq", "target_id", "outcome")
    last = (
        c.filter(F.col("outcome") == "ok")
        .groupBy(F.col("target_id").alias("id"))
        .agg(F.max_by("ts", "seq").alias("updated_at"))
        .withColumn(flag, F.lit(True))
    )
    return Applied(outcomes, {"users": overwrite(users, last, "id", [flag, "updated_at"])})


def _target(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("target_id"), F.col("role").alias("_trole"), F.col("is_verified").alias("_tver"),
        F.col("user_master_id").alias("_tmaster"), F.lit(True).alias("_found"),
    )


def approve_masters(desk_commands: DataFrame, users: DataFrame) -> Applied:
    """Admins approve verified master accounts (again harmlessly if already approved)."""
    c = with_actor(distinct_commands(desk_commands, "approve_master"), users).join(_target(users), "target_id", "left")
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.eq("actor_role", C.ADMIN), "forbidden"),
                (~(C.eq("_trole", C.MASTER) & C.is_true("_tver")), "not_found"),
            ]
        ),
    )
    return _approve(c, users, "is_approved_by_super_admin")


def approve_members(desk_commands: DataFrame, users: DataFrame) -> Applied:
    """Approved masters approve their own verified members with role user."""
    approved = users.select(F.col("id").alias("actor_id"), F.col("is_approved_by_super_admin").alias("_actor_approved"))
    c = (
        with_actor(distinct_commands(desk_commands, "approve_member"), users)
        .join(approved, "actor_id", "left")
        .join(_target(users), "target_id", "left")
    )
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~(C.eq("actor_role", C.MASTER) & C.is_true("_actor_approved")), "forbidden"),
                (~(C.eq("_trole", C.USER) & C.eq("_tmaster", F.col("actor_id")) & C.is_true("_tver")), "not_found"),
            ]
        ),
    )
    return _approve(c, users, "is_approved_by_user_master")


def _replayed(desk_commands: DataFrame, op: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, Applied]:
    """One op's commands with their outcomes and the account that each left, and the new users."""
    c = distinct_commands(desk_commands, op)
    applied = replay_account_log(c, tables)
    return c.select("seq", "actor_id", "target_id").join(applied.outcomes.drop("op"), "seq"), applied


def _after(*fields: str) -> list:
    return null_when_not_ok([f"after.{f}" for f in fields])


def register_users(desk_commands: DataFrame, users: DataFrame) -> Applied:
    """Create accounts from sign-up requests.

    An empty role becomes user; an empty or zero level becomes 1; masters get level 2.
    Outcomes in order: forbidden (no such role), invalid (missing or too long username or
    e-mail, or a user naming a master e-mail that belongs to no verified, admin-approved
    master), duplicate (username or e-mail stored or taken by an earlier accepted sign-up),
    else ok. New accounts start unverified with the payload token; master approval starts
    false only for users, admin approval only for masters.
    """
    c, applied = _replayed(desk_commands, "register", {"users": users})
    return Applied(c.select("seq", "outcome", *_after("role", "level", "user_master_id"), F.col("after.id").alias("user_id")), applied.tables)


def patch_profiles(desk_commands: DataFrame, users: DataFrame) -> Applied:
    """Accounts change their own username or e-mail; NULL keeps the old value and a
    value held by another account at that point of the log is a duplicate."""
    c, applied = _replayed(desk_commands, "patch_profile", {"users": users})
    return Applied(c.select("seq", F.col("actor_id").alias("user_id"), "outcome", *_after("username", "email")), applied.tables)


def patch_users(desk_commands: DataFrame, users: DataFrame) -> Applied:
    """Admins edit any account's username, e-mail, role, level and master link; NULL
    keeps the old value, so a master link can never be cleared. Who is an admin follows
    the log: an account that was demoted earlier may edit no more."""
    c, applied = _replayed(desk_commands, "patch_user", {"users": users})
    fields = ["username", "email", "role", "level", "user_master_id"]
    return Applied(c.select("seq", "target_id", "outcome", *_after(*fields)), applied.tables)


def delete_users(
    desk_commands: DataFrame, users: DataFrame, projects: DataFrame, tickets: DataFrame, comments: DataFrame, product_info: DataFrame
) -> Applied:
    """Admins delete accounts that own, created, hold or commented on nothing.

    Their products go too; members keep a now dangling master link. Self-deletion is
    forbidden, a second delete finds nothing, and a deleted admin deletes no one.
    """
    tables = {"users": users, "projects": projects, "tickets": tickets, "comments": comments}
    c, applied = _replayed(desk_commands, "delete_user", tables)
    gone = c.filter("outcome = 'ok'").select("seq", F.col("target_id").alias("user_master_id"))
    removed = product_info.join(gone, "user_master_id").groupBy("seq").agg(F.count(F.lit(1)).alias("_n"))
    outcomes = c.join(removed, "seq", "left").select("seq", "target_id", "outcome", F.coalesce("_n", F.lit(0)).cast("bigint").alias("products_removed"))
    return Applied(outcomes, {**applied.tables, "product_info": product_info.join(gone, "user_master_id", "left_anti").select(product_info.columns)})
