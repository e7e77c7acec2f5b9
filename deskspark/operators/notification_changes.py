"""Notification inbox changes: mark one or all read, delete one or all.

Notification rows repeated exactly are one notification. Within one op, only the first
effective command on a notification (or, for the all-at-once ops, on an inbox) changes
anything: later ones find it already read or gone, which makes every outcome a join
against the first command per key rather than a sequential scan. The same holds for a log
that mixes them (``apply_inbox_commands``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.commands import Applied, distinct_commands, first_failure, with_actor
from deskspark.sources import schemas

NOTIFICATION_COLUMNS = schemas.NOTIFICATIONS.fieldNames()


def _inbox(notifications: DataFrame) -> DataFrame:
    return notifications.dropDuplicates()


def _owned(n: DataFrame) -> DataFrame:
    return n.select(F.col("id").alias("target_id"), F.col("user_id").alias("actor_id")).filter(
        F.col("target_id").isNotNull() & F.col("actor_id").isNotNull()
    ).distinct().withColumn("_hit", F.lit(True))


def mark_read(desk_commands: DataFrame, users: DataFrame, notifications: DataFrame) -> Applied:
    """Mark one own notification read; the read time is always restamped to ts."""
    n = _inbox(notifications)
    c = with_actor(distinct_commands(desk_commands, "mark_read"), users).join(_owned(n), ["target_id", "actor_id"], "left")
    c = c.withColumn(
        "outcome", first_failure([(~F.col("actor_known"), "unknown_actor"), (~C.is_true("_hit"), "not_found")])
    )
    outcomes = c.select("seq", "target_id", "outcome", F.when(F.col("outcome") == "ok", F.col("ts")).alias("read_at"))
    last = (
        c.filter(F.col("outcome") == "ok")
        .groupBy(F.col("target_id").alias("_id"), F.col("actor_id").alias("_uid"))
        .agg(F.max_by("ts", "seq").alias("_read_at"))
    )
    j = n.join(last, (n["id"] == last["_id"]) & (n["user_id"] == last["_uid"]), "left")
    hit = F.col("_id").isNotNull()
    new = j.select(
        *[
            F.when(hit, F.lit(True)).otherwise(F.col("is_read")).alias(c) if c == "is_read"
            else F.when(hit, F.col("_read_at")).otherwise(F.col("read_at")).alias(c) if c == "read_at"
            else n[c]
            for c in NOTIFICATION_COLUMNS
        ]
    )
    return Applied(outcomes, {"notifications": new})


def _first_per_actor(c: DataFrame) -> DataFrame:
    return c.filter("actor_known").groupBy("actor_id").agg(F.min("seq").alias("_first"), F.min_by("ts", "seq").alias("_first_ts"))


def mark_all_read(desk_commands: DataFrame, users: DataFrame, notifications: DataFrame) -> Applied:
    """Mark every unread (is_read exactly false) notification of the actor read.

    The actor's first command marks them all at its ts; later ones find nothing left.
    """
    n = _inbox(notifications)
    c = with_actor(distinct_commands(desk_commands, "mark_all_read"), users)
    first = _first_per_actor(c)
    unread = n.filter(C.is_false("is_read")).groupBy(F.col("user_id").alias("actor_id")).agg(F.count(F.lit(1)).alias("_unread"))
    c = c.join(first, "actor_id", "left").join(unread, "actor_id", "left")
    outcome = first_failure([(~F.col("actor_known"), "unknown_actor")])
    marked = F.when(F.col("actor_known") & (F.col("seq") == F.col("_first")), F.coalesce("_unread", F.lit(0))).otherwise(0)
    outcomes = c.select("seq", outcome.alias("outcome"), marked.cast("bigint").alias("marked"))
    f = first.select(F.col("actor_id").alias("_uid"), "_first_ts")
    j = n.join(f, n["user_id"] == f["_uid"], "left")
    change = F.col("_uid").isNotNull() & C.is_false("is_read")
    new = j.select(
        *[
            F.when(change, F.lit(True)).otherwise(F.col("is_read")).alias(c) if c == "is_read"
            else F.when(change, F.col("_first_ts")).otherwise(F.col("read_at")).alias(c) if c == "read_at"
            else n[c]
            for c in NOTIFICATION_COLUMNS
        ]
    )
    return Applied(outcomes, {"notifications": new})


def delete_notifications(desk_commands: DataFrame, users: DataFrame, notifications: DataFrame) -> Applied:
    """Delete one own notification (all its copies); a second delete finds nothing."""
    n = _inbox(notifications)
    c = with_actor(distinct_commands(desk_commands, "delete_notification"), users).join(
        _owned(n), ["target_id", "actor_id"], "left"
    )
    first = (
        c.filter(F.col("actor_known") & C.is_true("_hit"))
        .groupBy("target_id", "actor_id")
        .agg(F.min("seq").alias("_first"))
    )
    c = c.join(first, ["target_id", "actor_id"], "left")
    c = c.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.is_true("_hit") | C.is_true(F.col("_first") < F.col("seq")), "not_found"),
            ]
        ),
    )
    gone = c.filter(F.col("outcome") == "ok").select(F.col("target_id").alias("id"), F.col("actor_id").alias("user_id"))
    return Applied(c.select("seq", "target_id", "outcome"), {"notifications": n.join(gone, ["id", "user_id"], "left_anti")})


def clear_notifications(desk_commands: DataFrame, users: DataFrame, notifications: DataFrame) -> Applied:
    """Delete all the actor's notifications; the first command removes them all."""
    n = _inbox(notifications)
    c = with_actor(distinct_commands(desk_commands, "clear_notifications"), users)
    first = _first_per_actor(c)
    held = n.groupBy(F.col("user_id").alias("actor_id")).agg(F.count(F.lit(1)).alias("_held"))
    c = c.join(first, "actor_id", "left").join(held, "actor_id", "left")
    removed = F.when(F.col("actor_known") & (F.col("seq") == F.col("_first")), F.coalesce("_held", F.lit(0))).otherwise(0)
    outcomes = c.select(
        "seq", first_failure([(~F.col("actor_known"), "unknown_actor")]).alias("outcome"), removed.cast("bigint").alias("removed")
    )
    gone = first.select(F.col("actor_id").alias("user_id"))
    return Applied(outcomes, {"notifications": n.join(gone, "user_id", "left_anti")})


INBOX_OPS = ("mark_read", "mark_all_read", "delete_notification", "clear_notifications")


def apply_inbox_commands(desk_commands: DataFrame, users: DataFrame, notifications: DataFrame) -> Applied:
    """Apply all four ops in seq order; returns (seq, op, outcome) and the new table.

    A notification is gone after the first delete that names it or the first clearing of its
    inbox. Of the marks before that, the last single one sets the read time; without any, the
    first marking of the whole inbox does, if the notification was unread.
    """
    n = _inbox(notifications)
    c = with_actor(distinct_commands(desk_commands).filter(F.col("op").isin(*INBOX_OPS)), users)
    c = c.select("seq", "ts", "op", "actor_id", "target_id", "actor_known")
    known = c.filter("actor_known")

    def first(op: str, name: str) -> Column:
        return F.min(F.when(F.col("op") == op, F.col("seq"))).alias(name)

    inbox = known.groupBy("actor_id").agg(
        first("clear_notifications", "_cleared"), F.min_by("ts", F.when(F.col("op") == "mark_all_read", F.col("seq"))).alias("_all_ts")
    )
    single = known.filter("target_id is not null").groupBy("target_id", "actor_id").agg(first("delete_notification", "_deleted"))
    c = c.join(_owned(n), ["target_id", "actor_id"], "left").join(single, ["target_id", "actor_id"], "left").join(inbox, "actor_id", "left")
    there = C.is_true("_hit") & ~C.is_true(F.least("_deleted", "_cleared") < F.col("seq"))
    named = F.col("op").isin("mark_read", "delete_notification")
    c = c.withColumn("outcome", first_failure([(~F.col("actor_known"), "unknown_actor"), (named & ~there, "not_found")]))

    marks = c.filter((F.col("op") == "mark_read") & (F.col("outcome") == "ok"))
    marks = marks.groupBy("target_id", "actor_id").agg(F.max_by("ts", "seq").alias("_ts"), F.lit(True).alias("_marked"))
    own = n.withColumns({"target_id": F.col("id"), "actor_id": F.col("user_id")})
    # Joins on the same key follow each other, so the table moves between tasks once for both.
    left = own.join(single, ["target_id", "actor_id"], "left").filter("_deleted is null").join(marks, ["target_id", "actor_id"], "left")
    left = left.join(inbox, "actor_id", "left").filter("_cleared is null")
    by_all = C.is_false("is_read") & F.col("_all_ts").isNotNull()
    read_at = F.when(F.col("_marked"), F.col("_ts")).when(by_all, F.col("_all_ts")).otherwise(F.col("read_at"))
    left = left.withColumns({"read_at": read_at, "is_read": F.when(F.col("_marked") | by_all, True).otherwise(F.col("is_read"))})
    return Applied(c.select("seq", "op", "outcome"), {"notifications": left.select(*NOTIFICATION_COLUMNS)})
