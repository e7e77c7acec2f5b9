"""Shared steps of applying a change log.

A log row is a command: ``seq`` orders commands, ``ts`` stands for the clock and
``actor_id`` names who asks. Redelivered copies repeat a seq and count once. Actor roles
are read from the accounts as they were at the start of the batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C


@dataclass
class Applied:
    """What a batch of commands did: one outcome row per command and the new tables."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)


def distinct_commands(cmds: DataFrame, op: str | None = None) -> DataFrame:
    """Commands of one op (or all), with redelivered copies of a seq dropped."""
    if op is not None:
        cmds = cmds.filter(C.eq("op", op))
    return cmds.dropDuplicates(["seq"])


def with_actor(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``actor_role`` and ``actor_known`` from the accounts at the start, unless the log
    already says who each actor was."""
    if "actor_known" in cmds.columns:
        return cmds
    actors = users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"), F.lit(True).alias("actor_known"))
    return cmds.join(actors, "actor_id", "left").withColumn("actor_known", C.is_true("actor_known"))


def first_failure(checks: list[tuple[Column, str]], ok: str = "ok") -> Column:
    """The label of the first check whose condition holds, else ``ok``.

    Conditions are failure conditions; a NULL condition counts as not failing, so callers
    build them from the NULL-safe helpers in ``functions.columns``.
    """
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ok)) if expr is not None else F.lit(ok)


def new_ids(cmds: DataFrame, existing: DataFrame, order_col: str = "seq") -> Column:
    """Fresh ids for rows created by commands: the table's highest id plus the command's
    offset in the log. Deterministic, unique per command, and computed with two scalar
    aggregates instead of a global window; gaps are allowed."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    first = cmds.agg(F.min(order_col).alias("s")).scalar()
    return (top + (F.col(order_col) - first) + F.lit(1)).cast("bigint")


def too_long(col: str, limit: int) -> Column:
    return C.is_true(F.char_length(F.col(col)) > F.lit(limit))


def null_when_not_ok(cols: list[str], outcome: str = "outcome") -> list[Column]:
    return [F.when(F.col(outcome) == "ok", F.col(c)).alias(c.rpartition(".")[2]) for c in cols]


def overwrite(table: DataFrame, updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The table with ``cols`` replaced for keys present in ``updates`` (explicit NULLs
    included). ``updates`` holds one row per key with the same column names."""
    u = updates.select(F.col(key).alias("_k"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_u_{c}") for c in cols])
    j = table.join(u, table[key] == u["_k"], "left")
    return j.select(
        *[
            F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(table[c]).alias(c) if c in cols else table[c]
            for c in table.columns
        ]
    )


def remove(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The table without rows whose key is in ``ids`` (column ``id``)."""
    return table.join(ids.select(F.col("id").alias(key)).distinct(), key, "left_anti")
