"""The mixed desk log equals a sequential replay."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from deskspark.functions import graph
from deskspark.operators.account_log import replay_account_log
from deskspark.plans.refresh import apply_desk_log
from deskspark.sources import schemas
from deskspark.sources.tables import load_tables
from tests import models


def _check(spark, root, log=None):
    want, left = models.desk_log(root, log)
    d = load_tables(spark, root)
    commands = d.desk_commands if log is None else spark.createDataFrame([tuple(c[f] for f in schemas.DESK_COMMANDS.fieldNames()) for c in log], schemas.DESK_COMMANDS)
    applied = apply_desk_log(commands, {name: d.table(name) for name in schemas.DESK_TABLES})
    rows = applied.outcomes.collect()
    assert len(rows) == len({r["seq"] for r in rows})
    got = {r["seq"]: (r["op"], r["outcome"]) for r in rows}
    assert got == want
    inbox = [tuple(n[c] for c in schemas.NOTIFICATIONS.fieldNames()) for n in left["notifications"]]
    assert sorted(map(tuple, applied.tables["notifications"].collect()), key=str) == sorted(inbox, key=str)
    fields = ["username", "email", "role", "level", "is_verified", "verification_token", "user_master_id", "updated_at"]
    users = [tuple(u[f] for f in fields) for u in left["users"]]
    assert sorted(map(tuple, applied.tables["users"].select(fields).collect()), key=str) == sorted(users, key=str)
    masters = [r["user_master_id"] for r in applied.tables["product_info"].collect()]
    assert sorted(masters, key=str) == sorted(left["product_masters"], key=str)
    return got


def test_whole_log(spark, odd):
    _check(spark, odd)


def _tables(spark, folder, **tables):
    """Writes these rows and empty tables beside them."""
    for name, schema in schemas.ALL_TABLES.items():
        names = schema.fieldNames()
        frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in tables.get(name, [])], schema)
        table = frame.toArrow() if tables.get(name) else pa.Table.from_batches([], schema=frame.toArrow().schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _log(commands):
    """Whole command rows, numbered from 1."""
    payloads = {"project": schemas.PROJECT_PAYLOAD, "account": schemas.ACCOUNT_PAYLOAD, "product": schemas.PRODUCT_PAYLOAD, "comment": schemas.COMMENT_PAYLOAD}
    full = []
    for seq, c in enumerate(commands, 1):
        row = {f: c.get(f) for f in schemas.DESK_COMMANDS.fieldNames()} | {"seq": seq, "ts": dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq)}
        full.append(row | {n: {f: row[n].get(f) for f in s.fieldNames()} for n, s in payloads.items() if row[n]})
    return full


def test_order_between_ops(spark, tmp_path):
    """Tables and commands made up for the test."""
    _tables(spark, tmp_path, users=[
        {"id": 1, "username": "root", "email": "r@x", "role": "super_admin", "level": 1, "is_verified": True},
        {"id": 2, "username": "firm", "email": "f@x", "role": "user_master", "level": 2, "is_verified": False, "verification_token": "t2"},
    ], projects=[{"id": 5, "name": "old", "code": "AB", "owner_id": 1, "status": "active"}], notifications=[{"id": 7, "user_id": 1, "is_read": False}, {"id": 8, "user_id": 1, "is_read": False}, {"id": 9, "user_id": 2}])
    log = [
        {"op": "verify", "token": "new"},
        {"op": "mark_all_read", "actor_id": 1},
        {"op": "create_project", "actor_id": 1, "project": {"name": "a", "code": "AB"}},
        {"op": "delete_project", "actor_id": 1, "target_id": 5},
        {"op": "create_project", "actor_id": 1, "project": {"name": "b", "code": "AB"}},
        {"op": "create_project", "actor_id": 1, "project": {"name": "c", "code": "AB"}},
        {"op": "register", "account": {"username": "kim", "email": "k@x", "verification_token": "new"}},
        {"op": "verify", "token": "new"},
        {"op": "verify", "token": "new"},
        {"op": "approve_master", "actor_id": 1, "target_id": 2},
        {"op": "verify", "token": "t2"},
        {"op": "approve_master", "actor_id": 1, "target_id": 2},
        {"op": "mark_read", "actor_id": 1, "target_id": 7},
        {"op": "clear_notifications", "actor_id": 2},
        {"op": "mark_read", "actor_id": 2, "target_id": 9},
    ]
    got = _check(spark, str(tmp_path), _log(log))
    assert [got[i][1] for i in range(1, len(log) + 1)] == [
        "not_found", "ok", "duplicate", "ok", "ok", "duplicate", "ok", "ok", "not_found", "not_found", "ok", "ok", "ok", "ok", "not_found",
    ]


def test_names_free_and_taken_in_order(spark, tmp_path):
    """Accounts and commands made up for the test."""
    people = [("root", "super_admin"), ("kim", "user"), ("lee", "user"), ("firm", "user_master"), ("chief", "super_admin"), ("ann", "user")]
    _tables(
        spark, tmp_path, users=[{"id": i, "username": n, "email": f"{n}@x", "role": r, "level": 1, "is_verified": True} for i, (n, r) in enumerate(people, 1)],
        projects=[{"id": 5, "name": "old", "code": "AB", "owner_id": 6}], product_info=[{"id": 7, "user_master_id": 4, "product_name": "disk"}],
    )

    def account(name, **more):
        return {"username": name, "email": name and f"{name}@x", **more}

    log = [
        ({"op": "delete_user", "actor_id": 1, "target_id": 2}, "ok"),
        ({"op": "create_project", "actor_id": 2, "project": {"name": "a", "code": "KIM"}}, "unknown_actor"),
        ({"op": "register", "account": account("kim")}, "ok"),
        ({"op": "patch_profile", "actor_id": 3, "account": account("lee2")}, "ok"),
        ({"op": "register", "account": account("lee")}, "ok"),
        ({"op": "patch_profile", "actor_id": 3, "account": account("lee")}, "duplicate"),
        # A project keeps its owner from being deleted until it is gone itself.
        ({"op": "delete_user", "actor_id": 1, "target_id": 6}, "has_dependents"),
        ({"op": "delete_project", "actor_id": 6, "target_id": 5}, "ok"),
        ({"op": "delete_user", "actor_id": 1, "target_id": 6}, "ok"),
        ({"op": "register", "account": account("member", user_master_username="firm@x")}, "invalid"),
        ({"op": "approve_master", "actor_id": 5, "target_id": 4}, "ok"),
        ({"op": "register", "account": account("member", user_master_username="firm@x")}, "ok"),
        # An admin who was one no longer, and a master whose products go too.
        ({"op": "patch_user", "actor_id": 1, "target_id": 5, "account": {"role": "engineer"}}, "ok"),
        ({"op": "delete_user", "actor_id": 5, "target_id": 4}, "forbidden"),
        ({"op": "create_product", "actor_id": 4, "product": {"product_name": "new"}}, "ok"),
        ({"op": "delete_user", "actor_id": 1, "target_id": 4}, "ok"),
        ({"op": "update_product", "actor_id": 1, "target_id": 7, "product": {"product_name": "x"}}, "not_found"),
        ({"op": "delete_product", "actor_id": 1, "target_id": 7}, "not_found"),
        ({"op": "create_product", "actor_id": 4, "product": {"product_name": "new"}}, "unknown_actor"),
        ({"op": "create_project", "actor_id": 3, "project": {"name": "b", "code": "B"}}, "ok"),
        ({"op": "delete_user", "actor_id": 1, "target_id": 3}, "has_dependents"),
    ]
    got = _check(spark, str(tmp_path), _log([c for c, _ in log]))
    assert [got[i][1] for i in range(1, len(log) + 1)] == [label for _, label in log]


def test_long_chain_takes_few_passes(spark, tmp_path, monkeypatch):
    """Each of 1,000 accounts takes the name that the one before it just gave up."""
    n, passes = 1000, []
    _tables(spark, tmp_path, users=[{"id": i, "username": f"n{i}", "email": f"e{i}", "role": "user"} for i in range(1, n + 1)])
    log = _log([{"op": "patch_profile", "actor_id": i, "account": {"username": f"n{i - 1}"}} for i in range(1, n + 1)])
    write = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, kind: passes.append(kind) or write(df, kind))
    d = load_tables(spark, str(tmp_path))
    commands = spark.createDataFrame([tuple(c[f] for f in schemas.DESK_COMMANDS.fieldNames()) for c in log], schemas.DESK_COMMANDS)
    applied = replay_account_log(commands, {name: d.table(name) for name in schemas.DESK_TABLES})
    assert {r["outcome"] for r in applied.outcomes.collect()} == {"ok"}
    assert {r["id"]: r["username"] for r in applied.tables["users"].collect()} == {i: f"n{i - 1}" for i in range(1, n + 1)}
    # Two tables are written in each pass.
    assert len(passes) <= 2 * 12
