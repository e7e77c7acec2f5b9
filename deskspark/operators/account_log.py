"""All account commands of a mixed log, in their true order.

Sign-ups, verifications, approvals, edits and deletions depend on each other: over names that
are taken or free again, over accounts that changed role or went, and over the projects and
comments that keep an account from being deleted. Whether a command is accepted can hang on a
long chain of earlier ones, so the log is cut instead: commands and stored rows that share a
name, token, code or account are linked, and each connected part is replayed by itself, in
order. Finding the parts takes about the logarithm of the longest chain in passes, and the
parts spread over all tasks. A part is read as a stream; only the accounts in it are held.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.commands import Applied, distinct_commands, with_actor
from deskspark.functions.graph import components
from deskspark.functions.ranking import last_before, materialize
from deskspark.sources import schemas

ACCOUNT_OPS = ("register", "verify", "approve_master", "approve_member", "patch_profile", "patch_user", "delete_user")
_LIMITS = {"username": 50, "email": 100}


class _Part:
    """The accounts, codes and rows of one connected part of the log, at some point of it."""

    def __init__(self) -> None:
        self.accounts: dict[int, dict] = {}
        self.created: set[int] = set()
        self.held: dict[tuple[str, str | None], set[int]] = defaultdict(set)
        self.codes: dict[str, int] = defaultdict(int)
        self.rows: dict[tuple[str, int], dict] = {}
        self.refs: dict[int, int] = defaultdict(int)

    def load(self, row: dict) -> None:
        """A stored row that commands of this part touch."""
        if row["op"] == "account":
            self.enter(row["stored"])
            self.refs[row["stored"]["id"]] += row["refs"] or 0
        else:
            self.rows[row["op"], row["target_id"]] = row
            if row["op"] == "project":
                self.codes[row["code"]] += 1

    def enter(self, account: dict) -> None:
        self.accounts[account["id"]] = account
        for name in ("username", "email", "verification_token"):
            self.held[name, account[name]].add(account["id"])

    def leave(self, account: dict) -> None:
        self.accounts[account["id"]] = {}
        for name in ("username", "email", "verification_token"):
            self.held[name, account[name]].discard(account["id"])

    def named(self, account_id: int | None) -> dict:
        """The account that a command names; those that the log created have no known id yet."""
        return {} if account_id in self.created else self.accounts.get(account_id, {})

    def role(self, c: dict) -> str | None:
        """The actor's role now; False if there is no such account."""
        if c["actor_id"] in self.accounts and c["actor_id"] not in self.created:
            return self.named(c["actor_id"]).get("role", False)
        return c["actor_role"] if c["actor_known"] else False

    def taken(self, payload: dict, subject: int | None = None) -> bool:
        return any(payload[n] is not None and self.held[n, payload[n]] - {subject} for n in _LIMITS)

    def apply(self, c: dict) -> tuple[str, dict | None]:
        """The outcome of a command, and the account as it left it."""
        if c["op"] == "register":
            return self.register(c, _payload(c))
        if c["op"] == "verify":
            holders = self.held["verification_token", c["token"]] if c["token"] is not None else ()
            if not holders:
                return "not_found", None
            return self.change(self.accounts[min(holders)], is_verified=True, verification_token=None)
        role = self.role(c)
        if role is False:
            return "unknown_actor", None
        if c["op"] in ACCOUNT_OPS:
            return getattr(self, c["op"])(c, role, self.named(c["target_id"]))
        return self.other(c, role), None

    def change(self, account: dict, **values) -> tuple[str, dict]:
        self.leave(account)
        self.enter(account | values)
        return "ok", self.accounts[account["id"]]

    def register(self, c: dict, a: dict) -> tuple[str, dict | None]:
        role = a["role"] or C.USER
        master = None
        if role not in C.ROLES:
            return "forbidden", None
        if role == C.USER and a["user_master_username"]:
            masters = [i for i in self.held["email", a["user_master_username"]] if _approved_master(self.accounts[i])]
            master = min(masters, default=None)
            if master is None:
                return "invalid", None
        if any(a[n] is None or len(a[n]) > most for n, most in _LIMITS.items()):
            return "invalid", None
        if self.taken(a):
            return "duplicate", None
        account = {
            "id": c["fresh_id"], "username": a["username"], "email": a["email"], "role": role,
            "level": 2 if role == C.MASTER else a["level"] or 1, "is_verified": False, "verification_token": a["verification_token"],
            "user_master_id": master, "is_approved_by_user_master": role != C.USER, "is_approved_by_super_admin": role != C.MASTER,
            "created_at": c["ts"], "updated_at": c["ts"],
        }
        self.created.add(c["fresh_id"])
        self.enter(account)
        return "ok", account

    def approve_master(self, c: dict, role: str, target: dict) -> tuple[str, dict | None]:
        if role != C.ADMIN:
            return "forbidden", None
        if target.get("role") != C.MASTER or not target["is_verified"]:
            return "not_found", None
        return self.change(target, is_approved_by_super_admin=True, updated_at=c["ts"])

    def approve_member(self, c: dict, role: str, target: dict) -> tuple[str, dict | None]:
        if role != C.MASTER or not self.named(c["actor_id"]).get("is_approved_by_super_admin"):
            return "forbidden", None
        if target.get("role") != C.USER or not target["is_verified"] or target["user_master_id"] != c["actor_id"]:
            return "not_found", None
        return self.change(target, is_approved_by_user_master=True, updated_at=c["ts"])

    def patch_profile(self, c: dict, role: str, target: dict) -> tuple[str, dict | None]:
        return self.edit(c, self.named(c["actor_id"]), tuple(_LIMITS))

    def patch_user(self, c: dict, role: str, target: dict) -> tuple[str, dict | None]:
        if role != C.ADMIN:
            return "forbidden", None
        return self.edit(c, target, (*_LIMITS, "role", "level", "user_master_id")) if target else ("not_found", None)

    def edit(self, c: dict, subject: dict, fields: tuple[str, ...]) -> tuple[str, dict | None]:
        a = _payload(c)
        if self.taken(a, subject["id"]):
            return "duplicate", None
        if any(len(a[n] or "") > most for n, most in _LIMITS.items()):
            return "invalid", None
        return self.change(subject, updated_at=c["ts"], **{f: a[f] for f in fields if a[f] is not None})

    def delete_user(self, c: dict, role: str, target: dict) -> tuple[str, dict | None]:
        if role != C.ADMIN or c["target_id"] == c["actor_id"]:
            return "forbidden", None
        if not target:
            return "not_found", None
        if self.refs[target["id"]]:
            return "has_dependents", None
        self.leave(target)
        return "ok", target

    def other(self, c: dict, role: str) -> str:
        """Commands on projects and comments, for what they leave an account with."""
        me = c["actor_id"]
        if c["op"] == "create_project" and c["valid"] and not self.codes[c["code"]]:
            self.codes[c["code"]] += 1
            self.refs[me] += 1
        elif c["op"] == "add_comment" and c["valid"] and (c["reader"] or role in (C.ADMIN, C.ENGINEER)):
            self.refs[me] += 1
        elif c["op"] in ("delete_project", "delete_comment"):
            row = self.rows.get((c["op"][7:], c["target_id"]))
            if row and row["valid"] and (role == C.ADMIN or (me is not None and row["actor_id"] == me)):
                del self.rows[c["op"][7:], c["target_id"]]
                self.refs[row["actor_id"]] -= 1
                if row["op"] == "project":
                    self.codes[row["code"]] -= 1
        return "ok"


def _payload(c: dict) -> dict:
    return c["account"] or dict.fromkeys(schemas.ACCOUNT_PAYLOAD.fieldNames())


def _approved_master(a: dict) -> bool:
    return a["role"] == C.MASTER and a["is_verified"] is True and a["is_approved_by_super_admin"] is True


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by part and seq, stored rows first -> outcomes of the account commands."""
    part, state = None, _Part()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["part"] != part:
                part, state = row["part"], _Part()
            if row["seq"] is None:
                state.load(row)
                continue
            outcome, after = state.apply(row)
            if row["op"] in ACCOUNT_OPS:
                done.append({"seq": row["seq"], "op": row["op"], "outcome": outcome, "after": after})
        kinds = [("seq", pa.int64()), ("op", pa.string()), ("outcome", pa.string()), ("after", batch.schema.field("stored").type)]
        yield pa.RecordBatch.from_pylist(done, pa.schema(kinds))


def _keys(*keys: tuple[str, Column | str, Column | None]) -> Column:
    """What a row may share with others, as hashes of kind and value: the non-null values, each
    only under its condition."""
    out = []
    for kind, value, when in keys:
        value = F.col(value) if isinstance(value, str) else value
        out.append(F.when(value.isNotNull() & (when if when is not None else F.lit(True)), F.xxhash64(F.lit(kind), value)))
    return F.array_compact(F.array(*out)).alias("keys")


def replay_account_log(desk_commands: DataFrame, tables: dict[str, DataFrame]) -> Applied:
    """Outcomes (seq, op, outcome, after) of all account commands, and the new users table.

    ``after`` is the account as an accepted command left it, or as it was when deleted. Every
    command sees the accounts, codes and rows as earlier commands of the whole log left them,
    other ops included. Rows that the log creates can't be named by it. Of ``tables``, a log of
    sign-ups and edits needs only the users.
    """
    spark = desk_commands.sparkSession
    users, projects, comments, tickets = (
        tables[n] if n in tables else spark.createDataFrame([], schemas.DESK_TABLES[n]) for n in ("users", "projects", "comments", "tickets")
    )
    c = with_actor(distinct_commands(desk_commands), users)
    named = c.filter(F.col("op").isin("patch_user", "delete_user")).groupBy(F.col("target_id").alias("id"))
    named = materialize(named.agg(F.max(F.col("op") == "delete_user").alias("doomed")).filter("id is not null"), "named")
    doomed = named.filter("doomed").select("id")
    acting = named.select(F.col("id").alias("actor_id"), F.lit(True).alias("_changes"), F.col("doomed").alias("_doomed"))
    c = c.join(acting, "actor_id", "left")

    # What counts for the comments of accounts that are to be deleted.
    written = comments.join(doomed.withColumnRenamed("id", "author_id"), "author_id", "left_semi").select("id", "author_id")
    theirs = written.select(F.col("id").alias("target_id"), F.lit("delete_comment").alias("op"), F.lit(True).alias("_theirs"))
    c = c.join(theirs, ["target_id", "op"], "left")
    op = F.col("op")
    c = c.filter(
        op.isin(*ACCOUNT_OPS, "create_project", "delete_project") | ((op == "add_comment") & C.is_true("_doomed")) | C.is_true("_theirs")
    )
    asked = tickets.select(F.col("id").alias("_ticket"), "creator_id", "assigned_engineer_id")
    c = c.join(asked, F.col("comment.ticket_id") == F.col("_ticket"), "left")
    short = C.is_false(F.char_length("project.name") > 100) & C.is_false(F.char_length("project.code") > 20)
    said = F.col("_ticket").isNotNull() & F.col("comment.content").isNotNull() & ~C.is_true(F.char_length("comment.attachment_name") > 100)
    top = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    first = c.agg(F.min("seq").alias("s")).scalar()
    account = F.col("account")
    edits = op.isin("register", "patch_profile", "patch_user")
    commands = c.select(
        "seq", "ts", "op", "actor_id", "actor_role", "actor_known", "target_id", "token", "account", F.col("project.code").alias("code"),
        F.when(op == "create_project", short).otherwise(said).alias("valid"),
        (C.eq("creator_id", F.col("actor_id")) | C.eq("assigned_engineer_id", F.col("actor_id"))).alias("reader"),
        (top + F.col("seq") - first + 1).cast("bigint").alias("fresh_id"),
        _keys(
            ("account", "actor_id", C.is_true("_changes") | op.isin("patch_profile", "approve_member")),
            ("account", "target_id", op.isin("approve_master", "approve_member", "patch_user", "delete_user")),
            ("username", account["username"], edits), ("email", account["email"], edits),
            ("email", account["user_master_username"], op == "register"),
            ("token", account["verification_token"], op == "register"), ("token", "token", op == "verify"),
            ("code", "project.code", op == "create_project"), ("project", "target_id", op == "delete_project"),
            ("comment", "target_id", op == "delete_comment"),
        ),
    )
    commands = materialize(commands, "account-commands")
    wanted = commands.select(F.explode("keys").alias("key")).distinct()

    refs = [projects.select(F.col("owner_id").alias("id")), written.select(F.col("author_id").alias("id"))]
    refs += [tickets.select(F.col(x).alias("id")) for x in ("creator_id", "assigned_engineer_id")]
    refs = reduce(lambda a, b: a.unionByName(b), [r.join(doomed, "id", "left_semi") for r in refs]).groupBy("id").agg(F.count(F.lit(1)).alias("refs"))
    stored = users.select([F.col(f) for f in schemas.USERS.fieldNames()])
    people = stored.select(F.struct("*").alias("stored"), "id").join(refs, "id", "left").select(
        F.lit("account").alias("op"), "stored", "refs",
        _keys(("account", "id", None), ("username", "stored.username", None), ("email", "stored.email", None), ("token", "stored.verification_token", None)),
    )
    busy = tickets.select(F.col("project_id").alias("id")).distinct().withColumn("_busy", F.lit(True))
    owners = doomed.select(F.col("id").alias("owner_id"), F.lit(True).alias("_doomed"))
    work = projects.join(busy, "id", "left").join(owners, "owner_id", "left").select(
        F.lit("project").alias("op"), F.col("id").alias("target_id"), F.col("owner_id").alias("actor_id"), "code", F.col("_busy").isNull().alias("valid"),
        _keys(("project", "id", None), ("code", "code", None), ("account", "owner_id", C.is_true("_doomed"))),
    )
    words = written.select(
        F.lit("comment").alias("op"), F.col("id").alias("target_id"), F.col("author_id").alias("actor_id"), F.lit(True).alias("valid"),
        _keys(("comment", "id", None), ("account", "author_id", None)),
    )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [people, work, words])
    rows = rows.withColumn("node", F.xxhash64("op", F.coalesce("stored.id", "target_id")))
    touched = rows.select("node", F.explode("keys").alias("key")).join(wanted, "key", "left_semi").select("node").distinct()
    rows = rows.join(touched, "node", "left_semi").unionByName(commands.withColumn("node", F.xxhash64(F.lit("command"), "seq")), allowMissingColumns=True)
    rows = materialize(rows, "account-rows")
    links = rows.select(F.col("node").alias("a"), F.explode("keys").alias("b"))
    parts = components(links).withColumnRenamed("root", "_root")
    linked = rows.join(parts, "node", "left").withColumn("part", F.coalesce("_root", "node")).drop("_root", "node", "keys")
    ordered = linked.repartition("part").sortWithinPartitions("part", F.col("seq").asc_nulls_first())
    kind = f"struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in schemas.USERS.fields)}>"
    outcomes = materialize(ordered.mapInArrow(_replay, f"seq bigint, op string, outcome string, after {kind}"), "account-outcomes")

    last = outcomes.filter("outcome = 'ok'").groupBy(F.col("after.id").alias("_id")).agg(F.max_by(F.struct("op", "after"), "seq").alias("_v"))
    changed = last.filter("_v.op != 'delete_user'").select("_v.after.*")
    kept = stored.join(last.select(F.col("_id").alias("id")), "id", "left_anti").select(changed.columns)
    return Applied(outcomes, {"users": kept.unionByName(changed)})


def roles_during(desk_commands: DataFrame, users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The log with ``actor_known`` and ``actor_role`` as they are at each command, from the
    ``outcomes`` of its account commands."""
    c = with_actor(distinct_commands(desk_commands), users)
    changes = outcomes.filter(C.eq("outcome", "ok") & F.col("op").isin("patch_user", "delete_user"))
    changes = changes.select("seq", F.col("after.id").alias("h"), F.struct((F.col("op") == "delete_user").alias("gone"), F.col("after.role").alias("role")).alias("_val"))
    asks = c.select("seq", F.col("actor_id").alias("h")).join(changes.select("h").distinct(), "h", "left_semi")
    c = c.join(last_before(changes, asks, "h"), "seq", "left")
    now = F.col("_last")
    known = F.col("actor_known") & ~C.is_true(now["gone"])
    role = F.when(known, F.when(now.isNotNull(), now["role"]).otherwise(F.col("actor_role")))
    return c.withColumn("actor_role", role).withColumn("actor_known", known).drop("_last")
