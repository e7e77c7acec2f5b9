"""Ticket change logs: numbering and creation, status, assignment and approval.

Commands take effect in seq order. No loop over commands is needed: whether an
assignment or approval is accepted never depends on ticket state, so they are labelled
first; the assignee in force at each later command is then carried forward per ticket
with a running value (hot tickets stay spread over many tasks, see
``functions.ranking``); status changes are labelled against it; and the state after
each command is a second running value per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.functions import columns as C
from deskspark.functions.commands import Applied, distinct_commands, first_failure, new_ids, too_long, with_actor
from deskspark.functions.ranking import materialize, positions, running_last, running_max
from deskspark.sources import schemas

TICKET_OPS = ("status", "assign", "approve")
APPROVAL_TYPES = (C.MASTER, C.ADMIN)
STATE_COLUMNS = [
    "status_after", "engineer_after", "end_date_after", "approved_by_master_after", "approved_by_admin_after",
]
OUTCOME_COLUMNS = ["seq", "ticket_id", "outcome", *STATE_COLUMNS]

# Length limits checked on ticket creation requests (characters).
NEW_TICKET_LIMITS = {
    "title": 200, "issue_type": 50, "severity": 20, "product_name": 100, "product_version": 50, "os_info": 100,
    "fix_level": 50,
}


def ingest_ticket_commands(ticket_commands: DataFrame) -> DataFrame:
    """One row per distinct seq: kept, or the reason it is quarantined.

    ``bad_op`` for an unknown op; ``missing_field`` for an assignment without engineer or
    an approval without type. Permissions, targets and status values are judged later.
    """
    c = distinct_commands(ticket_commands)
    reason = first_failure(
        [
            (~F.col("op").isin(*TICKET_OPS) | F.col("op").isNull(), "bad_op"),
            (
                (C.eq("op", "assign") & F.col("engineer_id").isNull())
                | (C.eq("op", "approve") & F.col("approval_type").isNull()),
                "missing_field",
            ),
        ],
        ok=None,
    )
    return c.select("seq", reason.isNull().alias("kept"), reason.alias("reason"))


def apply_ticket_commands(ticket_commands: DataFrame, users: DataFrame, tickets: DataFrame, ops=TICKET_OPS) -> Applied:
    """Apply a log of status, assign and approve commands (or only those in ``ops``).

    Outcomes per command, checked in order: unknown_actor; invalid for another op; then
    per op:

    * status: not_found, forbidden unless the actor is the assignee in force at that
      point of the log or an admin; ok sets the status as given (also NULL) and, for
      'complete', the end date to the date of ts.
    * assign: forbidden unless admin, invalid unless the engineer has role engineer,
      not_found; ok sets the assignee and status 'assigned' (the end date stays).
    * approve: forbidden unless the type is user_master or super_admin and equals the
      actor's role, not_found; ok sets that flag.

    The updated tickets get updated_at = ts of their last accepted command. The state after
    each accepted command, with its ts, is also returned as ``added["versions"]``.
    """
    c = distinct_commands(ticket_commands)
    if tuple(ops) != TICKET_OPS:
        c = c.filter(F.col("op").isin(*ops))
    c = with_actor(c, users)
    engineers = users.select(F.col("id").alias("engineer_id"), F.col("role").alias("_eng_role"))
    start = tickets.select(
        F.col("id").alias("ticket_id"), F.col("status").alias("_st0"), F.col("assigned_engineer_id").alias("_eng0"),
        F.col("actual_end_date").alias("_end0"), F.col("is_approved_by_user_master").alias("_m0"),
        F.col("is_approved_by_super_admin").alias("_a0"), F.lit(True).alias("_found"),
    )
    c = c.join(engineers, "engineer_id", "left").join(start, "ticket_id", "left")
    found = C.is_true("_found")
    op = F.col("op")
    assign_label = first_failure(
        [
            (~F.col("actor_known"), "unknown_actor"),
            (~C.eq("actor_role", C.ADMIN), "forbidden"),
            (~C.eq("_eng_role", C.ENGINEER), "invalid"),
            (~found, "not_found"),
        ]
    )
    approve_label = first_failure(
        [
            (~F.col("actor_known"), "unknown_actor"),
            (~(F.col("approval_type").isin(*APPROVAL_TYPES) & C.eq("approval_type", F.col("actor_role"))), "forbidden"),
            (~found, "not_found"),
        ]
    )
    c = c.withColumn("_assign_ok", C.eq(op, "assign") & (assign_label == "ok")).withColumn(
        "_approve_ok", C.eq(op, "approve") & (approve_label == "ok")
    )
    # Stored, because a running value reads its rows twice.
    c = materialize(c, "ticket-commands")
    # Assignee in force at each command: the last accepted assignment so far, else the stored one.
    c = running_last(c, "ticket_id", "seq", {"_eng_run": F.when(F.col("_assign_ok"), F.col("engineer_id"))})
    current = F.coalesce(F.col("_eng_run"), F.col("_eng0"))
    status_label = first_failure(
        [
            (~F.col("actor_known"), "unknown_actor"),
            (~found, "not_found"),
            (~(C.eq(current, F.col("actor_id")) | C.eq("actor_role", C.ADMIN)), "forbidden"),
        ]
    )
    outcome = (
        F.when(~F.col("actor_known"), F.lit("unknown_actor"))
        .when(C.eq(op, "status"), status_label)
        .when(C.eq(op, "assign"), assign_label)
        .when(C.eq(op, "approve"), approve_label)
        .otherwise(F.lit("invalid"))
    )
    # Stored once: the second pass and every output read the labels from the work folder
    # instead of re-planning and re-running the first pass.
    c = materialize(c.withColumn("outcome", outcome), "ticket-command-labels")
    ok = F.col("outcome") == "ok"
    status_ok = ok & C.eq(op, "status")
    c = running_last(
        c,
        "ticket_id",
        "seq",
        {
            "_s": F.when(status_ok, F.struct(F.col("status").alias("v"))).when(
                F.col("_assign_ok"), F.struct(F.lit("assigned").alias("v"))
            ),
            "_d": F.when(status_ok & C.eq("status", "complete"), F.to_date("ts")),
            "_m": F.when(F.col("_approve_ok") & C.eq("approval_type", C.MASTER), F.lit(True)),
            "_a": F.when(F.col("_approve_ok") & C.eq("approval_type", C.ADMIN), F.lit(True)),
        },
    )
    state = {
        "status_after": F.when(F.col("_s").isNotNull(), F.col("_s.v")).otherwise(F.col("_st0")),
        "engineer_after": F.coalesce(F.col("_eng_run"), F.col("_eng0")),
        "end_date_after": F.coalesce(F.col("_d"), F.col("_end0")),
        "approved_by_master_after": F.coalesce(F.col("_m"), F.col("_m0")),
        "approved_by_admin_after": F.coalesce(F.col("_a"), F.col("_a0")),
    }
    labelled = materialize(
        c.select("seq", "ticket_id", "ts", "outcome", *[expr.alias(n) for n, expr in state.items()]), "ticket-command-states"
    )
    outcomes = labelled.select(
        "seq", "ticket_id", "outcome", *[F.when(F.col("outcome") == "ok", F.col(n)).alias(n) for n in STATE_COLUMNS]
    )
    versions = labelled.filter(F.col("outcome") == "ok").drop("outcome")
    last = versions.groupBy("ticket_id").agg(F.max_by(F.struct(*STATE_COLUMNS, "ts"), F.col("seq")).alias("_last"))
    return Applied(outcomes, {"tickets": updated_tickets(tickets, last)}, {"versions": versions})


def ticket_history(ticket_commands: DataFrame, users: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every state a ticket went through: version 0 as stored, then one version per accepted
    command in seq order, each with the time from which and until which it held.

    A version starts at its command's ts, but never before the version it replaces, so
    late time stamps cause no overlap. The last version has no end.
    """
    state = ["status", "assigned_engineer_id", "actual_end_date", "is_approved_by_user_master", "is_approved_by_super_admin"]
    stored = tickets.select(
        F.col("id").alias("ticket_id"), F.lit(0).alias("version"), F.lit(None).cast("bigint").alias("seq"), *state,
        F.col("created_at").alias("valid_from"),
    )
    changes = apply_ticket_commands(ticket_commands, users, tickets).added["versions"]
    changes = changes.select("ticket_id", "seq", "ts", *[F.col(c).alias(s) for c, s in zip(STATE_COLUMNS, state)])
    changes = positions(changes, "ticket_id", [F.col("seq").asc()], slice_by=F.col("seq"), name="version")
    changes = running_max(changes, "ticket_id", "seq", "ts", "_latest")
    changes = changes.join(tickets.select(F.col("id").alias("ticket_id"), "created_at"), "ticket_id")
    changes = materialize(
        changes.select("ticket_id", "version", "seq", *state, F.greatest("created_at", "_latest").alias("valid_from")), "ticket-versions"
    )
    ends = changes.select("ticket_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return stored.unionByName(changes).join(ends, ["ticket_id", "version"], "left")


def updated_tickets(tickets: DataFrame, last: DataFrame) -> DataFrame:
    """Tickets with the final state of each changed ticket (``last``: ticket_id, _last struct)."""
    j = tickets.join(last.withColumnRenamed("ticket_id", "_tid"), tickets["id"] == F.col("_tid"), "left")
    hit = F.col("_tid").isNotNull()
    replace = {
        "status": "status_after",
        "assigned_engineer_id": "engineer_after",
        "actual_end_date": "end_date_after",
        "is_approved_by_user_master": "approved_by_master_after",
        "is_approved_by_super_admin": "approved_by_admin_after",
        "updated_at": "ts",
    }
    return j.select(
        *[
            F.when(hit, F.col(f"_last.{replace[c]}")).otherwise(tickets[c]).alias(c) if c in replace else tickets[c]
            for c in schemas.TICKETS.fieldNames()
        ]
    )


def final_ticket_state(applied: Applied, ticket_commands_touched: DataFrame | None = None) -> DataFrame:
    """Per ticket with an accepted command: its state after the log."""
    t = applied.tables["tickets"]
    touched = applied.outcomes.filter(F.col("outcome") == "ok").select(F.col("ticket_id").alias("id")).distinct()
    return t.join(touched, "id", "left_semi").select(
        F.col("id").alias("ticket_id"), "status", "assigned_engineer_id", "actual_end_date", "is_approved_by_user_master",
        "is_approved_by_super_admin", "updated_at",
    )


def _suffixes(tickets: DataFrame, prefix: str) -> DataFrame:
    """Highest numeric suffix per project code among existing ticket numbers.

    A number ``{prefix}-{code}-{digits}`` splits at its last hyphen, because the suffix
    holds only digits; codes may themselves contain hyphens.
    """
    pattern = r"^\Q" + prefix + r"-\E(.*)-([0-9]+)$"
    parsed = tickets.select(
        F.regexp_extract("ticket_number", pattern, 1).alias("code"),
        F.regexp_extract("ticket_number", pattern, 2).alias("digits"),
    ).filter(F.col("digits") != "")
    return parsed.groupBy("code").agg(F.max(F.col("digits").try_cast("bigint")).alias("_top"))


def number_state(tickets: DataFrame, prefix: str = "BITM") -> DataFrame:
    """Highest numeric suffix per project code (columns code, _top): the state numbering
    continues from. A stream keeps it between batches instead of re-reading all tickets."""
    return _suffixes(tickets, prefix)


def _number(requests: DataFrame, projects: DataFrame, tickets: DataFrame, prefix: str, top: DataFrame | None = None) -> DataFrame:
    """Adds ticket_number to requests of existing projects, numbering each project's
    requests in seq order after its highest existing suffix."""
    codes = projects.select(F.col("id").alias("project_id"), F.col("code").alias("_code"))
    r = requests.join(codes, "project_id", "inner")
    top = (top if top is not None else _suffixes(tickets, prefix)).withColumnRenamed("code", "_code")
    r = r.join(top, "_code", "left")
    r = positions(r, "project_id", [F.col("seq").asc()], slice_by=F.col("seq"), name="_pos")
    n = F.coalesce(F.col("_top"), F.lit(0)) + F.col("_pos")
    # %04d pads to four digits and never truncates (9999 is followed by 10000), unlike lpad.
    number = F.concat(F.lit(prefix + "-"), F.col("_code"), F.lit("-"), F.format_string("%04d", n))
    return r.withColumn("ticket_number", number).drop("_code", "_top", "_pos")


def number_tickets(new_tickets: DataFrame, projects: DataFrame, tickets: DataFrame, prefix: str = "BITM") -> DataFrame:
    """Next ticket number for each creation request of an existing project, other checks aside."""
    r = distinct_commands(new_tickets)
    return _number(r, projects, tickets, prefix).select("seq", "project_id", "ticket_number")


def create_tickets(
    new_tickets: DataFrame,
    users: DataFrame,
    projects: DataFrame,
    tickets: DataFrame,
    prefix: str = "BITM",
    numbers: DataFrame | None = None,
    top_id: DataFrame | None = None,
) -> Applied:
    """Validate creation requests, number the accepted ones and append them.

    Checked in order: unknown_actor, not_found (project), forbidden (role user not owning
    the project), invalid (missing title, issue type, severity or description, or a value
    over its length limit), else ok. Rejected requests use up no number.

    ``numbers`` (code, _top) and ``top_id`` (one row, column id) stand in for scanning
    ``tickets`` when a caller already keeps them; the appended rows are also returned on
    their own as ``added["tickets"]``.
    """
    r = with_actor(distinct_commands(new_tickets), users)
    owners = projects.select(F.col("id").alias("project_id"), F.col("owner_id").alias("_owner"), F.lit(True).alias("_pfound"))
    r = r.join(owners, "project_id", "left")
    missing = F.col("title").isNull() | F.col("issue_type").isNull() | F.col("severity").isNull() | F.col("description").isNull()
    long_ = None
    for col, limit in NEW_TICKET_LIMITS.items():
        long_ = too_long(col, limit) if long_ is None else long_ | too_long(col, limit)
    r = r.withColumn(
        "outcome",
        first_failure(
            [
                (~F.col("actor_known"), "unknown_actor"),
                (~C.is_true("_pfound"), "not_found"),
                (C.eq("actor_role", C.USER) & ~C.eq("_owner", F.col("actor_id")), "forbidden"),
                (missing | long_, "invalid"),
            ]
        ),
    )
    # Both are stored once: outcomes and new rows read them instead of judging and numbering again.
    r = materialize(r, "ticket-requests")
    accepted = materialize(_number(r.filter(F.col("outcome") == "ok"), projects, tickets, prefix, numbers), "numbered-requests")
    accepted = accepted.withColumn("ticket_id", new_ids(accepted, top_id if top_id is not None else tickets))
    outcomes = r.select("seq", "outcome").join(accepted.select("seq", "ticket_number", "ticket_id"), "seq", "left")
    rows = accepted.select(
        F.col("ticket_id").alias("id"), "ticket_number", "project_id", F.col("actor_id").alias("creator_id"),
        F.lit(None).cast("bigint").alias("assigned_engineer_id"), "title", "issue_type", "severity", "description",
        "product_name", "product_version", "os_info", "fix_level", F.lit("new").alias("status"),
        F.to_date("ts").alias("created_date"), "requested_end_date", F.lit(None).cast("date").alias("actual_end_date"),
        F.lit(False).alias("is_approved_by_user_master"), F.lit(False).alias("is_approved_by_super_admin"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    return Applied(
        outcomes.select("seq", "outcome", "ticket_number", "ticket_id"),
        {"tickets": tickets.unionByName(rows)},
        {"tickets": rows},
    )
