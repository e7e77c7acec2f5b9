"""Small hand-built tables for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from deskspark.functions.ranking import SLICE_ROWS
from deskspark.operators import (
    access,
    account_changes,
    attachments,
    dashboards,
    desk_changes,
    listings,
    notification_changes,
    ticket_changes,
)
from deskspark.sources import schemas, snapshot
from deskspark.sources.tables import load_tables, read_table

D = dt.date
T = dt.datetime


def make(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def cmd(seq, op, actor, **payload):
    row = {"seq": seq, "ts": T(2025, 1, 1, 12, 0, seq % 60), "actor_id": actor, "op": op}
    row.update(payload)
    return row


def test_numbering_continues_and_never_truncates(spark):
    projects = make(spark, schemas.PROJECTS, [{"id": 1, "code": "AB", "owner_id": 9}, {"id": 2, "code": "A-1", "owner_id": 9}, {"id": 3, "code": "A", "owner_id": 9}])
    tickets = make(spark, schemas.TICKETS, [
        {"id": 10, "ticket_number": "BITM-AB-0001", "project_id": 1},
        {"id": 11, "ticket_number": "BITM-A-1-9999", "project_id": 2},
        {"id": 12, "ticket_number": "BITM-AB-x12", "project_id": 1},
    ])
    reqs = make(spark, schemas.NEW_TICKETS, [
        {"seq": 1, "ts": T(2025, 1, 1), "actor_id": 9, "project_id": 1},
        {"seq": 2, "ts": T(2025, 1, 1), "actor_id": 9, "project_id": 2},
        {"seq": 3, "ts": T(2025, 1, 1), "actor_id": 9, "project_id": 1},
        {"seq": 3, "ts": T(2025, 1, 1), "actor_id": 9, "project_id": 1},
        {"seq": 4, "ts": T(2025, 1, 1), "actor_id": 9, "project_id": 3},
        {"seq": 5, "ts": T(2025, 1, 1), "actor_id": 9, "project_id": 77},
    ])
    got = {r["seq"]: r["ticket_number"] for r in ticket_changes.number_tickets(reqs, projects, tickets).collect()}
    # "BITM-A-1-9999" belongs to code A-1, not to code A.
    assert got == {1: "BITM-AB-0002", 2: "BITM-A-1-10000", 3: "BITM-AB-0003", 4: "BITM-A-0001"}


def test_upcoming_has_no_lower_bound(spark):
    as_of = D(2025, 6, 1)
    users = make(spark, schemas.USERS, [{"id": 1, "role": "user", "username": "u"}])
    projects = make(spark, schemas.PROJECTS, [{"id": 5, "name": "p", "owner_id": 1}])
    base = {"project_id": 5, "creator_id": 1, "status": "new"}
    tickets = make(spark, schemas.TICKETS, [
        {**base, "id": 1, "requested_end_date": as_of - dt.timedelta(days=100)},
        {**base, "id": 2, "requested_end_date": as_of + dt.timedelta(days=7)},
        {**base, "id": 3, "requested_end_date": as_of + dt.timedelta(days=8)},
        {**base, "id": 4},
        {**base, "id": 5, "requested_end_date": as_of, "status": None},
    ])
    out = dashboards.upcoming_tickets(tickets, projects, users, as_of).filter(F.col("viewer_role") == "user").collect()
    assert [r["ticket_id"] for r in sorted(out, key=lambda r: r["rank"])] == [1, 2]


def test_dangling_ticket_hides_project_name(spark):
    notes = make(spark, schemas.NOTIFICATIONS, [
        {"id": 1, "user_id": 7, "ticket_id": 99, "project_id": 5, "created_at": T(2025, 1, 1)},
        {"id": 1, "user_id": 7, "ticket_id": 99, "project_id": 5, "created_at": T(2025, 1, 1)},
        {"id": 2, "user_id": 7, "project_id": 5, "created_at": T(2025, 1, 2)},
    ])
    projects = make(spark, schemas.PROJECTS, [{"id": 5, "name": "p5"}])
    out = {r["id"]: r["related_item_name"] for r in listings.notification_feed(notes, empty(spark, schemas.TICKETS), projects).collect()}
    assert out == {1: None, 2: "p5"}


def test_feed_gives_a_row_for_every_project_and_ticket_that_share_an_id(spark):
    named = [(9, 5), (None, 5), (9, None), (99, 5), (None, None)]
    notes = make(spark, schemas.NOTIFICATIONS, [
        {"id": i, "user_id": 7, "ticket_id": t, "project_id": p, "created_at": None if i == 4 else T(2025, 1, 9 - i)} for i, (t, p) in enumerate(named)
    ] * 2 + [{"id": 8, "ticket_id": 9}])
    tickets = make(spark, schemas.TICKETS, [{"id": 9, "ticket_number": "A"}, {"id": 9, "ticket_number": "B"}, {"ticket_number": "C"}])
    projects = make(spark, schemas.PROJECTS, [{"id": 5, "name": "p"}, {"id": 5, "name": None}, {"name": "r"}])
    out = [(r["rank"], r["id"], r["related_item_name"]) for r in listings.notification_feed(notes, tickets, projects).collect()]
    want = {0: ["A", "A", "B", "B"], 1: ["p", None], 2: ["A", "B"], 3: [None, None], 4: [None]}
    assert sorted(out, key=str) == sorted([(i + 1, i, name) for i, names in want.items() for name in names], key=str)


def test_very_many_copies_are_one_notification(spark):
    one = make(spark, schemas.NOTIFICATIONS, [{"id": 1, "user_id": 7, "message": "again", "created_at": T(2025, 1, 1)}])
    older = make(spark, schemas.NOTIFICATIONS, [{"id": i, "user_id": 7, "message": "older", "created_at": T(2024, 1, i)} for i in (2, 3, 4)])
    notes = one.crossJoin(spark.range(SLICE_ROWS + 1).select()).unionByName(older)
    out = listings.notification_feed(notes, empty(spark, schemas.TICKETS), empty(spark, schemas.PROJECTS), k=3).collect()
    assert sorted((r["rank"], r["id"]) for r in out) == [(1, 1), (2, 4), (3, 3)]


def test_status_checked_against_assignee_in_force(spark):
    users = make(spark, schemas.USERS, [
        {"id": 1, "role": "super_admin"}, {"id": 11, "role": "engineer"}, {"id": 12, "role": "engineer"},
    ])
    tickets = make(spark, schemas.TICKETS, [{"id": 100, "status": "new", "actual_end_date": None}])
    log = make(spark, schemas.TICKET_COMMANDS, [
        cmd(1, "assign", 1, ticket_id=100, engineer_id=11),
        cmd(2, "status", 11, ticket_id=100, status="complete"),
        cmd(3, "assign", 1, ticket_id=100, engineer_id=12),
        cmd(4, "status", 11, ticket_id=100, status="closed"),
        cmd(5, "status", 12, ticket_id=100, status=None),
    ])
    applied = ticket_changes.apply_ticket_commands(log, users, tickets)
    out = {r["seq"]: r for r in applied.outcomes.collect()}
    assert [out[s]["outcome"] for s in range(1, 6)] == ["ok", "ok", "ok", "forbidden", "ok"]
    assert (out[3]["status_after"], out[3]["engineer_after"], out[3]["end_date_after"]) == ("assigned", 12, D(2025, 1, 1))
    final = applied.tables["tickets"].collect()[0]
    # An explicit NULL status is a value, and the end date is never cleared.
    assert (final["status"], final["assigned_engineer_id"], final["actual_end_date"]) == (None, 12, D(2025, 1, 1))


def test_unassigned_ticket_denies_everyone_but_admin(spark):
    users = make(spark, schemas.USERS, [{"id": 2, "role": "engineer"}])
    tickets = make(spark, schemas.TICKETS, [{"id": 100, "status": "new"}])
    log = make(spark, schemas.TICKET_COMMANDS, [cmd(1, "status", 2, ticket_id=100, status="in_progress")])
    assert ticket_changes.apply_ticket_commands(log, users, tickets).outcomes.collect()[0]["outcome"] == "forbidden"


def test_project_update_stores_null_but_user_patch_keeps_value(spark):
    users = make(spark, schemas.USERS, [
        {"id": 1, "role": "super_admin", "username": "a", "email": "a@x"},
        {"id": 2, "role": "user", "username": "b", "email": "b@x", "user_master_id": 9, "level": 1},
    ])
    projects = make(spark, schemas.PROJECTS, [{"id": 5, "name": "old", "description": "d", "owner_id": 1, "code": "C"}])
    log = make(spark, schemas.DESK_COMMANDS, [
        cmd(1, "update_project", 1, target_id=5, project={"name": "new", "description": None, "code": None, "status": None}),
        cmd(2, "patch_user", 1, target_id=2, account={"username": None, "email": None, "role": None, "level": 3,
                                                       "user_master_username": None, "user_master_id": None, "verification_token": None}),
    ])
    p = desk_changes.update_projects(log, users, projects).tables["projects"].collect()[0]
    assert (p["name"], p["description"]) == ("new", None)
    u = {r["id"]: r for r in account_changes.patch_users(log, users).tables["users"].collect()}[2]
    assert (u["username"], u["level"], u["user_master_id"]) == ("b", 3, 9)


def test_rename_frees_a_name_for_a_later_command(spark):
    users = make(spark, schemas.USERS, [
        {"id": 1, "username": "kim", "email": "k@x"}, {"id": 2, "username": "lee", "email": "l@x"},
        {"id": 3, "username": "Kim", "email": "K@x"},
    ])
    def acct(name):
        return {"username": name, "email": None, "role": None, "level": None, "user_master_username": None,
                "user_master_id": None, "verification_token": None}

    log = make(spark, schemas.DESK_COMMANDS, [
        cmd(1, "patch_profile", 2, account=acct("kim")),
        cmd(2, "patch_profile", 1, account=acct("park")),
        cmd(3, "patch_profile", 2, account=acct("kim")),
        cmd(4, "patch_profile", 3, account=acct("lee")),
    ])
    out = {r["seq"]: r["outcome"] for r in account_changes.patch_profiles(log, users).outcomes.collect()}
    assert out == {1: "duplicate", 2: "ok", 3: "ok", 4: "ok"}


def test_a_name_shared_by_two_accounts_stays_taken_until_both_leave_it(spark):
    users = make(spark, schemas.USERS, [{"id": i, "username": n, "email": f"{i}@x"} for i, n in enumerate(["kim", "kim", "lee"], 1)])

    def rename(seq, actor, name):
        return cmd(seq, "patch_profile", actor, account={"username": name, "email": None, "role": None, "level": None,
                                                         "user_master_username": None, "user_master_id": None, "verification_token": None})

    log = make(spark, schemas.DESK_COMMANDS, [
        rename(1, 1, "kim"), rename(2, 1, "park"), rename(3, 3, "kim"), rename(4, 2, "kim"), rename(5, 2, "choi"), rename(6, 3, "kim"),
    ])
    out = {r["seq"]: r["outcome"] for r in account_changes.patch_profiles(log, users).outcomes.collect()}
    assert out == {1: "duplicate", 2: "ok", 3: "duplicate", 4: "ok", 5: "ok", 6: "ok"}


def test_same_code_twice_first_invalid_second_accepted(spark):
    users = make(spark, schemas.USERS, [{"id": 1, "role": "user"}])
    log = make(spark, schemas.DESK_COMMANDS, [
        cmd(1, "create_project", 1, project={"name": None, "description": None, "code": "X", "status": None}),
        cmd(2, "create_project", 1, project={"name": "ok", "description": None, "code": "X", "status": None}),
        cmd(3, "create_project", 1, project={"name": "again", "description": None, "code": "X", "status": None}),
    ])
    out = {r["seq"]: r["outcome"] for r in desk_changes.create_projects(log, users, empty(spark, schemas.PROJECTS)).outcomes.collect()}
    assert out == {1: "invalid", 2: "ok", 3: "duplicate"}


def test_deleting_a_master_keeps_members_dangling(spark):
    users = make(spark, schemas.USERS, [
        {"id": 1, "role": "super_admin"}, {"id": 2, "role": "user_master"}, {"id": 3, "role": "user", "user_master_id": 2},
    ])
    products = make(spark, schemas.PRODUCT_INFO, [{"id": 7, "user_master_id": 2}, {"id": 8, "user_master_id": 2}])
    log = make(spark, schemas.DESK_COMMANDS, [cmd(1, "delete_user", 1, target_id=2), cmd(2, "delete_user", 1, target_id=2)])
    applied = account_changes.delete_users(
        log, users, empty(spark, schemas.PROJECTS), empty(spark, schemas.TICKETS), empty(spark, schemas.COMMENTS), products
    )
    out = {r["seq"]: (r["outcome"], r["products_removed"]) for r in applied.outcomes.collect()}
    assert out == {1: ("ok", 2), 2: ("not_found", 0)}
    left = {r["id"]: r["user_master_id"] for r in applied.tables["users"].collect()}
    assert left == {1: None, 3: 2}
    assert applied.tables["product_info"].count() == 0


def test_mark_read_restamps_but_mark_all_keeps(spark):
    users = make(spark, schemas.USERS, [{"id": 7}])
    earlier = T(2024, 1, 1)
    notes = make(spark, schemas.NOTIFICATIONS, [{"id": 1, "user_id": 7, "is_read": True, "read_at": earlier}])
    log = make(spark, schemas.DESK_COMMANDS, [cmd(1, "mark_read", 7, target_id=1), cmd(2, "mark_all_read", 7)])
    one = notification_changes.mark_read(log, users, notes).tables["notifications"].collect()[0]
    assert one["read_at"] == T(2025, 1, 1, 12, 0, 1)
    every = notification_changes.mark_all_read(log, users, notes)
    assert every.tables["notifications"].collect()[0]["read_at"] == earlier
    assert every.outcomes.collect()[0]["marked"] == 0


def test_deleted_admin_deletes_no_one(spark):
    users = make(spark, schemas.USERS, [{"id": i, "role": "super_admin"} for i in (1, 2)] + [{"id": 3, "role": "user"}, {"id": 4, "role": "user"}])
    log = make(spark, schemas.DESK_COMMANDS, [cmd(1, "delete_user", 1, target_id=2), cmd(2, "delete_user", 2, target_id=3), cmd(3, "delete_user", 1, target_id=4), cmd(4, "delete_user", 1, target_id=4)])
    none = [empty(spark, s) for s in (schemas.PROJECTS, schemas.TICKETS, schemas.COMMENTS, schemas.PRODUCT_INFO)]
    applied = account_changes.delete_users(log, users, *none)
    assert {r["seq"]: r["outcome"] for r in applied.outcomes.collect()} == {1: "ok", 2: "unknown_actor", 3: "ok", 4: "not_found"}
    assert {r["id"] for r in applied.tables["users"].collect()} == {1, 3}


def test_demoted_admin_edits_no_more(spark):
    users = make(spark, schemas.USERS, [{"id": i, "username": f"u{i}", "email": f"e{i}", "role": "super_admin" if i < 3 else "user"} for i in (1, 2, 3)])
    log = make(spark, schemas.DESK_COMMANDS, [
        cmd(1, "patch_user", 3, target_id=1, account={"level": 5}), cmd(2, "patch_user", 1, target_id=2, account={"role": "user"}),
        cmd(3, "patch_user", 2, target_id=3, account={"level": 4}), cmd(4, "patch_user", 1, target_id=3, account={"role": "super_admin"}),
        cmd(5, "patch_user", 3, target_id=2, account={"level": 7}),
    ])
    got = {r["seq"]: r["outcome"] for r in account_changes.patch_users(log, users).outcomes.collect()}
    assert got == {1: "forbidden", 2: "ok", 3: "forbidden", 4: "ok", 5: "ok"}


def test_visible_projects_and_products(spark):
    users = make(spark, schemas.USERS, [{"id": 1, "role": "user"}, {"id": 2, "role": "engineer"}, {"id": 3, "role": "Engineer"}])
    projects = make(spark, schemas.PROJECTS, [{"id": 10 + i, "owner_id": i} for i in (1, 2, 3, 4)] + [{"id": 20}])
    products = make(spark, schemas.PRODUCT_INFO, [{"id": 10 + i, "user_master_id": i} for i in (1, 2, 3, 4)] + [{"id": 20}])
    assert sorted(map(tuple, access.visible_rows("projects", users, projects=projects).collect())) == [(1, 11), (3, 13)]
    assert sorted(map(tuple, access.visible_rows("product_info", users, product_info=products).collect())) == [(1, 11), (3, 13)]


def test_expiring_products_count_the_customers_open_tickets(spark):
    as_of = D(2025, 6, 1)
    users = make(spark, schemas.USERS, [{"id": 1, "username": "m", "email": "m@x"}, {"id": 2, "user_master_id": 1}, {"id": 3, "user_master_id": 9}])
    projects = make(spark, schemas.PROJECTS, [{"id": 5, "owner_id": 2}, {"id": 6, "owner_id": 3}])
    tickets = make(spark, schemas.TICKETS, [
        {"id": i, "project_id": p, "product_name": n, "status": s}
        for i, (p, n, s) in enumerate([(5, " db ", "new"), (5, "DB", "Closed"), (5, "DB", "closed"), (5, "DB", None), (6, "db", "new"), (5, "web", "new")])
    ])
    products = make(spark, schemas.PRODUCT_INFO, [
        {"id": 1, "user_master_id": 1, "product_name": "Db", "eos_date": D(2025, 7, 1)},
        {"id": 2, "user_master_id": 1, "product_name": "db ", "eos_date": D(2020, 1, 1)},
        {"id": 3, "user_master_id": 1, "product_name": "db", "eos_date": D(2025, 7, 2)}, {"id": 4, "eos_date": D(2025, 6, 1)}, {"id": 5},
    ])
    got = listings.expiring_products(products, users, projects, tickets, as_of).collect()
    assert [(r["id"], r["master_name"], r["days_left"], r["open_tickets"]) for r in got] == [(2, "m", -1978, 2), (4, None, 0, 0), (1, "m", 30, 2)]


def test_last_extension_is_kept(spark):
    uploads = make(spark, schemas.UPLOADS, [
        {"request_id": i, "seq": i, "originalname": n, "mimetype": "application/pdf", "size": 5, "uploaded_at": T(2025, 1, 1)}
        for i, n in enumerate(["report..pdf", "a.b.pdf", ".profile", "plain"])
    ])
    got = {r["originalname"]: r["filename"] for r in attachments.attachment_manifest(uploads).collect()}
    assert got["report..pdf"].endswith("-0.pdf") and got["a.b.pdf"].endswith("-1.pdf")
    assert got[".profile"].endswith("-2") and got["plain"].endswith("-3")


def test_changed_tables_load_again(spark, sf001, tmp_path):
    d = load_tables(spark, sf001)
    applied = account_changes.delete_users(d.desk_commands, d.users, d.projects, d.tickets, d.comments, d.product_info)
    applied.tables |= notification_changes.clear_notifications(d.desk_commands, d.users, d.notifications).tables
    applied.tables["tickets"] = d.tickets
    snapshot.write_tables(applied.tables, str(tmp_path))
    for name, df in applied.tables.items():
        assert read_table(spark, str(tmp_path), name, check=True).count() == df.count()
    months = [p for p in (tmp_path / "tickets.parquet").iterdir() if p.name.startswith("created_month=")]
    assert all(len(list(m.glob("*.parquet"))) == 1 for m in months)
