"""Change-log operators equal a naive sequential replay of the same log."""

import pytest

from deskspark.operators import account_changes, desk_changes, notification_changes, ticket_changes
from deskspark.sources.tables import load_tables
from tests import models

FOLDERS = ["sf001", "odd", "sf01"]


def _by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module", params=FOLDERS)
def root(request):
    return request.getfixturevalue(request.param)


def test_replay_ticket_commands(spark, root):
    want, final = models.replay_tickets(root)
    d = load_tables(spark, root)
    applied = ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets)
    got = _by_seq(applied.outcomes, ticket_changes.OUTCOME_COLUMNS[1:])
    assert got == want
    new = {r["id"]: r.asDict() for r in applied.tables["tickets"].collect()}
    assert new.keys() == final.keys()
    for tid, row in final.items():
        assert new[tid] == row, tid


@pytest.mark.parametrize("op", ["status", "assign", "approve"])
def test_single_op_ticket_logs(spark, root, op):
    want, _ = models.replay_tickets(root, ops=(op,))
    d = load_tables(spark, root)
    applied = ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets, ops=(op,))
    assert _by_seq(applied.outcomes, ticket_changes.OUTCOME_COLUMNS[1:]) == want


def test_ticket_history(spark, root):
    outcomes, final = models.replay_tickets(root)
    times = {c["seq"]: c["ts"] for c in models.commands(root, "ticket_commands")}
    want = {t["id"]: [(None, *(t[c] for c in models.TICKET_STATE), t["created_at"])] for t in models.rows(root, "tickets")}
    for seq, (ticket, label, *state) in sorted(outcomes.items()):
        if label == "ok":
            since = max((x for x in (times[seq], want[ticket][-1][-1]) if x is not None), default=None)
            want[ticket].append((seq, *state, since))
    d = load_tables(spark, root)
    got = {}
    history = ticket_changes.ticket_history(d.ticket_commands, d.users, d.tickets)
    for r in sorted(history.collect(), key=lambda r: (r["ticket_id"], r["version"])):
        versions = got.setdefault(r["ticket_id"], [])
        assert r["version"] == len(versions)
        versions.append((r["seq"], *(r[c] for c in models.TICKET_STATE), r["valid_from"]))
        after = want[r["ticket_id"]][r["version"] + 1 :]
        assert r["valid_to"] == (after[0][-1] if after else None)
    assert got == want


def test_create_tickets(spark, root):
    want = models.create_tickets(root)
    d = load_tables(spark, root)
    applied = ticket_changes.create_tickets(d.new_tickets, d.users, d.projects, d.tickets)
    assert _by_seq(applied.outcomes, ["outcome", "ticket_number"]) == want
    ids = [r["ticket_id"] for r in applied.outcomes.collect() if r["ticket_id"] is not None]
    assert len(ids) == len(set(ids))
    numbers = [r["ticket_number"] for r in applied.tables["tickets"].select("ticket_number").collect()]
    assert len(numbers) == len(set(numbers))


def test_project_logs(spark, root):
    want = models.projects_log(root)
    d = load_tables(spark, root)
    got = {}
    got.update(_by_seq(desk_changes.create_projects(d.desk_commands, d.users, d.projects).outcomes, ["outcome"]))
    got.update(_by_seq(desk_changes.update_projects(d.desk_commands, d.users, d.projects).outcomes, ["outcome", "name"]))
    got.update(_by_seq(desk_changes.delete_projects(d.desk_commands, d.users, d.projects, d.tickets).outcomes, ["outcome"]))
    got = {k: v[0] if len(v) == 1 else v for k, v in got.items()}
    assert got == want


def test_comment_logs(spark, root):
    want = models.comments_log(root)
    d = load_tables(spark, root)
    got = {}
    got.update(_by_seq(desk_changes.add_comments(d.desk_commands, d.users, d.tickets, d.comments).outcomes, ["outcome", "attachment_path"]))
    got.update({k: v[0] for k, v in _by_seq(desk_changes.edit_comments(d.desk_commands, d.users, d.comments).outcomes, ["outcome"]).items()})
    got.update({k: v[0] for k, v in _by_seq(desk_changes.delete_comments(d.desk_commands, d.users, d.comments).outcomes, ["outcome"]).items()})
    assert got == want


def test_product_logs(spark, root):
    want = models.products_log(root)
    d = load_tables(spark, root)
    got = {}
    got.update(_by_seq(desk_changes.create_products(d.desk_commands, d.users, d.product_info).outcomes, ["outcome", "monitoring_solution"]))
    got.update({k: v[0] for k, v in _by_seq(desk_changes.update_products(d.desk_commands, d.users, d.product_info).outcomes, ["outcome"]).items()})
    got.update({k: v[0] for k, v in _by_seq(desk_changes.delete_products(d.desk_commands, d.users, d.product_info).outcomes, ["outcome"]).items()})
    assert got == want


def test_account_logs(spark, root):
    want = models.accounts_log(root)
    d = load_tables(spark, root)
    got = {}
    got.update(_by_seq(account_changes.register_users(d.desk_commands, d.users).outcomes, ["outcome", "role", "level", "user_master_id"]))
    got.update(_by_seq(account_changes.verify_users(d.desk_commands, d.users).outcomes, ["outcome", "user_id"]))
    got.update({k: v[0] for k, v in _by_seq(account_changes.approve_masters(d.desk_commands, d.users).outcomes, ["outcome"]).items()})
    got.update({k: v[0] for k, v in _by_seq(account_changes.approve_members(d.desk_commands, d.users).outcomes, ["outcome"]).items()})
    got.update(_by_seq(account_changes.patch_profiles(d.desk_commands, d.users).outcomes, ["outcome", "username", "email"]))
    got.update(
        _by_seq(
            account_changes.patch_users(d.desk_commands, d.users).outcomes,
            ["outcome", "username", "email", "role", "level", "user_master_id"],
        )
    )
    deleted = account_changes.delete_users(d.desk_commands, d.users, d.projects, d.tickets, d.comments, d.product_info)
    got.update(_by_seq(deleted.outcomes, ["outcome", "products_removed"]))
    assert got == want


def test_notification_logs(spark, root):
    want = models.notifications_log(root)
    d = load_tables(spark, root)
    got = {}
    got.update(_by_seq(notification_changes.mark_read(d.desk_commands, d.users, d.notifications).outcomes, ["outcome", "read_at"]))
    got.update(_by_seq(notification_changes.mark_all_read(d.desk_commands, d.users, d.notifications).outcomes, ["outcome", "marked"]))
    got.update({k: v[0] for k, v in _by_seq(notification_changes.delete_notifications(d.desk_commands, d.users, d.notifications).outcomes, ["outcome"]).items()})
    got.update(_by_seq(notification_changes.clear_notifications(d.desk_commands, d.users, d.notifications).outcomes, ["outcome", "removed"]))
    assert got == want
