"""Purpose-built access and integrity jobs equal naive models on small and odd tables."""

import pytest

from deskspark.operators import access
from deskspark.plans import jobs
from tests import models_access
from tests.models import rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_cascade_delete(spark, root):
    got = {(r["table_name"], r["id"], r["effect"]) for r in jobs.cascade_delete(spark, root).collect()}
    rows = jobs.cascade_delete(spark, root).count()
    assert got == models_access.cascade(root)
    assert rows == len(got)


def test_authorize_requests(spark, root):
    got = {r["seq"]: r["outcome"] for r in jobs.authorize_requests(spark, root).collect()}
    assert got == models_access.authorize(root)


def test_thread_changes(spark):
    users = spark.createDataFrame([(1, "super_admin"), (2, "user"), (3, "engineer")], "id bigint, role string")
    tickets = spark.createDataFrame([(10, 2, 3), (11, 2, None), (12, 2, 3)], "id bigint, creator_id bigint, assigned_engineer_id bigint")
    comments = spark.createDataFrame([(1, 10, 2), (2, 10, 2), (3, 11, 2), (4, 11, 3)], "id bigint, ticket_id bigint, author_id bigint")
    projects = spark.createDataFrame([], "id bigint, owner_id bigint")
    products = spark.createDataFrame([], "id bigint, user_master_id bigint")
    # Requests made up for the test: actor, action, ticket of the thread, outcome.
    asked = [
        (2, "update", 10, "ok"), (2, "delete", 10, "ok"), (3, "update", 10, "forbidden"), (1, "update", 10, "forbidden"),
        (1, "delete", 10, "ok"), (2, "delete", 11, "forbidden"), (1, "delete", 11, "ok"), (2, "update", 12, "forbidden"),
        (2, "update", 99, "not_found"), (9, "delete", 10, "unknown_actor"), (3, "read", 12, "ok"),
    ]
    log = [(i, actor, "comments", action, target) for i, (actor, action, target, _) in enumerate(asked)]
    log = spark.createDataFrame(log, "seq bigint, actor_id bigint, resource string, action string, target_id bigint")
    got = access.authorize_requests(log, users, tickets, projects, products, comments).orderBy("seq").collect()
    assert [r["outcome"] for r in got] == [x[3] for x in asked]


def test_check_constraints_covers_table_checks(spark, root):
    every = {(r["table_name"], r["id"], r["column"], r["rule"]) for r in jobs.check_constraints(spark, root).collect()}
    tickets = {("tickets", r["id"], r["column"], r["rule"]) for r in jobs.check_ticket_constraints(spark, root).collect()}
    users = {("users", r["id"], r["column"], r["rule"]) for r in jobs.check_account_constraints(spark, root).collect()}
    assert tickets <= every and users <= every


def test_role_dashboard_panels_follow_role(spark, root):
    out = jobs.role_dashboard(spark, root).collect()
    panels = {"user": "user_panel", "engineer": "engineer_panel", "user_master": "master_panel", "super_admin": "admin_panel"}
    for r in out:
        filled = {p for p in panels.values() if r[p] is not None}
        assert filled == ({panels[r["role"]]} if r["role"] in panels else set())
    users = {r["user_id"] for r in out}
    assert len(users) == len(out)


def test_role_dashboard_counts(spark, sf001):
    projects = {p["id"] for p in rows(sf001, "projects")}
    tickets = rows(sf001, "tickets")
    for r in jobs.role_dashboard(spark, sf001).collect():
        me = r["user_id"]
        if r["user_panel"]:
            mine = [t for t in tickets if t["creator_id"] == me and t["project_id"] in projects]
            assert r["user_panel"]["project_count"] == sum(p["owner_id"] == me for p in rows(sf001, "projects"))
            assert sum(x["count"] for x in r["user_panel"]["status_counts"]) == len(mine)
            assert len(r["user_panel"]["recent_tickets"]) == min(5, len(mine))
        if r["engineer_panel"]:
            mine = [t for t in tickets if t["assigned_engineer_id"] == me]
            assert sum(x["count"] for x in r["engineer_panel"]["status_counts"]) == len(mine)
            assert sum(x["ticket_count"] for x in r["engineer_panel"]["project_load"]) == len(mine)


def test_admins_see_the_workload_of_all_engineers(spark, root):
    want = [tuple(r) for r in jobs.engineer_workload(spark, root).collect()]
    panels = [r["admin_panel"] for r in jobs.role_dashboard(spark, root).collect() if r["admin_panel"]]
    assert panels and all([tuple(w) for w in p["engineer_workload"]] == want for p in panels)
