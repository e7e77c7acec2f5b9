"""Naive models of the table-wide access and integrity rules, for tests."""

from __future__ import annotations

from tests.models import ADMIN, ENGINEER, rows


def cascade(root: str) -> set[tuple[str, int, str]]:
    users = {u["id"] for u in rows(root, "users")}
    named = {c["target_id"] for c in rows(root, "desk_commands") if c["op"] == "delete_user"} & users
    projects = {p["id"] for p in rows(root, "projects") if p["owner_id"] in named}
    tickets_all = rows(root, "tickets")
    tickets = {t["id"] for t in tickets_all if t["creator_id"] in named or t["project_id"] in projects}
    comments = {c["id"] for c in rows(root, "comments") if c["author_id"] in named or c["ticket_id"] in tickets}
    products = {p["id"] for p in rows(root, "product_info") if p["user_master_id"] in named}
    cleared = {t["id"] for t in tickets_all if t["assigned_engineer_id"] in named and t["id"] not in tickets}
    out = {("users", i, "deleted") for i in named}
    out |= {("projects", i, "deleted") for i in projects}
    out |= {("tickets", i, "deleted") for i in tickets}
    out |= {("comments", i, "deleted") for i in comments}
    out |= {("product_info", i, "deleted") for i in products}
    out |= {("tickets", i, "cleared") for i in cleared}
    return out


def authorize(root: str) -> dict[int, str]:
    users = {u["id"]: u for u in rows(root, "users")}
    tickets = {t["id"]: t for t in rows(root, "tickets")}
    projects = {p["id"]: p for p in rows(root, "projects")}
    products = {p["id"]: p for p in rows(root, "product_info")}
    authors: dict[int, set[int]] = {}
    for c in rows(root, "comments"):
        authors.setdefault(c["ticket_id"], set()).add(c["author_id"])
    out = {}
    for r in rows(root, "view_requests"):
        actor, res, act, tid = users.get(r["actor_id"]), r["resource"], r["action"], r["target_id"]
        if actor is None:
            out[r["seq"]] = "unknown_actor"
            continue
        me, role = r["actor_id"], actor["role"]
        admin, staff = role == ADMIN, role in (ADMIN, ENGINEER)
        known = res in ("ticket", "comments", "project", "product", "user") and act in ("read", "update", "delete")
        if not known:
            gate = False
        elif res == "user" and act == "delete":
            gate = admin and tid != me
        elif res == "user":
            gate = admin or tid == me
        elif res == "ticket" and act == "delete":
            gate = admin
        else:
            gate = True
        target = {"ticket": tickets, "comments": tickets, "project": projects, "product": products, "user": users}.get(res, {}).get(tid)
        if not gate:
            out[r["seq"]] = "forbidden"
        elif target is None:
            out[r["seq"]] = "not_found"
        else:
            if res in ("ticket", "comments"):
                owner, holder = target["creator_id"], target["assigned_engineer_id"]
            elif res == "project":
                owner, holder = target["owner_id"], None
            elif res == "product":
                owner, holder = target["user_master_id"], None
            else:
                owner, holder = target["id"], None
            if act == "read" and res in ("ticket", "comments"):
                ok = owner == me or holder == me or staff
            elif res == "comments":
                ok = authors.get(tid) == {me} or (admin and act == "delete")
            elif res == "ticket":
                ok = (holder == me) or admin
            elif res in ("project", "product"):
                ok = owner == me or (staff if act == "read" else admin)
            else:
                ok = True
            out[r["seq"]] = "ok" if ok else "forbidden"
    return out
