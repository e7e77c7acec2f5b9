"""Plain sequential models of the change logs: apply commands one by one in seq order.

They are deliberately naive (a Python loop over rows held in dicts) so they state the
rules directly; tests compare the Spark operators with them on small tables.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

ADMIN, MASTER, ENGINEER, USER = "super_admin", "user_master", "engineer", "user"
TICKET_STATE = ["status", "assigned_engineer_id", "actual_end_date", "is_approved_by_user_master", "is_approved_by_super_admin"]


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def commands(root: str, table: str, op: str | None = None) -> list[dict]:
    seen, out = set(), []
    for r in sorted(rows(root, table), key=lambda r: r["seq"]):
        if r["seq"] in seen or (op is not None and r.get("op") != op):
            continue
        seen.add(r["seq"])
        out.append(r)
    return out


def too_long(v, n):
    return v is not None and len(v) > n


# ---------------------------------------------------------------- tickets


def replay_tickets(root: str, ops=("status", "assign", "approve")) -> tuple[dict, dict]:
    users = {u["id"]: u for u in rows(root, "users")}
    state = {t["id"]: dict(t) for t in rows(root, "tickets")}
    out = {}
    for c in commands(root, "ticket_commands"):
        if c["op"] not in ops and len(ops) < 3:
            continue
        seq, tid, actor = c["seq"], c["ticket_id"], c["actor_id"]
        role = users[actor]["role"] if actor in users else None
        t = state.get(tid)
        if actor not in users:
            label = "unknown_actor"
        elif c["op"] == "status":
            if t is None:
                label = "not_found"
            elif (t["assigned_engineer_id"] is not None and t["assigned_engineer_id"] == actor) or role == ADMIN:
                label = "ok"
                t["status"] = c["status"]
                if c["status"] == "complete":
                    t["actual_end_date"] = c["ts"].date()
            else:
                label = "forbidden"
        elif c["op"] == "assign":
            eng = users.get(c["engineer_id"])
            if role != ADMIN:
                label = "forbidden"
            elif eng is None or eng["role"] != ENGINEER:
                label = "invalid"
            elif t is None:
                label = "not_found"
            else:
                label = "ok"
                t["assigned_engineer_id"] = c["engineer_id"]
                t["status"] = "assigned"
        elif c["op"] == "approve":
            at = c["approval_type"]
            if not (at in (MASTER, ADMIN) and at == role):
                label = "forbidden"
            elif t is None:
                label = "not_found"
            else:
                label = "ok"
                t["is_approved_by_user_master" if at == MASTER else "is_approved_by_super_admin"] = True
        else:
            label = "invalid"
        if label == "ok":
            t["updated_at"] = c["ts"]
            out[seq] = (tid, label, t["status"], t["assigned_engineer_id"], t["actual_end_date"],
                        t["is_approved_by_user_master"], t["is_approved_by_super_admin"])
        else:
            out[seq] = (tid, label, None, None, None, None, None)
    return out, state


def create_tickets(root: str, prefix: str = "BITM") -> dict:
    users = {u["id"]: u for u in rows(root, "users")}
    projects = {p["id"]: p for p in rows(root, "projects")}
    top: dict[str, int] = {}
    for t in rows(root, "tickets"):
        for p in projects.values():
            head = f"{prefix}-{p['code']}-"
            num = t["ticket_number"]
            if num.startswith(head) and num[len(head):].isdigit() and num[len(head):].isascii():
                top[p["code"]] = max(top.get(p["code"], 0), int(num[len(head):]))
    limits = {"title": 200, "issue_type": 50, "severity": 20, "product_name": 100, "product_version": 50,
              "os_info": 100, "fix_level": 50}
    out = {}
    for c in commands(root, "new_tickets"):
        p = projects.get(c["project_id"])
        actor = users.get(c["actor_id"])
        if actor is None:
            label = "unknown_actor"
        elif p is None:
            label = "not_found"
        elif actor["role"] == USER and p["owner_id"] != c["actor_id"]:
            label = "forbidden"
        elif any(c[f] is None for f in ("title", "issue_type", "severity", "description")) or any(
            too_long(c[f], n) for f, n in limits.items()
        ):
            label = "invalid"
        else:
            label = "ok"
        number = None
        if label == "ok":
            n = top.get(p["code"], 0) + 1
            top[p["code"]] = n
            number = f"{prefix}-{p['code']}-{n:04d}"
        out[c["seq"]] = (label, number)
    return out


# ---------------------------------------------------------------- projects, comments, products


def projects_log(root: str) -> dict:
    """create, update and delete of projects, each op on its own, as three logs."""
    users = {u["id"]: u for u in rows(root, "users")}
    projects = {p["id"]: dict(p) for p in rows(root, "projects")}
    codes = {p["code"] for p in projects.values()}
    out = {}
    for c in commands(root, "desk_commands", "create_project"):
        pl = c["project"] or {}
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif pl.get("code") is not None and pl.get("code") in codes:
            label = "duplicate"
        elif pl.get("name") is None or pl.get("code") is None or too_long(pl.get("name"), 100) or too_long(pl.get("code"), 20):
            label = "invalid"
        else:
            label = "ok"
            codes.add(pl["code"])
        out[c["seq"]] = label
    for c in commands(root, "desk_commands", "update_project"):
        pl = c["project"] or {}
        p = projects.get(c["target_id"])
        role = users.get(c["actor_id"], {}).get("role")
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif p is None:
            label = "not_found"
        elif not (p["owner_id"] == c["actor_id"] or role == ADMIN):
            label = "forbidden"
        elif pl.get("name") is None or too_long(pl.get("name"), 100):
            label = "invalid"
        else:
            label = "ok"
        out[c["seq"]] = (label, pl.get("name") if label == "ok" else None)
    with_tickets = {t["project_id"] for t in rows(root, "tickets")}
    alive = set(projects)
    for c in commands(root, "desk_commands", "delete_project"):
        p = projects.get(c["target_id"]) if c["target_id"] in alive else None
        role = users.get(c["actor_id"], {}).get("role")
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif p is None:
            label = "not_found"
        elif not (p["owner_id"] == c["actor_id"] or role == ADMIN):
            label = "forbidden"
        elif c["target_id"] in with_tickets:
            label = "has_dependents"
        else:
            label = "ok"
            alive.discard(c["target_id"])
        out[c["seq"]] = label
    return out


def comments_log(root: str) -> dict:
    users = {u["id"]: u for u in rows(root, "users")}
    tickets = {t["id"]: t for t in rows(root, "tickets")}
    comments = {c["id"]: c for c in rows(root, "comments")}
    out = {}
    for c in commands(root, "desk_commands", "add_comment"):
        pl = c["comment"] or {}
        t = tickets.get(pl.get("ticket_id"))
        role = users.get(c["actor_id"], {}).get("role")
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif t is None:
            label = "not_found"
        elif not (t["creator_id"] == c["actor_id"] or t["assigned_engineer_id"] == c["actor_id"] or role in (ADMIN, ENGINEER)):
            label = "forbidden"
        elif pl.get("content") is None or too_long(pl.get("attachment_name"), 100):
            label = "invalid"
        else:
            label = "ok"
        path = None
        if label == "ok" and pl.get("attachment_name"):
            ms = (c["ts"] - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            path = f"/uploads/{ms}_{pl['attachment_name']}"
        out[c["seq"]] = (label, path)
    for c in commands(root, "desk_commands", "edit_comment"):
        cm = comments.get(c["target_id"])
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif cm is None:
            label = "not_found"
        elif cm["author_id"] != c["actor_id"]:
            label = "forbidden"
        elif (c["comment"] or {}).get("content") is None:
            label = "invalid"
        else:
            label = "ok"
        out[c["seq"]] = label
    alive = set(comments)
    for c in commands(root, "desk_commands", "delete_comment"):
        cm = comments.get(c["target_id"]) if c["target_id"] in alive else None
        role = users.get(c["actor_id"], {}).get("role")
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif cm is None:
            label = "not_found"
        elif not (cm["author_id"] == c["actor_id"] or role == ADMIN):
            label = "forbidden"
        else:
            label = "ok"
            alive.discard(c["target_id"])
        out[c["seq"]] = label
    return out


def products_log(root: str) -> dict:
    users = {u["id"]: u for u in rows(root, "users")}
    products = {p["id"]: p for p in rows(root, "product_info")}
    out = {}
    for c in commands(root, "desk_commands", "create_product"):
        pl = c["product"] or {}
        role = users.get(c["actor_id"], {}).get("role")
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif role != MASTER:
            label = "forbidden"
        elif pl.get("product_name") is None or too_long(pl.get("product_name"), 100) or too_long(pl.get("version"), 50):
            label = "invalid"
        else:
            label = "ok"
        out[c["seq"]] = (label, (pl.get("monitoring_solution") or False) if label == "ok" else None)
    for c in commands(root, "desk_commands", "update_product"):
        pl = c["product"] or {}
        p = products.get(c["target_id"])
        role = users.get(c["actor_id"], {}).get("role")
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif p is None:
            label = "not_found"
        elif not (p["user_master_id"] == c["actor_id"] or role == ADMIN):
            label = "forbidden"
        elif pl.get("product_name") is None or too_long(pl.get("product_name"), 100):
            label = "invalid"
        else:
            label = "ok"
        out[c["seq"]] = label
    alive = set(products)
    for c in commands(root, "desk_commands", "delete_product"):
        p = products.get(c["target_id"]) if c["target_id"] in alive else None
        role = users.get(c["actor_id"], {}).get("role")
        if c["actor_id"] not in users:
            label = "unknown_actor"
        elif p is None:
            label = "not_found"
        elif not (p["user_master_id"] == c["actor_id"] or role == ADMIN):
            label = "forbidden"
        else:
            label = "ok"
            alive.discard(c["target_id"])
        out[c["seq"]] = label
    return out


# ---------------------------------------------------------------- accounts


def accounts_log(root: str, allowed_roles=(USER, ENGINEER, MASTER, ADMIN)) -> dict:
    """Each account op on its own, from the stored accounts."""
    base = rows(root, "users")
    out = {}

    users = {u["id"]: dict(u) for u in base}
    names = {u["username"] for u in base}
    emails = {u["email"] for u in base}
    masters = {u["email"]: u["id"] for u in base if u["role"] == MASTER and u["is_verified"] and u["is_approved_by_super_admin"]}
    for c in commands(root, "desk_commands", "register"):
        a = c["account"] or {}
        role = a.get("role") or USER
        level = 2 if role == MASTER else (a.get("level") or 1)
        master_email = a.get("user_master_username")
        master_id = masters.get(master_email) if role == USER and master_email else None
        if role not in allowed_roles:
            label = "forbidden"
        elif (a.get("username") is None or a.get("email") is None or too_long(a.get("username"), 50)
              or too_long(a.get("email"), 100) or (role == USER and master_email and master_id is None)):
            label = "invalid"
        elif a["username"] in names or a["email"] in emails:
            label = "duplicate"
        else:
            label = "ok"
            names.add(a["username"])
            emails.add(a["email"])
        out[c["seq"]] = (label, role if label == "ok" else None, level if label == "ok" else None,
                         master_id if label == "ok" else None)

    tokens = {}
    for u in sorted(base, key=lambda u: u["id"]):
        if u["verification_token"] is not None:
            tokens.setdefault(u["verification_token"], []).append(u["id"])
    for c in commands(root, "desk_commands", "verify"):
        holders = tokens.get(c["token"]) if c["token"] is not None else None
        if holders:
            out[c["seq"]] = ("ok", holders.pop(0))
        else:
            out[c["seq"]] = ("not_found", None)

    for c in commands(root, "desk_commands", "approve_master"):
        actor, t = users.get(c["actor_id"]), users.get(c["target_id"])
        if actor is None:
            label = "unknown_actor"
        elif actor["role"] != ADMIN:
            label = "forbidden"
        elif t is None or t["role"] != MASTER or t["is_verified"] is not True:
            label = "not_found"
        else:
            label = "ok"
        out[c["seq"]] = label
    for c in commands(root, "desk_commands", "approve_member"):
        actor, t = users.get(c["actor_id"]), users.get(c["target_id"])
        if actor is None:
            label = "unknown_actor"
        elif actor["role"] != MASTER or actor["is_approved_by_super_admin"] is not True:
            label = "forbidden"
        elif t is None or t["role"] != USER or t["user_master_id"] != c["actor_id"] or t["is_verified"] is not True:
            label = "not_found"
        else:
            label = "ok"
        out[c["seq"]] = label

    for op in ("patch_profile", "patch_user"):
        state = {u["id"]: dict(u) for u in base}
        for c in commands(root, "desk_commands", op):
            a = c["account"] or {}
            actor = state.get(c["actor_id"])
            subject = c["actor_id"] if op == "patch_profile" else c["target_id"]
            fields = ["username", "email"] + (["role", "level", "user_master_id"] if op == "patch_user" else [])
            if actor is None:
                label = "unknown_actor"
            elif op == "patch_user" and actor["role"] != ADMIN:
                label = "forbidden"
            elif subject not in state:
                label = "not_found"
            else:
                new = {f: (a.get(f) if a.get(f) is not None else state[subject][f]) for f in fields}
                clash = any(
                    other != subject and a.get(f) is not None and s[f] == a.get(f)
                    for other, s in state.items()
                    for f in ("username", "email")
                )
                if clash:
                    label = "duplicate"
                elif too_long(new["username"], 50) or too_long(new["email"], 100):
                    label = "invalid"
                else:
                    label = "ok"
                    state[subject].update(new)
            after = tuple(state[subject][f] for f in fields) if label == "ok" else tuple(None for _ in fields)
            out[c["seq"]] = (label, *after)

    referenced = set()
    for p in rows(root, "projects"):
        referenced.add(p["owner_id"])
    for t in rows(root, "tickets"):
        referenced.update([t["creator_id"], t["assigned_engineer_id"]])
    for cm in rows(root, "comments"):
        referenced.add(cm["author_id"])
    products = rows(root, "product_info")
    alive = set(users)
    for c in commands(root, "desk_commands", "delete_user"):
        actor = users.get(c["actor_id"])
        if actor is None or c["actor_id"] not in alive:
            label = "unknown_actor"
        elif actor["role"] != ADMIN or c["target_id"] == c["actor_id"]:
            label = "forbidden"
        elif c["target_id"] not in alive:
            label = "not_found"
        elif c["target_id"] in referenced:
            label = "has_dependents"
        else:
            label = "ok"
            alive.discard(c["target_id"])
        removed = sum(1 for p in products if p["user_master_id"] == c["target_id"]) if label == "ok" else 0
        out[c["seq"]] = (label, removed)
    return out


# ---------------------------------------------------------------- notifications


def notifications_log(root: str) -> dict:
    users = {u["id"] for u in rows(root, "users")}
    base = []
    seen = set()
    for n in rows(root, "notifications"):
        key = tuple(sorted(n.items()))
        if key not in seen:
            seen.add(key)
            base.append(n)
    out = {}
    inbox = [dict(n) for n in base]
    for c in commands(root, "desk_commands", "mark_read"):
        mine = [n for n in inbox if n["id"] == c["target_id"] and n["user_id"] == c["actor_id"] and n["id"] is not None]
        if c["actor_id"] not in users:
            out[c["seq"]] = ("unknown_actor", None)
        elif not mine:
            out[c["seq"]] = ("not_found", None)
        else:
            for n in mine:
                n["is_read"], n["read_at"] = True, c["ts"]
            out[c["seq"]] = ("ok", c["ts"])
    inbox = [dict(n) for n in base]
    for c in commands(root, "desk_commands", "mark_all_read"):
        if c["actor_id"] not in users:
            out[c["seq"]] = ("unknown_actor", 0)
            continue
        changed = 0
        for n in inbox:
            if n["user_id"] == c["actor_id"] and n["is_read"] is False:
                n["is_read"], n["read_at"] = True, c["ts"]
                changed += 1
        out[c["seq"]] = ("ok", changed)
    inbox = [dict(n) for n in base]
    for c in commands(root, "desk_commands", "delete_notification"):
        mine = [n for n in inbox if n["id"] == c["target_id"] and n["user_id"] == c["actor_id"] and n["id"] is not None]
        if c["actor_id"] not in users:
            out[c["seq"]] = "unknown_actor"
        elif not mine:
            out[c["seq"]] = "not_found"
        else:
            inbox = [n for n in inbox if not (n["id"] == c["target_id"] and n["user_id"] == c["actor_id"])]
            out[c["seq"]] = "ok"
    inbox = [dict(n) for n in base]
    for c in commands(root, "desk_commands", "clear_notifications"):
        if c["actor_id"] not in users:
            out[c["seq"]] = ("unknown_actor", 0)
            continue
        mine = [n for n in inbox if n["user_id"] == c["actor_id"]]
        inbox = [n for n in inbox if n["user_id"] != c["actor_id"]]
        out[c["seq"]] = ("ok", len(mine))
    return out


# ---------------------------------------------------------------- the mixed log

def desk_log(root: str, log: list[dict] | None = None) -> tuple[dict, dict[str, list[dict]]]:
    """Outcomes of the whole desk log, one command after the other, and the accounts, products
    and notifications left. Commands can't name rows that the log created."""
    tables = {name: {r["id"]: dict(r) for r in rows(root, name)} for name in ("users", "projects", "comments", "product_info", "tickets")}
    users, new_users = tables["users"], []
    with_tickets = {t["project_id"] for t in tables["tickets"].values()}
    codes = [p["code"] for p in tables["projects"].values()]
    inbox = [dict(n) for n in {tuple(sorted(n.items(), key=lambda x: x[0])): n for n in rows(root, "notifications")}.values()]
    kinds = {"project": ("projects", "owner_id"), "comment": ("comments", "author_id"), "product": ("product_info", "user_master_id")}
    owners = [p["owner_id"] for p in tables["projects"].values()]
    authors = [m["author_id"] for m in tables["comments"].values()]
    on_tickets = {t[f] for t in tables["tickets"].values() for f in ("creator_id", "assigned_engineer_id")}
    new_products, out = [], {}
    for c in log or commands(root, "desk_commands"):
        op, actor, target = c["op"], users.get(c["actor_id"]), c["target_id"]
        verb, _, kind = op.partition("_")
        role, label = (actor or {}).get("role"), "ok"
        if op == "register":
            a = c["account"] or {}
            asked, boss = a.get("role") or USER, a.get("user_master_username")
            everyone = [*users.values(), *new_users]
            masters = {u["email"]: u["id"] for u in sorted(users.values(), key=lambda u: -u["id"])
                       if u["role"] == MASTER and u["is_verified"] and u["is_approved_by_super_admin"]}
            if asked not in (USER, ENGINEER, MASTER, ADMIN):
                label = "forbidden"
            elif (a.get("username") is None or a.get("email") is None or too_long(a["username"], 50) or too_long(a["email"], 100)
                  or (asked == USER and boss and boss not in masters)):
                label = "invalid"
            elif any(u["username"] == a["username"] or u["email"] == a["email"] for u in everyone):
                label = "duplicate"
            else:
                new_users.append({
                    "username": a["username"], "email": a["email"], "role": asked, "level": 2 if asked == MASTER else a.get("level") or 1,
                    "is_verified": False, "verification_token": a.get("verification_token"),
                    "user_master_id": masters.get(boss) if asked == USER and boss else None, "updated_at": c["ts"],
                })
        elif op == "verify":
            waiting = [u for u in [*(users[i] for i in sorted(users)), *new_users] if c["token"] is not None and u["verification_token"] == c["token"]]
            if waiting:
                waiting[0].update(is_verified=True, verification_token=None)
            else:
                label = "not_found"
        elif actor is None:
            label = "unknown_actor"
        elif verb == "approve":
            t, me = users.get(target, {}), actor
            if role != (ADMIN if kind == "master" else MASTER) or (kind == "member" and me["is_approved_by_super_admin"] is not True):
                label = "forbidden"
            elif not (t.get("is_verified") and t["role"] == (MASTER if kind == "master" else USER)
                      and (kind == "master" or t["user_master_id"] == c["actor_id"])):
                label = "not_found"
            else:
                t.update({"is_approved_by_super_admin" if kind == "master" else "is_approved_by_user_master": True, "updated_at": c["ts"]})
        elif op in ("patch_profile", "patch_user"):
            subject, a = actor if kind == "profile" else users.get(target), c["account"] or {}
            others = [u for u in [*users.values(), *new_users] if u is not subject]
            if kind == "user" and role != ADMIN:
                label = "forbidden"
            elif subject is None:
                label = "not_found"
            elif any(a.get(f) is not None and u[f] == a[f] for u in others for f in ("username", "email")):
                label = "duplicate"
            elif too_long(a.get("username"), 50) or too_long(a.get("email"), 100):
                label = "invalid"
            else:
                fields = ["username", "email"] + (["role", "level", "user_master_id"] if kind == "user" else [])
                subject.update({f: a[f] for f in fields if a.get(f) is not None}, updated_at=c["ts"])
        elif op == "delete_user":
            if role != ADMIN or target == c["actor_id"]:
                label = "forbidden"
            elif target not in users:
                label = "not_found"
            elif target in owners or target in authors or target in on_tickets:
                label = "has_dependents"
            else:
                del users[target]
                for i in [i for i, p in tables["product_info"].items() if p["user_master_id"] == target]:
                    del tables["product_info"][i]
                new_products = [p for p in new_products if p != target]
        elif op in ("mark_all_read", "clear_notifications"):
            if verb == "clear":
                inbox = [n for n in inbox if n["user_id"] != c["actor_id"]]
            for n in inbox:
                if n["user_id"] == c["actor_id"] and n["is_read"] is False:
                    n.update(is_read=True, read_at=c["ts"])
        elif op in ("mark_read", "delete_notification"):
            mine = [n for n in inbox if target is not None and n["id"] == target and n["user_id"] == c["actor_id"]]
            label = "ok" if mine else "not_found"
            if verb == "delete":
                inbox = [n for n in inbox if not any(n is m for m in mine)]
            else:
                for n in mine:
                    n.update(is_read=True, read_at=c["ts"])
        elif op == "create_project":
            p = c["project"] or {}
            if p.get("code") is not None and p["code"] in codes:
                label = "duplicate"
            elif p.get("name") is None or p.get("code") is None or too_long(p["name"], 100) or too_long(p["code"], 20):
                label = "invalid"
            else:
                codes.append(p["code"])
                owners.append(c["actor_id"])
        elif op == "add_comment":
            a = c["comment"] or {}
            t = tables["tickets"].get(a.get("ticket_id"))
            if t is None:
                label = "not_found"
            elif c["actor_id"] not in (t["creator_id"], t["assigned_engineer_id"]) and role not in (ADMIN, ENGINEER):
                label = "forbidden"
            elif a.get("content") is None or too_long(a.get("attachment_name"), 100):
                label = "invalid"
            else:
                authors.append(c["actor_id"])
        elif op == "create_product":
            p = c["product"] or {}
            if role != MASTER:
                label = "forbidden"
            elif p.get("product_name") is None or too_long(p["product_name"], 100) or too_long(p.get("version"), 50):
                label = "invalid"
            else:
                new_products.append(c["actor_id"])
        elif verb in ("update", "edit", "delete") and kind in kinds:
            table, owner = kinds[kind]
            row, payload = tables[table].get(target), c[kind] or {}
            main = payload.get({"project": "name", "comment": "content", "product": "product_name"}[kind])
            if row is None:
                label = "not_found"
            elif row[owner] != c["actor_id"] and (role != ADMIN or verb == "edit"):
                label = "forbidden"
            elif verb == "delete" and kind == "project" and target in with_tickets:
                label = "has_dependents"
            elif verb == "delete":
                del tables[table][target]
                if kind == "project":
                    codes.remove(row["code"])
                    owners.remove(row["owner_id"])
                if kind == "comment":
                    authors.remove(row["author_id"])
            elif main is None or (kind != "comment" and len(main) > 100):
                label = "invalid"
        else:
            label = "invalid"
        out[c["seq"]] = (op, label)
    masters = [p["user_master_id"] for p in tables["product_info"].values()] + new_products
    return out, {"users": [*users.values(), *new_users], "product_masters": masters, "notifications": inbox}
