"""Fixed schemas of the desk tables and change logs.

Ids are BIGINT, time stamps are zone-less (TIMESTAMP_NTZ). Nothing is inferred at run
time: a file whose columns or types differ from these is rejected by ``sources.tables``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, S, I, B, D, T = LongType(), StringType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


USERS = _struct(
    ("id", L), ("username", S), ("email", S), ("role", S), ("level", I), ("is_verified", B),
    ("verification_token", S), ("user_master_id", L), ("is_approved_by_user_master", B),
    ("is_approved_by_super_admin", B), ("created_at", T), ("updated_at", T),
)

PROJECTS = _struct(
    ("id", L), ("name", S), ("description", S), ("code", S), ("owner_id", L), ("status", S),
    ("created_at", T), ("updated_at", T),
)

TICKETS = _struct(
    ("id", L), ("ticket_number", S), ("project_id", L), ("creator_id", L), ("assigned_engineer_id", L),
    ("title", S), ("issue_type", S), ("severity", S), ("description", S), ("product_name", S),
    ("product_version", S), ("os_info", S), ("fix_level", S), ("status", S), ("created_date", D),
    ("requested_end_date", D), ("actual_end_date", D), ("is_approved_by_user_master", B),
    ("is_approved_by_super_admin", B), ("created_at", T), ("updated_at", T),
)

COMMENTS = _struct(
    ("id", L), ("ticket_id", L), ("author_id", L), ("content", S), ("attachment_path", S),
    ("attachment_name", S), ("created_at", T), ("updated_at", T),
)

PRODUCT_INFO = _struct(
    ("id", L), ("user_master_id", L), ("product_name", S), ("version", S), ("license_info", S),
    ("eos_date", D), ("monitoring_solution", B), ("patch_history", S), ("created_at", T), ("updated_at", T),
)

NOTIFICATIONS = _struct(
    ("id", L), ("user_id", L), ("ticket_id", L), ("project_id", L), ("title", S), ("message", S),
    ("is_read", B), ("read_at", T), ("created_at", T),
)

UPLOADS = _struct(
    ("request_id", L), ("seq", L), ("originalname", S), ("mimetype", S), ("size", L),
    ("uploaded_by", L), ("uploaded_at", T),
)

STORED_FILES = _struct(("filename", S), ("size", L), ("modified_at", T))

TICKET_COMMANDS = _struct(
    ("seq", L), ("ts", T), ("actor_id", L), ("op", S), ("ticket_id", L), ("status", S),
    ("engineer_id", L), ("approval_type", S),
)

NEW_TICKETS = _struct(
    ("seq", L), ("ts", T), ("actor_id", L), ("project_id", L), ("title", S), ("issue_type", S),
    ("severity", S), ("description", S), ("product_name", S), ("product_version", S), ("os_info", S),
    ("fix_level", S), ("requested_end_date", D),
)

PROJECT_PAYLOAD = _struct(("name", S), ("description", S), ("code", S), ("status", S))
COMMENT_PAYLOAD = _struct(("ticket_id", L), ("content", S), ("attachment_name", S))
PRODUCT_PAYLOAD = _struct(
    ("product_name", S), ("version", S), ("license_info", S), ("eos_date", D),
    ("monitoring_solution", B), ("patch_history", S),
)
ACCOUNT_PAYLOAD = _struct(
    ("username", S), ("email", S), ("role", S), ("level", I), ("user_master_username", S),
    ("user_master_id", L), ("verification_token", S),
)

DESK_COMMANDS = _struct(
    ("seq", L), ("ts", T), ("actor_id", L), ("op", S), ("target_id", L), ("project", PROJECT_PAYLOAD),
    ("comment", COMMENT_PAYLOAD), ("product", PRODUCT_PAYLOAD), ("account", ACCOUNT_PAYLOAD), ("token", S),
)

VIEW_REQUESTS = _struct(
    ("seq", L), ("ts", T), ("actor_id", L), ("resource", S), ("action", S), ("target_id", L),
)

# The six desk tables, then the upload and request logs, in load order.
DESK_TABLES = {
    "users": USERS,
    "projects": PROJECTS,
    "tickets": TICKETS,
    "comments": COMMENTS,
    "product_info": PRODUCT_INFO,
    "notifications": NOTIFICATIONS,
}

LOG_TABLES = {
    "uploads": UPLOADS,
    "stored_files": STORED_FILES,
    "ticket_commands": TICKET_COMMANDS,
    "new_tickets": NEW_TICKETS,
    "desk_commands": DESK_COMMANDS,
    "view_requests": VIEW_REQUESTS,
}

ALL_TABLES = {**DESK_TABLES, **LOG_TABLES}

# Declared length limits (characters) of the desk tables' string columns.
LENGTH_LIMITS = {
    "users": {"username": 50, "email": 100, "role": 20, "verification_token": 255},
    "projects": {"name": 100, "code": 20, "status": 20},
    "tickets": {
        "ticket_number": 50, "title": 200, "issue_type": 50, "severity": 20, "product_name": 100,
        "product_version": 50, "os_info": 100, "fix_level": 50, "status": 20,
    },
    "comments": {"attachment_path": 255, "attachment_name": 100},
    "product_info": {"product_name": 100, "version": 50},
}

# Declared NOT NULL columns (besides the id) of the desk tables.
NOT_NULL = {
    "users": ["username", "email", "role", "level", "is_verified"],
    "projects": ["name", "code", "owner_id"],
    "tickets": ["ticket_number", "project_id", "creator_id", "title", "issue_type", "severity", "description"],
    "comments": ["ticket_id", "author_id", "content"],
    "product_info": ["user_master_id", "product_name"],
}

# Declared unique columns besides the id.
UNIQUE = {
    "users": ["username", "email"],
    "projects": ["code"],
    "tickets": ["ticket_number"],
}

# Declared foreign keys: (table, column) -> referenced table (always its id).
FOREIGN_KEYS = {
    "projects": {"owner_id": "users"},
    "tickets": {"project_id": "projects", "creator_id": "users", "assigned_engineer_id": "users"},
    "comments": {"ticket_id": "tickets", "author_id": "users"},
    "product_info": {"user_master_id": "users"},
}
