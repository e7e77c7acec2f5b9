"""Loading, snapshots and JSON export round-trip exactly."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskspark.operators import customers
from deskspark.plans import jobs, refresh
from deskspark.sources import schemas, snapshot
from deskspark.sources.tables import SchemaMismatch, load_tables, read_table


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="badschema-")
    # A users file whose level is stored as text: made up for the test.
    table = pa.table({"id": [1], "username": ["a"], "email": ["a@x"], "role": ["user"], "level": ["1"]})
    pq.write_table(table, os.path.join(folder, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "users", check=True)


def test_snapshot_reads_back_exactly(spark, odd):
    d = load_tables(spark, odd)
    tables = {name: d.table(name) for name in schemas.DESK_TABLES}
    dest = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshot")
    counts = {r["table_name"]: r["row_count"] for r in snapshot.save_desk_snapshot(spark, tables, dest).collect()}
    for name, df in tables.items():
        back = snapshot.read_back(spark, dest, name)
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        assert counts[name] == df.count()
    months = {k: v for k, v in counts.items() if k.startswith("tickets/")}
    assert sum(months.values()) == tables["tickets"].filter("created_at is not null").count()
    assert os.path.isdir(os.path.join(dest, "tickets.parquet"))
    assert any(p.startswith("created_month=") for p in os.listdir(os.path.join(dest, "tickets.parquet")))


def test_nightly_run_writes_tables_that_load_again_and_every_report(spark, sf001):
    dest = os.path.join(tempfile.mkdtemp(prefix="nightly-"), "out")
    counts = {r["output"]: r["row_count"] for r in refresh.nightly_desk_refresh(spark, sf001, dest, jobs.AS_OF).collect()}
    assert {"outcomes", "violations", "role_dashboard", "monthly_user_roles", "upcoming_tickets", "first_response_times", "expiring_products"} <= set(counts)
    logged = read_table(spark, sf001, "desk_commands").select("seq").distinct().count()
    assert spark.read.parquet(f"{dest}/outcomes.parquet").filter("op not in ('create_ticket', 'ticket_command')").count() == logged
    for name in schemas.DESK_TABLES:
        assert read_table(spark, f"{dest}/tables", name, check=True).count() == counts[f"tables/{name}"]
    assert counts["role_dashboard"] == counts["tables/users"]


def test_customers_are_written_by_many_tasks_and_large_ones_in_parts(spark, sf01, monkeypatch):
    d = load_tables(spark, sf01)
    tables = {name: d.table(name) for name in schemas.DESK_TABLES}

    def written(name):
        dest = os.path.join(tempfile.mkdtemp(prefix="customers-"), "out")
        counts = customers.export_customer_data(spark, tables, dest).collect()
        files = [(folder, f.split("-")[1]) for folder, _, names in os.walk(os.path.join(dest, f"{name}.parquet")) for f in names if f.startswith("part-")]
        return sorted(counts, key=str), files

    counts, files = written("tickets")
    assert len({task for _, task in files}) > 1
    assert len({folder for folder, _ in files}) == len(files)
    monkeypatch.setattr(customers, "ROWS_PER_FILE", 50)
    again, parts = written("tickets")
    assert again == counts and len(parts) > len(files)
