"""Streams applied batch by batch, with a stop and restart, equal one batch run."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from deskspark.operators import ticket_changes
from deskspark.sources.tables import load_tables
from deskspark.streaming import tickets as stream


def _split(root, table, dest, parts):
    """Write the log in seq order as ``parts`` files; the last file also repeats some
    rows of the first one, as a late redelivery."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet")).sort_by("seq")
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 5)])
    for i, c in enumerate(chunks):
        pq.write_table(c, os.path.join(dest, f"{table}-{i:03d}.parquet"))
    return [os.path.join(dest, f"{table}-{i:03d}.parquet") for i in range(parts)]


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_ticket_command_stream_restart_equals_batch(spark, sf001):
    d = load_tables(spark, sf001)
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    files = _split(sf001, "ticket_commands", src, 3)
    hidden = files[-1] + ".held"
    os.rename(files[-1], hidden)
    ckpt = os.path.join(out, "_checkpoint")
    source = stream.read_log_stream(spark, src, "ticket_commands", files_per_batch=1)
    stream.run_ticket_command_stream(spark, source, d.users, d.tickets, out, ckpt)
    os.rename(hidden, files[-1])
    source = stream.read_log_stream(spark, src, "ticket_commands", files_per_batch=1)
    stream.run_ticket_command_stream(spark, source, d.users, d.tickets, out, ckpt)

    batch = ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets)
    want = _rows(ticket_changes.final_ticket_state(batch), "ticket_id")
    assert _rows(stream.ticket_stream_state(spark, out, d.tickets), "ticket_id") == want
    assert _rows(stream.ticket_stream_tickets(spark, out, d.tickets), "id") == _rows(batch.tables["tickets"], "id")
    assert _rows(stream.ticket_stream_outcomes(spark, out), "seq") == _rows(batch.outcomes, "seq")


def test_creation_stream_restart_equals_batch(spark, sf001):
    d = load_tables(spark, sf001)
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    files = _split(sf001, "new_tickets", src, 3)
    hidden = files[-1] + ".held"
    os.rename(files[-1], hidden)
    ckpt = os.path.join(out, "_checkpoint")
    source = stream.read_log_stream(spark, src, "new_tickets", files_per_batch=1)
    stream.run_creation_stream(spark, source, d.users, d.projects, d.tickets, out, ckpt)
    os.rename(hidden, files[-1])
    source = stream.read_log_stream(spark, src, "new_tickets", files_per_batch=1)
    stream.run_creation_stream(spark, source, d.users, d.projects, d.tickets, out, ckpt)

    batch = ticket_changes.create_tickets(d.new_tickets, d.users, d.projects, d.tickets)
    got = stream.creation_stream_outcomes(spark, out)
    assert _rows(got.select("seq", "outcome", "ticket_number"), "seq") == _rows(
        batch.outcomes.select("seq", "outcome", "ticket_number"), "seq"
    )
    ids = [r["ticket_id"] for r in got.filter(F.col("ticket_id").isNotNull()).collect()]
    assert len(ids) == len(set(ids))


def test_folder_tables_and_unfinished_markers(spark, sf001, tmp_path):
    d = load_tables(spark, sf001)
    (tmp_path / "src" / "ticket_commands.parquet").mkdir(parents=True)
    _split(sf001, "ticket_commands", str(tmp_path / "src" / "ticket_commands.parquet"), 2)
    out = tmp_path / "out"
    # What a batch leaves that died while it wrote its marker.
    (out / "commits" / f"{0:012d}" / "_temporary").mkdir(parents=True)
    source = stream.read_log_stream(spark, str(tmp_path / "src"), "ticket_commands", files_per_batch=1)
    stream.run_ticket_command_stream(spark, source, d.users, d.tickets, str(out), str(tmp_path / "checkpoint"))
    batch = ticket_changes.apply_ticket_commands(d.ticket_commands, d.users, d.tickets)
    assert _rows(stream.ticket_stream_outcomes(spark, str(out)), "seq") == _rows(batch.outcomes, "seq")


def test_late_batches_read_no_more_than_early_ones(spark, sf001, tmp_path, monkeypatch):
    d = load_tables(spark, sf001)
    (tmp_path / "src").mkdir()
    _split(sf001, "ticket_commands", str(tmp_path / "src"), 8)
    read = []

    def applied(batch, users, tickets):
        read.append(len(tickets.inputFiles()))
        return ticket_changes.apply_ticket_commands(batch.limit(20), users, tickets)

    monkeypatch.setattr(stream, "ticket_changes", type("Recorded", (), {"apply_ticket_commands": staticmethod(applied)}))
    source = stream.read_log_stream(spark, str(tmp_path / "src"), "ticket_commands", files_per_batch=1)
    stream.run_ticket_command_stream(spark, source, d.users, d.tickets, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert len(read) == 8 and max(read[1:]) <= read[1]
    for i in range(8):
        folder = stream._folder(spark, str(tmp_path / "out"), i)
        assert spark.read.parquet(f"{folder}/tickets.parquet").count() == d.tickets.count()
