"""Keeping tickets current from change logs read as streams.

Each micro-batch is applied with the batch operators (``ticket_changes``) to the tables that
the batch before it left, so the end result equals one batch run over the whole log, provided
each ticket's commands arrive in seq order. Redelivered commands are dropped by Spark's own
streaming state, keyed by seq. What a batch reads does not grow with the number of batches:
its own commands and the tables of the batch before it.

Exactly-once without a transactional sink: every batch writes its results to a fresh
folder, then commits by writing a one-row marker in a folder named after its batch id. A
retried batch that has a marker does nothing; a batch that died before its marker was
whole is applied again, and leaves only an orphan folder that no marker names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from deskspark.operators import ticket_changes
from deskspark.sources import schemas

STATE_COLUMNS = [
    "status", "assigned_engineer_id", "actual_end_date", "is_approved_by_user_master", "is_approved_by_super_admin",
    "updated_at",
]


def read_log_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A change log in ``folder`` as a stream: Parquet files ``{table}*.parquet``, or folders
    of that name with part files in them."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _committed(spark: SparkSession, out: str) -> list[str]:
    """Folders of committed batches, in batch order."""
    try:
        marks = spark.read.option("recursiveFileLookup", "true").text(f"{out}/commits").select(
            F.input_file_name().alias("f"), F.col("value").alias("folder")
        ).collect()
    except AnalysisException:
        return []
    return [r["folder"] for r in sorted(marks, key=lambda r: r["f"])]


def _commit(spark: SparkSession, out: str, batch_id: int, folder: str) -> None:
    spark.createDataFrame([(folder,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{out}/commits/{batch_id:012d}/{uuid.uuid4().hex}"
    )


def _folder(spark: SparkSession, out: str, batch_id: int) -> str | None:
    """The folder of a committed batch; None if no marker of it was written to its end."""
    try:
        mark = spark.read.option("recursiveFileLookup", "true").text(f"{out}/commits/{batch_id:012d}").head(1)
    except AnalysisException:
        return None
    return mark[0]["value"] if mark else None


def _read_parts(spark: SparkSession, folders: list[str], name: str, schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{f}/{name}.parquet" for f in folders])


# ---------------------------------------------------------------- status, assign, approve

TICKET_OUTCOME_SCHEMA = "seq bigint, ticket_id bigint, outcome string, status_after string, engineer_after bigint, " \
    "end_date_after date, approved_by_master_after boolean, approved_by_admin_after boolean"


def apply_ticket_command_batch(spark, batch: DataFrame, batch_id: int, users: DataFrame, tickets: DataFrame, out: str) -> None:
    """Apply one micro-batch of ticket commands to the tickets that the last one left, and write
    its outcomes and a new snapshot of all tickets."""
    if _folder(spark, out, batch_id):
        return
    before = _folder(spark, out, batch_id - 1)
    if before:
        tickets = spark.read.schema(schemas.TICKETS).parquet(f"{before}/tickets.parquet")
    applied = ticket_changes.apply_ticket_commands(batch, users, tickets)
    folder = f"{out}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    applied.outcomes.write.mode("errorifexists").parquet(f"{folder}/outcomes.parquet")
    applied.tables["tickets"].write.mode("errorifexists").parquet(f"{folder}/tickets.parquet")
    _commit(spark, out, batch_id, folder)


def _start(source: DataFrame, checkpoint: str, handler, every: str | None):
    """Run ``handler`` per micro-batch of commands not seen before. Without ``every`` drain what is available and
    stop; with it (e.g. "1 minute") keep running and return the query handle."""
    writer = source.dropDuplicates(["seq"]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def run_ticket_command_stream(
    spark: SparkSession, source: DataFrame, users: DataFrame, tickets: DataFrame, out: str, checkpoint: str,
    every: str | None = None,
):
    """Apply the commands of ``source`` (a stream) batch by batch."""
    return _start(source, checkpoint, lambda df, bid: apply_ticket_command_batch(spark, df, bid, users, tickets, out), every)


def ticket_stream_tickets(spark: SparkSession, out: str, tickets: DataFrame) -> DataFrame:
    """All tickets as the last batch left them; ``tickets`` as they were if there was none."""
    done = _committed(spark, out)
    return spark.read.schema(schemas.TICKETS).parquet(f"{done[-1]}/tickets.parquet") if done else tickets


def ticket_stream_state(spark: SparkSession, out: str, tickets: DataFrame) -> DataFrame:
    """Per ticket changed by the stream: its current state."""
    changed = ticket_stream_outcomes(spark, out).filter("outcome = 'ok'").select(F.col("ticket_id").alias("id")).distinct()
    current = ticket_stream_tickets(spark, out, tickets).join(changed, "id", "left_semi")
    return current.select(F.col("id").alias("ticket_id"), *STATE_COLUMNS)


def ticket_stream_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return _read_parts(spark, _committed(spark, out), "outcomes", TICKET_OUTCOME_SCHEMA)


# ---------------------------------------------------------------- creation

CREATION_OUTCOME_SCHEMA = "seq bigint, outcome string, ticket_number string, ticket_id bigint"


NUMBERS_SCHEMA = "code string, _top bigint"


def apply_creation_batch(spark, batch: DataFrame, batch_id: int, users: DataFrame, projects: DataFrame, tickets: DataFrame, out: str) -> None:
    """Number and append one micro-batch of creation requests after the committed ones.

    The stored tickets are scanned once, by the first batch, for the highest number
    suffix per project code and the highest id; every batch then carries both forward
    as small state, so later batches never re-read the tickets table.
    """
    if _folder(spark, out, batch_id):
        return
    before = _folder(spark, out, batch_id - 1)
    if before:
        numbers = spark.read.schema(NUMBERS_SCHEMA).parquet(f"{before}/numbers.parquet")
        top_id = spark.read.schema("id bigint").parquet(f"{before}/top_id.parquet")
    else:
        numbers = ticket_changes.number_state(tickets)
        top_id = tickets.agg(F.max("id").alias("id"))
    applied = ticket_changes.create_tickets(batch, users, projects, tickets, numbers=numbers, top_id=top_id)
    folder = f"{out}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    applied.outcomes.write.mode("errorifexists").parquet(f"{folder}/outcomes.parquet")
    applied.added["tickets"].write.mode("errorifexists").parquet(f"{folder}/tickets.parquet")
    added = spark.read.schema(schemas.TICKETS).parquet(f"{folder}/tickets.parquet")
    new_numbers = numbers.unionByName(ticket_changes.number_state(added)).groupBy("code").agg(F.max("_top").alias("_top"))
    new_numbers.write.mode("errorifexists").parquet(f"{folder}/numbers.parquet")
    top_id.unionByName(added.select("id")).agg(F.max("id").alias("id")).write.mode("errorifexists").parquet(f"{folder}/top_id.parquet")
    _commit(spark, out, batch_id, folder)


def run_creation_stream(
    spark: SparkSession, source: DataFrame, users: DataFrame, projects: DataFrame, tickets: DataFrame, out: str,
    checkpoint: str, every: str | None = None,
):
    """Number and append the creation requests of ``source`` (a stream) batch by batch."""
    return _start(
        source, checkpoint, lambda df, bid: apply_creation_batch(spark, df, bid, users, projects, tickets, out), every
    )


def creation_stream_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return _read_parts(spark, _committed(spark, out), "outcomes", CREATION_OUTCOME_SCHEMA)


def creation_stream_tickets(spark: SparkSession, out: str) -> DataFrame:
    return _read_parts(spark, _committed(spark, out), "tickets", schemas.TICKETS)
