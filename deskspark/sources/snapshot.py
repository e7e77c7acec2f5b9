"""Writing desk tables: typed snapshots, change outcomes and JSON exports.

Parquet tables accept no UPDATE or DELETE, so a change never rewrites what it read: it
writes a complete new snapshot folder, and later jobs read that folder. Tickets are
partitioned by creation month so month-bounded reports prune whole folders.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deskspark.functions.parallel import side_by_side
from deskspark.sources import schemas
from deskspark.sources.tables import MONTH_PARTITION, read_table, table_path

PARTITIONED = {"tickets": "created_at"}


def month_key(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


def write_table(df: DataFrame, dest: str, name: str) -> str:
    """Write one table under ``dest`` in the layout ``sources.tables`` reads; fails if
    the target exists, so nothing already written is replaced. Known tables get their
    declared columns in their declared order."""
    path = table_path(dest, name)
    if name in schemas.ALL_TABLES:
        df = df.select(*schemas.ALL_TABLES[name].fieldNames())
    writer = df
    if name in PARTITIONED:
        writer = df.withColumn(MONTH_PARTITION, month_key(PARTITIONED[name]))
        # Rows of a month meet before they are written, so a month gets few files; months
        # larger than a task should hold are split.
        writer = writer.hint("rebalance", MONTH_PARTITION)
        writer.write.mode("errorifexists").partitionBy(MONTH_PARTITION).parquet(path)
    else:
        writer.write.mode("errorifexists").parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], dest: str) -> str:
    side_by_side(partial(write_table, df, dest, name) for name, df in tables.items())
    return dest


def read_back(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """A table written by ``write_table``, under its declared schema (partition column dropped)."""
    if name in schemas.ALL_TABLES:
        return read_table(spark, dest, name, check=False)
    return spark.read.parquet(table_path(dest, name))


def save_desk_snapshot(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Persist the desk tables to ``dest`` and report what reads back.

    One row per table with its row count as read back, plus one row per ticket
    creation month (``tickets/yyyy-MM``) with its ticket count. Tickets without a creation
    time count in their table only.
    """
    write_tables(tables, dest)
    counts = None
    for name in tables:
        back = read_back(spark, dest, name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        part = back.select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    if "tickets" in tables:
        with_month = StructType(schemas.TICKETS.fields + [StructField(MONTH_PARTITION, StringType(), True)])
        months = (
            spark.read.schema(with_month)
            .parquet(table_path(dest, "tickets"))
            .filter(F.col(MONTH_PARTITION).isNotNull())
            .groupBy(MONTH_PARTITION)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.concat(F.lit("tickets/"), F.col(MONTH_PARTITION)).alias("table_name"),
                "row_count",
            )
        )
        counts = counts.unionByName(months)
    return counts


def export_json(df: DataFrame, dest: str) -> str:
    """Write a result as JSON lines that keep NULL fields as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(dest)
    return dest


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The exported records as text, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("record"))
