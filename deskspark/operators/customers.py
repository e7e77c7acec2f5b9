"""The desk's data split by customer company.

A customer is a master account. Accounts belong to themselves or to their master, projects
to their owner's customer, tickets to their project's, comments to their ticket's, products
and notifications to that of the account they name. A missing link means no customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from deskspark.functions import columns as C
from deskspark.sources import schemas
from deskspark.sources.tables import table_path

CUSTOMER = "customer_id"
SECRETS = {"users": ["verification_token"]}
# Rows of one customer that a task writes, about.
ROWS_PER_FILE = 1_000_000


def customer_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six desk tables with a ``customer_id`` each and without secrets; notifications
    repeated exactly are one."""
    users = tables["users"]
    masters = users.filter(C.eq("role", C.MASTER)).select(F.col("id").alias("user_master_id"), F.lit(True).alias("_master"))
    own = F.when(C.eq("role", C.MASTER), F.col("id")).when(F.col("_master"), F.col("user_master_id"))
    found = {"users": users.join(masters, "user_master_id", "left").withColumn(CUSTOMER, own)}

    def belongs(name: str, link: str, to: str) -> DataFrame:
        parents = found[to].filter(F.col(CUSTOMER).isNotNull()).select(F.col("id").alias(link), CUSTOMER)
        return tables[name].join(parents, link, "left")

    found["projects"] = belongs("projects", "owner_id", "users")
    found["tickets"] = belongs("tickets", "project_id", "projects")
    found["comments"] = belongs("comments", "ticket_id", "tickets")
    found["product_info"] = belongs("product_info", "user_master_id", "users")
    found["notifications"] = belongs("notifications", "user_id", "users").dropDuplicates()
    return {
        name: df.select(CUSTOMER, *[c for c in tables[name].columns if c not in SECRETS.get(name, [])]) for name, df in found.items()
    }


def _dealt(df: DataFrame) -> DataFrame:
    """Rows of a customer meet before they are written, so each gets few files; large customers
    are split. Writing takes its time by the number of files and not of bytes, so even small
    tables keep all their partitions."""
    sizes = df.groupBy(F.col(CUSTOMER).alias("_large")).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("_files"))
    cut = df.join(F.broadcast(sizes.filter("_files > 1")), F.col(CUSTOMER).eqNullSafe(F.col("_large")), "left")
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("_files")), F.lit(0))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut.withColumn("_part", part).repartition(partitions, CUSTOMER, "_part").select(df.columns)


def export_customer_data(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write every table in one folder per customer (``{table}.parquet/customer_id=7``); rows
    without a customer get a folder of their own. Returns the rows of each as read back."""
    counts = None
    for name, df in customer_tables(tables).items():
        path = table_path(dest, name)
        _dealt(df).write.mode("errorifexists").partitionBy(CUSTOMER).parquet(path)
        fields = [f for f in schemas.DESK_TABLES[name].fields if f.name in df.columns]
        back = spark.read.schema(StructType(fields).add(CUSTOMER, LongType())).parquet(path)
        part = back.groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("row_count")).select(CUSTOMER, F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts
