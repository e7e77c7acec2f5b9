"""Reading the desk tables under their fixed schemas.

Every table lives at ``{root}/{name}.parquet``: a single file, or a folder written by
``sources.snapshot`` (tickets partitioned by creation month). Reading checks the file's
schema against the declared one and fails on any difference instead of coercing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskspark.sources import schemas

MONTH_PARTITION = "created_month"


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check(name: str, found: StructType, declared: StructType) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields if f.name != MONTH_PARTITION]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")


def read_table(spark: SparkSession, root: str, name: str, check: bool = True, months: list[str] | None = None) -> DataFrame:
    """One table under its declared schema.

    With ``check`` the footer schema is compared first; the data is then read with the
    declared schema so column pruning and filter pushdown reach the Parquet scan.
    ``months`` ("yyyy-MM") limits a month-partitioned table to those creation months by
    partition pruning, reading no other folder; an unpartitioned table is read whole
    and the caller's own time filter does the work.
    """
    declared = schemas.ALL_TABLES[name]
    path = table_path(root, name)
    if check:
        _check(name, spark.read.parquet(path).schema, declared)
    df = spark.read.schema(declared).parquet(path)
    if months is not None and MONTH_PARTITION in df.columns:
        df = df.filter(F.col(MONTH_PARTITION).isin(*months))
    return df.select(*declared.fieldNames())


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict, partitions: int = 64) -> DataFrame:
    """A desk table read from a relational database over JDBC, cast to its declared schema.

    The read is split into ``partitions`` id ranges between the table's smallest and
    largest id, so many tasks read in parallel instead of one connection reading all.
    """
    declared = schemas.ALL_TABLES[name]
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {name}) bounds", properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        df = spark.read.jdbc(
            url, name, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=partitions, properties=properties,
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class Desk:
    """Lazily loaded desk tables of one root folder."""

    spark: SparkSession
    root: str
    check: bool = False
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, check=self.check)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)


def load_tables(spark: SparkSession, root: str, check: bool = False) -> Desk:
    """All desk tables and logs under ``root``."""
    return Desk(spark, root, check)
