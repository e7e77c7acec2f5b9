"""Training rows for the small models: which rows may be learned from, and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a value to draw at least, so that chance doesn't leave it without any.
LEAST = 30


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart for testing: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """All rows, or about ``limit`` of them chosen by a hash of their key."""
    count = rows.count()
    if count <= limit:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000)) < F.lit(int(1_000_000 * limit / count)))


def bounded_by_value(rows: DataFrame, limit: int, column: str) -> DataFrame:
    """All rows, or about ``limit`` of them, spread over the values of ``column`` as evenly
    as their numbers allow. Rare values keep all their rows, and every value has some."""
    counts = sorted((r["count"], r[column]) for r in rows.groupBy(column).count().collect())
    if sum(n for n, _ in counts) <= limit:
        return rows
    left, shares = limit, []
    for i, (n, value) in enumerate(counts):
        quota = max(LEAST, left // (len(counts) - i))
        left = max(0, left - min(n, quota))
        shares.append((value, min(1.0, quota / n)))
    shares = rows.sparkSession.createDataFrame(shares, f"_value {rows.schema[column].dataType.simpleString()}, _share double")
    picked = rows.join(F.broadcast(shares), rows[column] == shares["_value"])
    return picked.filter(F.pmod(F.xxhash64("doc_id", "text", F.lit(17)), F.lit(1 << 40)) < F.col("_share") * (1 << 40)).drop("_value", "_share")
