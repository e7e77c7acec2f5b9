"""Ranking and running values within a key, safe against hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so one key
holding a third of the data would run on one core. The helpers here cut each key's rows
into slices by the order value itself, ``floor(order / width)``: slices are contiguous
in order, hold at most ``width`` rows when the order value is a unique integer (a seq
or an id), and are the same on every evaluation. Each (key, slice) group is ranked or
scanned on its own; a small per-(key, slice) summary then carries the count or the last
value from the earlier slices of the key.

Top-k uses a plain window, because Spark plans it with a map-side ``WindowGroupLimit``
that keeps at most k rows per key and input partition before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskspark.session import new_output_dir

_SLICE = "_slice"

# Default slice width for unique integer orders (seq, id): at most 2^20 rows per slice.
INTEGER_WIDTH = 1 << 20

# Most rows of a slice that is cut only when it is full: about what one shuffle partition holds.
SLICE_ROWS = 1 << 16


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_k(df: DataFrame, keys, order: list[Column], k: int, rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """The first ``k`` rows of each key under ``order``, numbered 1..k. With ``ties``, rows equal
    under ``order`` share a number, so there can be more than ``k``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    number = F.dense_rank() if ties else F.row_number()
    return df.withColumn(rank_col, number.over(w)).filter(F.col(rank_col) <= F.lit(k))


def _slice(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width)).cast("bigint")


def _match(rows: DataFrame, summary: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join ``summary`` to each row on ``keys``, where NULL equals NULL."""
    s = summary.withColumnsRenamed({c: f"_o_{c}" for c in keys})
    on = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(s[f"_o_{c}"]) for c in keys])
    return rows.join(s, on, how).drop(*[f"_o_{c}" for c in keys])


def _stitch(rows: DataFrame, summary: DataFrame, keys: list[str], carried: list[str]) -> DataFrame:
    """Join each row to the summary of its (key, slice), NULL-safe on the key."""
    return _match(rows, summary.select(*keys, _SLICE, *carried), [*keys, _SLICE], "inner")


def positions(
    df: DataFrame,
    keys,
    order: list[Column],
    slice_by: Column,
    width: int = INTEGER_WIDTH,
    name: str = "position",
    nulls_last: bool = True,
) -> DataFrame:
    """Number the rows of each key 1, 2, ... under ``order``.

    ``slice_by`` is a numeric expression that never decreases along ``order`` (the
    leading order column, as a number); rows are ranked within slices of ``width`` and
    offset by the sizes of the key's earlier slices.
    """
    keys = _cols(keys)
    staged = df.withColumn(_SLICE, _slice(slice_by, width))
    local = staged.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, _SLICE).orderBy(*order)))
    slice_order = F.col(_SLICE).asc_nulls_last() if nulls_last else F.col(_SLICE).asc_nulls_first()
    before = Window.partitionBy(*keys).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy(*keys, _SLICE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, _SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    )
    joined = _stitch(local, offsets, keys, ["_off"])
    return joined.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop(_SLICE, "_local", "_off")


def crowded(df: DataFrame, keys, limit: int = SLICE_ROWS) -> DataFrame:
    """The keys with more than ``limit`` rows, and their number ``_n``. They are written to the
    work folder, so that their true size decides how they are joined."""
    return materialize(df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(limit)), "crowded")


def crowded_positions(
    df: DataFrame, keys, order: list[Column], levels: list[Column], name: str = "position", limit: int = SLICE_ROWS
) -> DataFrame:
    """Number the rows of each key 1, 2, ... under ``order``, where many may share a value of
    the leading order column. The rows come back in order of key and number.

    A key of more than ``limit`` rows is cut into slices by the first of ``levels``, a slice
    that still holds more by the next, and so on. Among rows equal in all earlier levels a
    level never decreases along ``order``, NULLs last. All other keys stay whole.

    Whole rows move once: dealt out by ranges of key and slice, they can be numbered where
    they are and are in order already. Keys and slices to cut are at most one per ``limit``
    rows.
    """
    keys = _cols(keys)
    staged, slices = df, []
    for i, level in enumerate(levels):
        group = [*keys, *slices]
        full = crowded(staged, group, limit)
        if full.isEmpty():
            break
        marked = _match(staged, full.select(*group, F.lit(True).alias("_full")), group, "left")
        # Paired with whether it is missing, a missing value stands last and differs from no cut.
        staged = marked.withColumn(f"_s{i}", F.when(F.col("_full"), F.struct(level.isNull(), level))).drop("_full")
        slices.append(f"_s{i}")
    group = [*keys, *slices]
    numbered = staged.repartitionByRange(*group).withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    if slices:
        before = Window.partitionBy(*keys).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
        sizes = staged.filter(F.col(slices[0]).isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
        offsets = materialize(sizes.select(*group, F.sum("_n").over(before).alias("_off")), "offsets")
        numbered = _match(numbered, offsets, group, "left").withColumn(name, (F.col(name) + F.coalesce("_off", F.lit(0))).cast("int"))
    return numbered.orderBy(*group, *order).select(*df.columns, name)


def running_last(df: DataFrame, keys, order_col: str, values: dict[str, Column], width: int = INTEGER_WIDTH) -> DataFrame:
    """For each row, the last non-NULL value of each expression over the key's rows up to
    and including this one in ``order_col`` order (NULL when there is none yet).

    ``order_col`` is a non-NULL integer column, unique within a key. ``values`` maps
    output names to expressions evaluated per row; wrap a value in a struct when an
    explicit NULL must count as a value.
    """
    keys = _cols(keys)
    staged = df.select("*", *[expr.alias(f"_v_{out}") for out, expr in values.items()]).withColumn(
        _SLICE, _slice(F.col(order_col), width)
    )
    upto = Window.partitionBy(*keys, _SLICE).orderBy(F.col(order_col)).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*", *[F.last(f"_v_{out}", ignorenulls=True).over(upto).alias(f"_l_{out}") for out in values]
    )
    tails = staged.groupBy(*keys, _SLICE).agg(
        *[
            F.max_by(F.col(f"_v_{out}"), F.when(F.col(f"_v_{out}").isNotNull(), F.col(order_col))).alias(f"_t_{out}")
            for out in values
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy(F.col(_SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        *keys, _SLICE, *[F.last(f"_t_{out}", ignorenulls=True).over(earlier).alias(f"_c_{out}") for out in values]
    )
    joined = _stitch(local, carried, keys, [f"_c_{out}" for out in values])
    return joined.select(
        *df.columns, *[F.coalesce(F.col(f"_l_{o}"), F.col(f"_c_{o}")).alias(o) for o in values]
    )


def running_max(df: DataFrame, keys, order_col: str, value: str, name: str, width: int = INTEGER_WIDTH) -> DataFrame:
    """Adds the largest non-NULL ``value`` over the key's rows up to and including each row.

    ``order_col`` is a non-NULL integer column; rows that share it within a key are taken in
    any order.
    """
    keys = _cols(keys)
    staged = df.withColumn(_SLICE, _slice(F.col(order_col), width))
    upto = Window.partitionBy(*keys, _SLICE).orderBy(F.col(order_col)).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_local", F.max(value).over(upto))
    earlier = Window.partitionBy(*keys).orderBy(F.col(_SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy(*keys, _SLICE).agg(F.max(value).alias("_n")).select(*keys, _SLICE, F.max("_n").over(earlier).alias("_off"))
    joined = _stitch(local, offsets, keys, ["_off"])
    return joined.withColumn(name, F.greatest("_off", "_local")).drop(_SLICE, "_local", "_off")


def last_before(events: DataFrame, asks: DataFrame, key: str) -> DataFrame:
    """For each ask (seq, ``key``), the last ``_val`` of the events (seq, ``key``, _val) on the
    same key before it, as ``_last``; both are merged on one time line per key."""
    kind = events.schema["_val"].dataType
    ev = events.select(F.col(key).alias("_key"), (F.col("seq") * 2 + 1).alias("_t"), "_val", F.lit(None).cast("bigint").alias("seq"))
    qs = asks.select(F.col(key).alias("_key"), (F.col("seq") * 2).alias("_t"), F.lit(None).cast(kind).alias("_val"), "seq")
    return running_last(ev.unionByName(qs), "_key", "_t", {"_last": F.col("_val")}).filter("seq is not null").select("seq", "_last")


def materialize(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back (cuts lineage)."""
    path = new_output_dir(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
