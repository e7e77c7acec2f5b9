"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.functions.ranking import materialize


# So many links (16 bytes each) are joined in one task, which spares the passes.
FEW_LINKS = 1_000_000


def joined(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that hold ``nodes`` -> a link from each node they join to the smallest one
    that it reaches."""
    known, at = np.unique(nodes, return_inverse=True)
    a, b, root = at[a], at[b], np.arange(len(known))
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            break
        for end in (a, b):
            np.minimum.at(root, root[end], low)
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(known)))
    return known[moved], known[root[moved]]


def _join_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All links (a, b) of different nodes -> node, root."""
    ends = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if ends:
        a, b = (np.concatenate(x) for x in zip(*ends))
        rows = np.arange(len(a))
        nodes, roots = joined(np.concatenate([a, b]), rows, rows + len(a))
        own = np.unique(roots)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in ([nodes, own], [roots, own])], names=["node", "root"])


def components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """Columns a, b (bigint) -> one row (node, root) per node that has a link; root is
    the smallest node it reaches.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it knows, until the links form stars; the number of passes grows with
    the logarithm of the longest chain. Every pass is written to the shared work folder. At
    most ``few`` links are joined at once instead.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(links.filter("a != b").distinct(), "links")
    if current.count() <= few:
        return materialize(current.repartition(1).mapInArrow(_join_few, "node bigint, root bigint"), "components")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        up = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = materialize(up.filter("a != b").distinct(), "links")
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(low, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = materialize(down.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        seen = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first()
        if seen == state:
            break
        state = seen
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
