"""Independent jobs run side by side."""

import threading

import pytest

from deskspark.functions.parallel import side_by_side
from deskspark.sources import snapshot


def test_tables_of_a_snapshot_are_written_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=30)
    monkeypatch.setattr(snapshot, "write_table", lambda df, dest, name: both.wait())
    snapshot.write_tables({"users": spark.range(1), "projects": spark.range(1)}, "unused")


def test_results_keep_their_order_and_errors_are_raised(spark):
    assert side_by_side([lambda n=n: spark.range(n).count() for n in range(9)], most=3) == list(range(9))
    with pytest.raises(ZeroDivisionError):
        side_by_side([lambda: 1, lambda: 1 // 0])
