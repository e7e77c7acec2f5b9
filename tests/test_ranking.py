"""Skew-safe ranking helpers equal a brute-force ranking, with hot keys spread over
many slices (a tiny slice width forces it)."""

import random

from pyspark.sql import functions as F

from deskspark.functions.ranking import crowded_positions, positions, running_last, top_k


def _frame(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(10_000), n):
        # one hot key holds about half the rows; a few rows have a NULL key
        key = 1 if rnd.random() < 0.5 else rnd.choice([2, 3, 4, None])
        value = rnd.choice([None, None, rnd.randint(0, 99)])
        rows.append((key, seq, value))
    return spark.createDataFrame(rows, "k bigint, seq bigint, v bigint"), rows


def test_positions_match_brute_force(spark):
    df, rows = _frame(spark)
    got = {r["seq"]: r["pos"] for r in positions(df, "k", [F.col("seq").asc()], slice_by=F.col("seq"), width=16, name="pos").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        for i, seq in enumerate(sorted(r[1] for r in rows if r[0] == key), start=1):
            want[seq] = i
    assert got == want


def test_positions_with_time_order_and_nulls(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    data = [(1, i, None if i % 9 == 0 else base + dt.timedelta(minutes=(i * 37) % 500)) for i in range(200)]
    df = spark.createDataFrame(data, "k bigint, id bigint, created_at timestamp_ntz")
    from deskspark.functions.columns import epoch_millis

    out = positions(
        df, "k", [F.col("created_at").asc_nulls_last(), F.col("id").asc()], slice_by=epoch_millis("created_at"), width=60_000
    ).collect()
    got = {r["id"]: r["position"] for r in out}
    order = sorted(data, key=lambda r: (r[2] is None, r[2] or base, r[1]))
    assert got == {r[1]: i for i, r in enumerate(order, start=1)}


def test_crowded_time_stamps_are_numbered_in_parts(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    rnd = random.Random(5)
    # Key 1 has 150 rows of one time stamp and 40 without any; the rest is spread over hours.
    stamps = [base] * 150 + [None] * 40 + [base + dt.timedelta(seconds=rnd.randrange(9000), microseconds=rnd.randrange(3)) for _ in range(110)]
    data = [(1 if i < 220 else rnd.choice([2, None]), i, t) for i, t in enumerate(stamps)]
    df = spark.createDataFrame(rnd.sample(data, len(data)), "k bigint, id bigint, created_at timestamp_ntz")
    levels = [F.date_trunc("hour", "created_at"), F.date_trunc("second", "created_at"), F.col("created_at"), F.floor(F.col("id") / 8)]
    order = [F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    want = {}
    for key in {r[0] for r in data}:
        for i, r in enumerate(sorted((r for r in data if r[0] == key), key=lambda r: (r[2] is None, r[2] or base, r[1])), start=1):
            want[r[1]] = i
    for limit in (10, 1000):
        out = crowded_positions(df, "k", order, levels, limit=limit)
        assert out.columns == ["k", "id", "created_at", "position"]
        assert {r["id"]: r["position"] for r in out.collect()} == want


def test_crowded_keys_keep_missing_keys_and_repeated_rows_in_order(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    # Every row comes twice; some have no key, some no time stamp.
    data = [(k, i, None if i % 7 == 0 else base + dt.timedelta(hours=i % 50)) for i in range(60) for k in (None, 1, 1 + i % 3)] * 2
    df = spark.createDataFrame(random.Random(2).sample(data, len(data)), "k bigint, id bigint, created_at timestamp_ntz").repartition(3)
    order = [F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    want, seen = [], {}
    for k, i, t in sorted(data, key=lambda r: (r[0] is not None, r[0] or 0, r[2] is None, r[2] or base, r[1])):
        seen[k] = seen.get(k, 0) + 1
        want.append((k, i, t, seen[k]))
    for limit in (5, 100, 1000):
        out = crowded_positions(df, "k", order, [F.date_trunc("day", "created_at"), F.col("created_at")], limit=limit)
        assert [tuple(r) for r in out.collect()] == want


def test_running_last_matches_brute_force(spark):
    df, rows = _frame(spark, seed=11)
    out = running_last(df, "k", "seq", {"last_v": F.col("v"), "last_s": F.when(F.col("v") > 50, F.struct(F.col("v").alias("x")))}, width=8)
    got = {r["seq"]: (r["last_v"], r["last_s"]["x"] if r["last_s"] is not None else None) for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        last_v = last_s = None
        for _, seq, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if v is not None:
                last_v = v
                if v > 50:
                    last_s = v
            want[seq] = (last_v, last_s)
    assert got == want


def test_top_k(spark):
    df, rows = _frame(spark, seed=3)
    got = {(r["k"], r["rank"]): r["seq"] for r in top_k(df, "k", [F.col("seq").desc()], 5).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        for i, seq in enumerate(sorted((r[1] for r in rows if r[0] == key), reverse=True)[:5], start=1):
            want[(key, i)] = seq
    assert got == want


def test_top_k_with_ties(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 4), (1, 3), (2, None), (2, None)], "k bigint, v bigint")
    out = top_k(df, "k", [F.col("v").desc_nulls_last()], 2, ties=True).collect()
    assert sorted(map(tuple, out), key=str) == [(1, 4, 2), (1, 5, 1), (1, 5, 1), (2, None, 1), (2, None, 1)]
