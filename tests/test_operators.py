"""Table operators against brute-force versions on small built tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens.config import configure_session
from fleetlens.operators import (
    current_documents,
    date_spine,
    entity_days,
    forward_fill,
    live_documents,
    merge_batch,
    merge_on,
    recent_rows,
    rolling_distinct_count,
)
from fleetlens.sources import CHANGE_RECORD_SCHEMA


def test_rolling_distinct_count_matches_brute_force(spark):
    configure_session(spark)
    rng = random.Random(7)
    start = dt.date(2024, 6, 20)
    # One very busy user, many occasional ones, repeats and a NULL user.
    rows = [("hot", start + dt.timedelta(days=rng.randrange(60))) for _ in range(300)]
    rows += [(f"u{rng.randrange(40)}", start + dt.timedelta(days=rng.randrange(60))) for _ in range(200)]
    rows += [(None, start), ("u1", None)]
    activity = spark.createDataFrame(rows, "user_id string, date date")
    days = date_spine(spark, dt.date(2024, 7, 1), dt.date(2024, 8, 30))
    for window in (1, 7, 28):
        got = {
            r.date: r.n
            for r in rolling_distinct_count(activity, "user_id", "date", days, window, "n").collect()
        }
        for d in got:
            lo = d - dt.timedelta(days=window - 1)
            expected = len({u for u, a in rows if u is not None and a is not None and lo <= a <= d})
            assert got[d] == expected, (window, d)


def test_forward_fill_carries_last_value_and_seeds_from_earlier(spark):
    configure_session(spark)
    events = spark.createDataFrame(
        [("USD", dt.date(2024, 6, 24), 0.9), ("USD", dt.date(2024, 7, 8), 0.5), ("CAD", dt.date(2024, 7, 3), 0.7)],
        "currency string, date date, rate double",
    )
    wanted = spark.createDataFrame(
        [(c, dt.date(2024, 7, 1) + dt.timedelta(days=i)) for c in ("USD", "CAD") for i in range(10)],
        "currency string, date date",
    )
    got = {(r.currency, r.date): r.rate for r in forward_fill(events, wanted, ["currency"], "date", "rate").collect()}
    assert got[("USD", dt.date(2024, 7, 1))] == 0.9
    assert got[("USD", dt.date(2024, 7, 8))] == 0.5
    assert got[("CAD", dt.date(2024, 7, 2))] is None
    assert got[("CAD", dt.date(2024, 7, 3))] == 0.7
    assert got[("CAD", dt.date(2024, 7, 10))] == 0.7


def test_entity_days_generates_inclusive_ranges_and_skips_bad_ones(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2024, 7, 1), dt.date(2024, 7, 3)), ("b", dt.date(2024, 7, 5), dt.date(2024, 7, 4)),
         ("c", None, dt.date(2024, 7, 4)), ("d", dt.date(2024, 7, 9), dt.date(2024, 7, 9))],
        "k string, lo date, hi date",
    )
    got = sorted((r.k, r.date) for r in entity_days(df, F.col("lo"), F.col("hi")).collect())
    assert got == [("a", dt.date(2024, 7, d)) for d in (1, 2, 3)] + [("d", dt.date(2024, 7, 9))]


def test_merge_on_keeps_null_keys_apart(spark):
    a = spark.createDataFrame([("r1", 1), (None, 2)], "rental_id string, x int")
    b = spark.createDataFrame([("r1", 10), ("r2", 20), (None, 30)], "rental_id string, y int")
    got = sorted(merge_on(["rental_id"], a, b).collect(), key=lambda r: (r.rental_id or "", r.x or 0, r.y or 0))
    assert [(r.rental_id, r.x, r.y) for r in got] == [(None, None, 30), (None, 2, None), ("r1", 1, 10), ("r2", None, 20)]


def _records(spark, rows):
    return spark.createDataFrame(
        [(d, op, dt.datetime(2024, 7, 1, 0, 0, s, tzinfo=dt.timezone.utc), data, dt.date(2024, 7, 1))
         for d, op, s, data in rows],
        CHANGE_RECORD_SCHEMA,
    )


def test_document_state_batches_equal_whole_and_reapplying_changes_nothing(spark):
    configure_session(spark)
    batches = [
        [("d1", "insert", 1, '{"v":1}'), ("d2", "insert", 2, '{"v":2}'), ("d3", "insert", 3, None)],
        [("d1", "update", 4, '{"v":3}'), ("d2", "delete", 5, None), ("d1", "update", 4, '{"v":3}')],
        [("d3", "update", 6, '{"v":4}'), ("d2", "update", 1, '{"v":0}')],
    ]
    whole = current_documents(_records(spark, [r for b in batches for r in b]))
    state = _records(spark, []).limit(0)
    for batch in batches:
        state = merge_batch(state, _records(spark, batch))
    again = merge_batch(state, _records(spark, batches[1]))
    as_rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert as_rows(live_documents(state)) == as_rows(whole)
    assert as_rows(live_documents(again)) == as_rows(whole)
    assert {r.document_id for r in whole.collect()} == {"d1", "d3"}


def test_recent_rows_anchors_on_each_groups_newest_record(spark):
    configure_session(spark)
    t = lambda d, h=0: dt.datetime(2024, 7, d, h, tzinfo=dt.timezone.utc)
    rows = [("a", "x1", t(1)), ("a", "x2", t(20)), ("a", "x3", t(31)), ("b", "y1", t(2)), ("b", "y2", t(3))]
    df = spark.createDataFrame(
        [(e, d, "insert", ts, None, ts.date()) for e, d, ts in rows],
        "entity string, document_id string, operation string, timestamp timestamp, data string, date date",
    )
    kept = sorted(r.document_id for r in recent_rows(df, 12, by="entity").collect())
    assert kept == ["x2", "x3", "y1", "y2"]
    assert sorted(r.document_id for r in recent_rows(df, 12).collect()) == ["x2", "x3"]
