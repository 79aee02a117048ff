"""Reports that count each entity once, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import reports
from fleetlens.plans.staging import ENTITIES


def _at(day: int, hour: int = 9, month: int = 3) -> dt.datetime:
    return dt.datetime(2025, month, day, hour)


def _day(day: int) -> dt.date:
    return dt.date(2025, 3, day)


def test_the_current_record_of_an_entity(spark):
    rows = [
        ("d1", "insert", _at(1), '{"id":"a","n":1}'), ("d1", "update", _at(2), '{"id":"a","n":2}'),
        ("d2", "insert", _at(1), '{"id":"b"}'), ("d2", "delete", _at(1), '{"id":"b"}'),  # a delete wins at the same instant
        ("d3", "insert", _at(3), '{"id":"a","n":3}'),  # another document of the same rental
        ("d4", "insert", _at(1), '{"n":4}'), ("d5", "insert", _at(1), None),  # no id of their own
    ]
    raw = spark.createDataFrame(rows * 2, "document_id string, operation string, timestamp timestamp, data string")
    assert [r["data"] for r in reports.current_records(raw, ENTITIES["rental"]).collect()] == ['{"id":"a","n":3}']


def test_a_reservation_counts_once_with_its_furthest_outcome(spark):
    rows = [
        ("r1", "c1", "pending", _at(2)), ("r1", "c0", "converted_to_rental", _at(1)), ("r1", None, "cancelled", None),
        ("r2", "c0", "cancelled", _at(1)), ("r3", "c0", "unknown", _at(1)), ("r4", None, "expired", None), (None, "c0", "pending", _at(1)),
    ]
    got = reports.reservation_funnel(spark.createDataFrame(rows * 2, "reservation_id string, city_id string, status string, reserved_at timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {(_day(1), "c0", 3, 1, 1, 0, 0, 0, 2, 1 / 3), (None, None, 1, 0, 0, 1, 0, 0, 0, 0.0)}


def test_cohorts_keep_idle_months_and_leave_out_deleted_users(spark):
    rentals = [
        ("u1", "completed", _at(5, month=1)), ("u1", "completed", _at(6, month=1)), ("u1", "completed", _at(1)),
        ("u2", "completed", _at(31, month=1)), ("u3", "completed", _at(1)), ("u4", "completed", _at(1)),
        ("u3", "completed", _at(20)), ("u5", "cancelled", _at(1)), (None, "completed", _at(1)), ("u6", "completed", None),
    ]
    users = spark.createDataFrame([("u4", "active"), ("u4", "deleted"), ("u1", "banned"), (None, "deleted")], "user_id string, status string")
    got = reports.user_retention(spark.createDataFrame(rentals, "user_id string, status string, end_time timestamp_ntz"), users, _day(10))
    january, march = dt.date(2025, 1, 1), _day(1)
    assert {tuple(r) for r in got.collect()} == {(january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (march, 0, 1, 1, 1.0)}


def test_backlog_follows_the_last_status_of_each_day(spark):
    tickets = [
        ("t1", "low", _at(1), _at(1)), ("t1", "high", _at(1), _at(2)),  # the newest row sets the priority
        ("t2", "high", _at(3), _at(3)), ("t3", None, dt.datetime(2025, 2, 1), _at(1)), ("t4", "low", None, _at(1)),
    ]
    history = [
        ("t1", "status", "in_progress", _at(2), _at(2)), ("t1", "status", "escalated", _at(2, 10), _at(2)), ("t1", "status", "resolved", _at(4), _at(4)),
        ("t1", "priority", "open", _at(3), _at(3)), ("t1", "status", None, _at(3), _at(3)),
        ("t2", "status", "in_progress", _at(2), _at(2)),  # recorded before the ticket exists
        ("t3", "status", "reopened", _at(9), _at(9)), ("t9", "status", "open", _at(1), _at(1)),
    ]
    got = reports.support_backlog(
        spark.createDataFrame(tickets * 2, "ticket_id string, priority string, created_at timestamp_ntz, ingestion_timestamp timestamp_ntz"),
        spark.createDataFrame(history * 2, "ticket_id string, field_changed string, new_value string, changed_at timestamp_ntz, ingestion_timestamp timestamp_ntz"),
        _day(1), _day(4),
    )
    high = {(_day(1), "high", 1, 0, 0, 0, 1), (_day(2), "high", 0, 0, 1, 0, 0), (_day(3), "high", 0, 1, 1, 0, 1), (_day(4), "high", 0, 1, 0, 0, 1)}
    assert {tuple(r) for r in got.collect()} == high | {(_day(d), None, 1, 0, 0, 0, 1) for d in range(1, 5)}


def test_vehicles_count_where_and_how_each_day_leaves_them(spark):
    vehicles = [
        ("v1", "c1", "active", _at(1, month=2), _at(1)), ("v1", "c1", "maintenance", _at(2), _at(2)), ("v1", "c2", "active", _at(2, 10), _at(2)),
        ("v2", "c1", "active", None, _at(2)), ("v2", "c1", "decommissioned", _at(3), _at(3)), ("v3", "c1", None, _at(1), _at(1)),
    ]
    rentals = [("v1", "completed", _at(1), _at(2)), ("v1", "completed", _at(2), _at(2)), ("v2", "completed", _at(3), _at(9)), ("v2", "ongoing", _at(2), None), ("v2", "completed", None, _at(2))]
    got = reports.fleet_availability(
        spark.createDataFrame(vehicles * 2, "vehicle_id string, city_id string, status string, updated_at timestamp_ntz, ingestion_timestamp timestamp_ntz"),
        spark.createDataFrame(rentals, "vehicle_id string, status string, start_time timestamp_ntz, end_time timestamp_ntz"),
        _day(1), _day(3),
    )
    assert {tuple(r) for r in got.collect()} == {
        (_day(1), "c1", 1, 1, 0, 0, 1, 1.0), (_day(2), "c2", 1, 1, 0, 0, 1, 1.0), (_day(2), "c1", 1, 1, 0, 0, 0, 0.0),
        (_day(3), "c2", 1, 1, 0, 0, 0, 0.0), (_day(3), "c1", 1, 0, 0, 1, 0, None),
    }


def test_package_revenue_converts_payments_and_their_refunds(spark):
    rentals = [("r1", "p1", "c1", "completed", _at(1), 5.0), ("r2", "p1", "c1", "completed", _at(2), 7.0), ("r3", "p9", None, "completed", None, 1.0), ("r4", "p1", "c1", "ongoing", None, 9.0)]
    payments = [("a", "r1", 10.0, "succeeded", "USD"), ("b", "r1", 4.0, "refunded", "USD"), ("c", "r1", 3.0, "succeeded", "EUR"), ("d", "r2", 8.0, "failed", "EUR"), ("e", None, 8.0, "succeeded", "EUR")]
    refunds = [("x", "a", 2.0), ("y", "b", 4.0), ("z", "unknown", 1.0)]
    got = reports.package_revenue(
        spark.createDataFrame(rentals, "rental_id string, package_id string, start_city_id string, status string, end_time timestamp_ntz, distance_km double"),
        spark.createDataFrame(payments, "payment_id string, rental_id string, amount double, status string, currency string"),
        spark.createDataFrame(refunds, "refund_id string, payment_id string, amount double"),
        spark.createDataFrame([("p1", "daily")], "package_id string, package_name string"),
        spark.createDataFrame([("c1", "central")], "geo_city_id string, geo_market_name string"),
        spark.createDataFrame([(_day(1), "USD", 0.5)], "date date, from_currency string, rate double"),
    )
    rows = {r["package_name"]: tuple(r) for r in got.collect()}
    # Paid 10 x 0.5 + 3; refunded (2 + 4) x 0.5.
    assert rows["daily"] == (_day(1), "daily", "central", 2, 12.0, pytest.approx(8.0), pytest.approx(3.0), pytest.approx(5.0), pytest.approx(2.5))
    assert rows[None] == (None, None, None, 1, 1.0, 0.0, 0.0, 0.0, 0.0)
