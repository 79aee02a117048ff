"""Values worked out by hand, with repeated versions and NULL keys in every case."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import intermediate
from fleetlens.plans.build import Build

RUN = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _t(hour, minute=0, day=1):
    return dt.datetime(2025, 3, day, hour, minute)


def _d(day, month=3):
    return dt.date(2025, month, day)


def _table(spark, schema, *rows):
    """Rows as dicts; what they leave out is NULL."""
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_ticket_histories_count_once_per_version_pair(spark):
    ticket = {"ticket_id": "t1", "rental_id": "r1", "user_id": "u1", "priority": "high", "created_at": _t(9)}
    tickets = _table(
        spark,
        "ticket_id string, rental_id string, user_id string, category string, subject string, description string, priority string, "
        "status string, channel string, satisfaction_rating long, created_at timestamp_ntz, updated_at timestamp_ntz",
        ticket, ticket, {"ticket_id": "t2"}, {"ticket_id": "t3"}, {"user_id": "u1"},
    )
    users = _table(spark, "user_id string, city_id string, city_name string", *[{"user_id": "u1", "city_id": "c1", "city_name": "Bonn"}] * 2, {"city_id": "c2"})
    changes = [("t1", "status", v, _t(h)) for v, h in (("in_progress", 12), ("in_progress", 10), ("escalated", 11), ("reopened", 14), ("resolved", 13), ("resolved", 15))]
    changes += [("t2", "status", "resolved", _t(8)), ("t3", "priority", "resolved", _t(8)), (None, "status", "escalated", _t(8))]
    history = spark.createDataFrame(changes, "ticket_id string, field_changed string, new_value string, changed_at timestamp_ntz")
    got = intermediate.ticket_lifecycle(tickets, users, history)
    columns = ("ticket_id", "user_city", "is_linked_to_rental", "reopen_count", "escalation_count", "ticket_has_escalation", "first_response_at", "first_escalated_at", "resolved_at")
    assert _values(got, *columns) == [
        ("t1", "Bonn", True, 4, 4, True, _t(10), _t(11), _t(15)),
        ("t2", None, False, 0, 0, False, None, None, _t(8)),
    ]


def test_issues_of_a_rental_meet_each_of_its_versions(spark):
    lifecycle = _table(
        spark,
        "rental_id string, ticket_support_rating long, ticket_created_at timestamp_ntz, ticket_has_escalation boolean, "
        "first_response_at timestamp_ntz, first_escalated_at timestamp_ntz, resolved_at timestamp_ntz",
        {"rental_id": "r1", "ticket_support_rating": 4, "ticket_created_at": _t(9), "ticket_has_escalation": False, "resolved_at": _t(11)},
        {"rental_id": "r1", "ticket_support_rating": 5, "ticket_created_at": _t(8), "ticket_has_escalation": True, "resolved_at": _t(10)},
        {"ticket_support_rating": 1, "ticket_created_at": _t(1)},
    )
    incidents = _table(
        spark,
        "rental_id string, severity string, police_report_filed boolean, estimated_cost double, reported_at timestamp_ntz",
        {"rental_id": "r1", "severity": "critical", "police_report_filed": True, "estimated_cost": 100.0, "reported_at": _t(7)},
        {"rental_id": "r1", "reported_at": _t(6)}, {"severity": "low", "estimated_cost": 5.0}, {"severity": "critical"},
    )
    version = {"rental_id": "r1", "user_id": "u1", "vehicle_id": "v1", "start_city_id": "c1"}
    base = _table(spark, "rental_id string, user_id string, vehicle_id string, start_city_id string", version, version, {"user_id": "u9"})
    got = intermediate.rental_issues(lifecycle, incidents, base)
    counts = ("rental_id", "user_id", "ticket_support_rating", "ticket_count", "incident_count", "critical_incident_count", "incidents_with_police_report_filed", "incident_estimated_cost")
    assert _values(got, *counts) == [("r1", "u1", 4.5, 2, 2, 1, 1, 100.0)] * 2 + [(None, None, None, 0, 2, 1, 0, 5.0)]
    flags = ("ticket_has_escalation", "has_support_ticket", "has_incident", "first_ticket_created_at", "ticket_resolved_at", "last_incident_reported_at")
    assert _values(got.where("rental_id = 'r1'"), *flags) == [(True, True, True, _t(8), _t(11), _t(7))] * 2


def test_refunds_without_a_rental_stay_apart_from_their_payments(spark):
    payments = _table(
        spark, "payment_id string, rental_id string, amount double, status string, method string, currency string",
        {"payment_id": "a", "rental_id": "r1", "amount": 10.0, "status": "succeeded", "method": "card", "currency": "USD"},
        {"payment_id": "b", "rental_id": "r1", "amount": 4.0, "status": "failed", "currency": "EUR"},
        {"payment_id": "c", "amount": 7.0, "status": "succeeded", "method": "wallet", "currency": "EUR"},
    )
    refunds = spark.createDataFrame([("a", 2.0), ("a", 1.0), ("c", 3.0), (None, 9.0), ("x", 9.0)], "payment_id string, amount double")
    promotions = spark.createDataFrame([("p", "fixed", 5.0)], "promo_id string, discount_type string, discount_amount double")
    version = {"rental_id": "r1", "end_time": _t(9), "rental_cost": 20.0, "currency": "EUR"}
    base = _table(spark, "rental_id string, promo_id string, rental_cost double, currency string, end_time timestamp_ntz", version, version, {"promo_id": "p"})
    rates = spark.createDataFrame([(_d(1), "USD", "EUR", 0.5)], "date date, from_currency string, to_currency string, rate double")
    got = intermediate.rental_payments(payments, refunds, promotions, base, rates)
    columns = ("rental_id", "paid_amount", "refunded_amount", "failed_amount", "wallet_paid_amount", "discount_amount", "net_revenue")
    # Both versions of r1 count: 2 x 10 x 0.5 paid, 2 x 3 x 0.5 refunded.
    assert _values(got, *columns) == [
        ("r1", 10.0, 3.0, 8.0, 0.0, 0.0, 7.0), (None, 0.0, 0.0, 0.0, 0.0, 5.0, 0.0), (None, 0.0, 3.0, 0.0, 0.0, 0.0, -3.0), (None, 7.0, 0.0, 0.0, 7.0, 0.0, 7.0),
    ]


def test_rows_without_a_key_do_not_meet_in_one_partition(spark):
    """Half of the rentals have no user; a shuffled join still deals them out."""
    from fleetlens.operators import spread_nulls

    rentals = spark.range(4000).select(F.col("id").cast("string").alias("rental_id"), F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("user_id"))
    users = spark.range(4000).select(F.col("id").cast("string").alias("user"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = rentals.join(users.hint("merge"), spread_nulls(F.col("user_id"), F.col("rental_id")) == F.col("user"), "left")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.where("user is not null").count() == 2000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 4000 and max(sizes) < 1.3 * 4000 / len(sizes) and len(sizes) > 1


def test_the_rental_base_is_not_shuffled_again_for_its_joins(spark, data_root, capsys):
    build = Build(spark, os.path.join(data_root, "sf0.001"), store=("rental_base", "rental_payments", "rental_issues"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        related = (build.rental_payments, build.rental_issues)
        joined = build.rental_base.select("rental_id", "end_time")
        for table in related:
            joined = joined.join(table.select("rental_id", table.columns[-1]), "rental_id", "left")
        joined.explain()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(rental_id") == len(related) and "Bucketed: true" in plan


@pytest.mark.parametrize("sent", ["1.10", "1e2", "-0.50", "1E-7", "12", "true"])
def test_numbers_in_text_fields_keep_their_spelling(spark, sent):
    from fleetlens.plans.staging import ENTITIES, stage

    data = '{"client": {"id": 5.0}, "id": %s, "name": "1.1"}' % sent
    raw = spark.createDataFrame([("market", data, dt.datetime(2025, 3, 1))], "entity string, data string, timestamp timestamp")
    row = stage(raw, ENTITIES["market"], "Europe/Berlin").first()
    assert row["market_id"] == sent
