"""A small hand-worked run: four rentals, three users, two exchange-rate quotes.

All rows are made up for the test. Expected values were worked out by hand:
a dollar is worth 0.8 EUR through 2024-07-07 and 0.5 EUR afterwards, and
business dates are Berlin dates.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from fleetlens.config import RunConfig
from fleetlens.plans.build import Build
from fleetlens.sources import FX_QUOTE_SCHEMA, RAW_TABLES, raw_schema

UTC = dt.timezone.utc
AS_OF = dt.date(2024, 7, 10)


def _doc(**fields):
    return json.dumps(fields)


def _write(spark, folder, name, rows):
    schema = raw_schema(name)
    records = []
    for i, row in enumerate(rows):
        entity, payload = row if name in ("raw_catalog", "raw_support") else (None, row)
        ts = dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(minutes=i)
        base = (f"doc{name}{i:04d}", "insert", ts, payload, ts.date())
        records.append((entity, *base) if entity is not None else base)
    spark.createDataFrame(records, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def example(spark, scratch):
    folder = os.path.join(scratch, "worked_example")
    made = "2024-01-01T00:00:00Z"
    tables = {name: [] for name in RAW_TABLES}
    tables["raw_catalog"] = [
        ("market", _doc(id="m1", name="Central", created_at=made, updated_at=made)),
        ("country", _doc(id="us", market_id="m1", name="United States", iso_code="US", currency="USD",
                         created_at=made, updated_at=made)),
        ("country", _doc(id="de", market_id="m1", name="Germany", iso_code="DE", currency="EUR",
                         created_at=made, updated_at=made)),
        ("city", _doc(id="nyc", country_id="us", name="New York", timezone="America/New_York",
                      created_at=made, updated_at=made)),
        ("city", _doc(id="ber", country_id="de", name="Berlin", timezone="Europe/Berlin",
                      created_at=made, updated_at=made)),
        ("promotion", _doc(id="p10", code="TEN", discount_amount=10, discount_type="percentage",
                           start_date="2024-06-01", end_date=None, created_at=made)),
    ]
    tables["raw_user"] = [
        _doc(id="u1", city_id="nyc", email="u1@example.test", status="active",
             created_at="2024-01-01T12:00:00Z", updated_at="2024-01-01T12:00:00Z"),
        _doc(id="u2", city_id="ber", email="u2@example.test", status="active",
             created_at="2024-06-10T12:00:00Z", updated_at="2024-06-10T12:00:00Z"),
        _doc(id="u3", city_id="ber", email="u3@example.test", status="validated",
             created_at="2023-01-01T12:00:00Z", updated_at="2023-01-01T12:00:00Z"),
    ]

    def rental(rid, user, city, status, start, end, cost, promo=None):
        return _doc(id=rid, user_id=user, vehicle_id="v1", package_id=None, start_city_id=city,
                    end_city_id=city, promo_id=promo, reservation_id=None, incident_id=None,
                    start_time=start, end_time=end, status=status, distance_km=10,
                    final_cost=cost, created_at=start, updated_at=start)

    tables["raw_rental"] = [
        rental("r1", "u1", "nyc", "completed", "2024-07-01T21:50:50Z", "2024-07-01T22:20:10Z", 100, "p10"),
        rental("r2", "u1", "ber", "completed", "2024-07-03T08:00:00Z", "2024-07-03T09:00:00Z", 20),
        rental("r3", "u2", "nyc", "ongoing", "2024-07-09T10:00:00Z", None, 50),
        rental("r4", "u2", "ber", "completed", "2024-07-03T10:00:00Z", "2024-07-03T10:15:00Z", 5),
    ]

    def payment(pid, rid, amount, status, currency):
        return _doc(id=pid, rental_id=rid, user_id="u1", amount=amount, status=status, method="card",
                    currency=currency, created_at="2024-07-03T00:00:00Z")

    tables["raw_payment"] = [
        payment("pay1", "r1", 100, "failed", "USD"),
        payment("pay2", "r1", 90, "succeeded", "USD"),
        payment("pay3", "r2", 20, "refunded", "EUR"),
        payment("pay4", "r3", 50, "succeeded", "USD"),
    ]
    tables["raw_refund"] = [
        _doc(id="rf1", payment_id="pay2", amount=10, reason="late", created_at="2024-07-04T00:00:00Z"),
        _doc(id="rf2", payment_id="pay3", amount=20, reason="fault", created_at="2024-07-04T00:00:00Z"),
    ]
    for name, rows in tables.items():
        _write(spark, folder, name, rows)
    quotes = [(dt.date(2024, 7, 1), "EUR", "USD", 1.25), (dt.date(2024, 7, 8), "EUR", "USD", 2.0)]
    spark.createDataFrame(quotes, FX_QUOTE_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "fx_quotes.parquet")
    )
    config = RunConfig(as_of=AS_OF, loaded_at=dt.datetime(2024, 7, 10, 12, tzinfo=UTC))
    return Build(spark, folder, config, store=())


def test_rental_fact_amounts_in_euros(example):
    rows = {r.rental_id: r for r in example.rentals_fact.collect()}
    assert set(rows) == {"r1", "r2", "r3", "r4"}
    got = {
        rid: (r.end_date, r.rental_duration_min, r.rental_cost_eur, r.paid_amount_eur, r.failed_amount_eur,
              r.refunded_amount_eur, r.discount_amount_eur, r.gross_revenue_eur, r.net_revenue_eur)
        for rid, r in rows.items()
    }
    assert got["r1"] == (dt.date(2024, 7, 2), 30, 80.0, 72.0, 80.0, 8.0, 8.0, 80.0, 64.0)
    assert got["r2"] == (dt.date(2024, 7, 3), 60, 20.0, 0.0, 0.0, 20.0, 0.0, 0.0, -20.0)
    assert got["r3"] == (None, None, 50.0, 50.0, 0.0, 0.0, 0.0, 50.0, 50.0)
    assert got["r4"] == (dt.date(2024, 7, 3), 15, 5.0, None, None, None, None, None, None)


def test_daily_kpis_with_rolling_windows(example):
    rows = example.daily_kpis.collect()
    got = [
        (r.date.day, r.active_users, r.total_rentals, r.net_revenue, r.rolling_7d_net_revenue,
         r.rolling_7d_active_users, r.rolling_28d_net_revenue, r.rolling_28d_active_users)
        for r in rows
    ]
    expected = [(1, 0, 0, 0.0, 0.0, 0, 0.0, 0), (2, 1, 1, 64.0, 64.0, 1, 64.0, 1), (3, 2, 2, -20.0, 44.0, 2, 44.0, 2)]
    expected += [(d, 0, 0, 0.0, 44.0, 2, 44.0, 2) for d in range(4, 9)]
    expected += [(9, 0, 0, 0.0, -20.0, 2, 44.0, 2), (10, 0, 0, 0.0, 0.0, 0, 44.0, 2)]
    assert got == expected
    by_day = {r.date.day: r for r in rows}
    assert by_day[3].avg_revenue_per_user == -10.0
    assert by_day[1].avg_revenue_per_user is None


def test_user_lifecycle_stages(example):
    got = {r.user_id: (r.user_tenure_days, r.recency_days, r.lifecycle_stage) for r in example.user_lifecycle.collect()}
    assert got == {"u1": (191, 7, "active"), "u2": (30, 7, "new"), "u3": (556, None, "churned")}
