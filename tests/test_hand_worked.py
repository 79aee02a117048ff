"""Results worked out by hand for rows that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.config import RunConfig
from fleetlens.functions.columns import parse_document, round_half_away, to_bigint, to_date_strict, to_double
from fleetlens.plans.build import Build
from fleetlens.plans.intermediate import rate_gaps

DAY = dt.date(2025, 3, 1)


def _at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def test_text_with_a_final_line_break_is_no_number_or_date(spark):
    rows = spark.createDataFrame([("12\n", "2025-03-01\n"), ("12", "2025-03-01")], "n string, d string")
    got = rows.select(to_bigint(F.col("n")), to_double(F.col("n")), to_date_strict(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (12, 12.0, DAY)]


def test_text_after_the_document_makes_it_unparsable(spark):
    rows = spark.createDataFrame([('{"id":"a"} more text',), ('{"id":"a"} \n',)], "data string")
    assert [r[0] for r in rows.select(parse_document(F.col("data"), ["id"]).getField("id")).collect()] == [None, "a"]


def test_a_huge_amount_is_rounded_to_itself(spark):
    rows = spark.createDataFrame([(1e30,), (83.295,), (None,)], "x double")
    assert [r[0] for r in rows.select(round_half_away(F.col("x"), 2)).collect()] == [1e30, 83.3, None]


def test_rate_gaps_with_a_missing_week_a_late_currency_and_a_zero_quote(spark):
    quotes = spark.createDataFrame(
        [
            (dt.date(2025, 3, 3), "EUR", "USD", 1.1), (dt.date(2025, 3, 3), "EUR", "USD", 1.2), (dt.date(2025, 3, 17), "EUR", "USD", 1.1),
            (dt.date(2025, 3, 3), "EUR", "CAD", 0.0), (dt.date(2025, 3, 5), "EUR", "CAD", 1.5),
            (dt.date(2025, 3, 3), "USD", "EUR", 0.9),
        ],
        "date date, from_currency string, to_currency string, rate double",
    )
    got = {tuple(r) for r in rate_gaps(quotes, dt.date(2025, 3, 3), dt.date(2025, 3, 18)).collect()}
    usd = {(dt.date(2025, 3, d), "USD", dt.date(2025, 3, 3), d - 3) for d in range(11, 17)}
    late = {(dt.date(2025, 3, d), "CAD", None, None) for d in (3, 4)}
    old = {(dt.date(2025, 3, d), "CAD", dt.date(2025, 3, 5), d - 5) for d in range(13, 19)}
    assert got == usd | late | old


@pytest.fixture
def raw_with_part_files(spark, data_root, tmp_path):
    """A raw folder whose rental table is a folder of several files."""
    source = os.path.join(data_root, "sf0.001", "raw_rental.parquet")
    raw = spark.read.parquet(source)
    cut = raw.select(F.percentile_approx("timestamp", 0.5)).first()[0]
    target = str(tmp_path / "raw" / "raw_rental.parquet")
    raw.where(F.col("timestamp") <= cut).repartition(3).write.parquet(target)
    return str(tmp_path / "raw"), target, raw.where(F.col("timestamp") > cut), os.path.join(data_root, "sf0.001")


def test_staging_reads_part_files_and_resumes_in_its_folder(spark, raw_with_part_files, tmp_path):
    folder, table, later, whole = raw_with_part_files
    run = str(tmp_path / "run")
    first = jobs.incremental_staging(spark, folder, run).count()
    assert first == spark.read.parquet(table).count()
    later.coalesce(2).write.mode("append").parquet(table)
    expected = sorted(map(str, jobs.stage_rentals(spark, whole).drop("loaded_at").collect()))
    for _ in range(2):
        staged = jobs.incremental_staging(spark, folder, run).drop("loaded_at")
        assert sorted(map(str, staged.collect())) == expected
    single = jobs.incremental_staging(spark, whole).drop("loaded_at")
    assert sorted(map(str, single.collect())) == expected


def test_documents_merge_into_an_earlier_state(spark, raw_with_part_files, tmp_path):
    folder, table, later, whole = raw_with_part_files
    jobs.latest_documents(spark, folder, out=str(tmp_path / "one"))
    later.write.parquet(str(tmp_path / "later" / "raw_rental.parquet"))
    merged = jobs.latest_documents(spark, str(tmp_path / "later"), previous=str(tmp_path / "one"), out=str(tmp_path / "two"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, jobs.latest_documents(spark, whole).collect()))


def test_explorers_show_each_record_once_with_the_newest_rental_version(spark, data_root):
    build = Build(spark, os.path.join(data_root, "sf0.001"), store=("rental_base", "support_tickets_fact"))
    newest = {}
    for r in build.rental_base.where("rental_id is not null").collect():
        version = (str(r["updated_at"] or ""), str(r["ingestion_timestamp"]))
        newest[r["rental_id"]] = max(newest.get(r["rental_id"], ((), "")), (version, r["rental_status"] or ""))
    tickets, incidents = build.tickets_explorer.collect(), build.incidents_explorer.collect()
    assert "rentals_fact" not in build._tables
    assert len(tickets) == build.support_tickets_fact.count() and len(incidents) == build.incidents_fact.count()
    linked = [r for r in tickets + incidents if r["rental_id"] in newest]
    assert len(linked) > 10 and all((r["rental_status"] or "") == newest[r["rental_id"]][1] for r in linked)
    assert all(r["rental_status"] is None for r in tickets + incidents if r["rental_id"] not in newest)


def test_totals_agree_with_the_fact_they_add_up(spark, data_root):
    build = Build(spark, os.path.join(data_root, "sf0.001"), store=("rental_base", "rental_payments", "rental_issues"))
    sums = ("gross_revenue_eur", "rental_cost_eur", "distance_km", "ticket_count", "incident_count", "rating_count")
    cents = [F.round(F.sum(c).cast("double"), 3).alias(c) for c in sums]
    day = ["vehicle_id", "user_city", "end_date"]
    fact = build.rentals_fact.groupBy(*day).agg(F.count("*").alias("n"), *cents)
    totals = build.rental_totals.groupBy(*day).agg(F.sum("fact_rows").alias("n"), *cents)
    assert fact.count() > 100
    assert fact.exceptAll(totals).isEmpty() and totals.exceptAll(fact).isEmpty()


def test_two_runs_into_one_folder_leave_one_copy_of_the_run_date_s_table(spark, data_root, tmp_path):
    raw_dir, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    first = jobs.users_enriched(spark, raw_dir, out_dir=out).agg(F.max("user_tenure_days"), F.count("*")).first()
    later = RunConfig(as_of=RunConfig().as_of + dt.timedelta(days=5))
    second = jobs.users_enriched(spark, raw_dir, later, out).agg(F.max("user_tenure_days"), F.count("*")).first()
    assert (second[0], second[1]) == (first[0] + 5, first[1])
    assert os.listdir(out) == ["users_enriched"]
