"""Runnable jobs: one function per table or report, each ``(spark, raw_dir)``.

``raw_dir`` is the folder holding the raw change-record tables and the
exchange-rate quotes (``<name>.parquet`` each). Each job builds what it needs
from those inputs. Jobs that store their table also take the run parameters
(``config``, such as the run date) and a folder (``out_dir``) in which every
run replaces the table; without one, each run writes to a fresh folder below
the session's shared folder. Staged tables and
explorer views are published as session views, and the remaining results
(the rental fact, euro costs, rolling users, recent change records) are
returned as lazy plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import quality
from fleetlens.operators.tables import live_documents, merge_batch, recent_rows
from fleetlens.config import DEFAULT_AS_OF, RunConfig
from fleetlens.plans import build as model
from fleetlens.plans.build import Build
from fleetlens.plans.intermediate import rate_gaps
from fleetlens.plans.pipeline import development_config, run_build
from fleetlens.sources import new_run_dir, publish_view, read_fx_quotes, read_raw, read_table, write_table
from fleetlens.streaming import read_staged, start_staging


# Shared inputs worth storing once per job, by the jobs that read them more
# than once: the rental base feeds payments (three times), ratings, issues
# and the fact; the user-day metrics feed the KPI and user marts twice or
# more. Jobs that read them once keep them in the lazy plan.
RENTAL_HUB = ("rental_base",)
USER_DAY_HUB = ("rental_base", "user_daily_metrics")


def _stored(
    spark: SparkSession,
    raw_dir: str,
    name: str,
    hubs: tuple[str, ...] = (),
    config: RunConfig | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build ``name`` (storing ``hubs`` on the way), write it, return the stored table."""
    b = Build(spark, raw_dir, config, store_dir=out_dir, store=(*hubs, name))
    return b.table(name)


def _lazy(spark: SparkSession, raw_dir: str, name: str, hubs: tuple[str, ...] = ()) -> DataFrame:
    """Build ``name`` as a plan over the raw tables (and any stored ``hubs``)."""
    return Build(spark, raw_dir, store=hubs).table(name)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and return the stored table."""
    return spark.read.parquet(write_table(df, f"{new_run_dir(spark, 'fleetlens-check')}/{name}"))


def _published(spark: SparkSession, raw_dir: str, name: str, hubs: tuple[str, ...] = ()) -> DataFrame:
    """Build ``name`` and publish it as a session view without storing rows."""
    return publish_view(_lazy(spark, raw_dir, name, hubs), name)


# -- staging -----------------------------------------------------------------


def stage_markets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Market change records typed into a staged market table."""
    return _published(spark, raw_dir, "stage_markets")


def stage_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Country change records typed; names and codes left as sent."""
    return _published(spark, raw_dir, "stage_countries")


def stage_cities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """City change records typed into a staged city table."""
    return _published(spark, raw_dir, "stage_cities")


def stage_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """User change records typed, with cleaned email and status."""
    return _published(spark, raw_dir, "stage_users")


def stage_vehicle_models(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicle model change records typed into a staged model table."""
    return _published(spark, raw_dir, "stage_vehicle_models")


def stage_vehicle_fleets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicle fleet change records typed into a staged fleet table."""
    return _published(spark, raw_dir, "stage_vehicle_fleets")


def stage_vehicles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicle change records typed, with status and energy levels."""
    return _published(spark, raw_dir, "stage_vehicles")


def stage_trip_packages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trip package change records typed into a staged package table."""
    return _published(spark, raw_dir, "stage_trip_packages")


def stage_promotions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Promotion change records typed, with dated validity windows."""
    return _published(spark, raw_dir, "stage_promotions")


def stage_user_promotions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Promotion grants and redemptions typed (no key of their own)."""
    return _published(spark, raw_dir, "stage_user_promotions")


def stage_reservations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reservation change records typed into a staged reservation table."""
    return _published(spark, raw_dir, "stage_reservations")


def stage_rentals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rental change records typed, with cost, distance and created date."""
    return _published(spark, raw_dir, "stage_rentals")


def stage_rental_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rental rating records typed into a staged rating table."""
    return _published(spark, raw_dir, "stage_rental_ratings")


def stage_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment attempts typed; currency stays as sent."""
    return _published(spark, raw_dir, "stage_payments")


def stage_refunds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refund records typed into a staged refund table."""
    return _published(spark, raw_dir, "stage_refunds")


def stage_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incident change records typed, with type, severity, cost and police flag."""
    return _published(spark, raw_dir, "stage_incidents")


def stage_support_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Support ticket change records typed into a staged ticket table."""
    return _published(spark, raw_dir, "stage_support_tickets")


def stage_ticket_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ticket field-change records typed into a staged history table."""
    return _published(spark, raw_dir, "stage_ticket_history")


def stage_fx_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly EUR exchange-rate quotes typed into a staged quote table."""
    return _published(spark, raw_dir, "stage_fx_rates")


# -- intermediate ------------------------------------------------------------


def fx_daily_rates(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Daily euro rate per foreign currency, last weekly quote carried forward."""
    return _stored(spark, raw_dir, "fx_daily_rates", (), config, out_dir)


def users_enriched(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Users with geography, tenure band and status flags."""
    return _stored(spark, raw_dir, "users_enriched", (), config, out_dir)


def vehicles_enriched(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Vehicles with model, fleet and city attributes and an active flag."""
    return _stored(spark, raw_dir, "vehicles_enriched", (), config, out_dir)


def rental_base(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rentals with reservation, package, geography, duration and currency."""
    return _stored(spark, raw_dir, "rental_base", (), config, out_dir)


def rental_cost_eur(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each rental's cost in euros at its end date's forward-filled rate."""
    return _lazy(spark, raw_dir, "rental_cost_eur")


def rental_payments(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Per rental: paid, failed, refunded and discount in euros, gross and net."""
    return _stored(spark, raw_dir, "rental_payments", RENTAL_HUB, config, out_dir)


def rental_ratings(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Per rated rental: mean score, count, first delay and star flags."""
    return _stored(spark, raw_dir, "rental_ratings", (), config, out_dir)


def ticket_lifecycle(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Per ticket: reopens, escalations and first response/escalation/resolution."""
    return _stored(spark, raw_dir, "ticket_lifecycle", (), config, out_dir)


def rental_issues(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Per rental: support tickets and incidents combined."""
    return _stored(spark, raw_dir, "rental_issues", RENTAL_HUB, config, out_dir)


# -- dimensions --------------------------------------------------------------


def dates_dim(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """The reporting calendar: one row per day with calendar parts and names."""
    return _stored(spark, raw_dir, "dates_dim", (), config, out_dir)


def cities_dim(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """City dimension with country name, ISO code and market."""
    return _stored(spark, raw_dir, "cities_dim", (), config, out_dir)


def promotions_dim(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Promotion dimension: current copy of the staged promotions."""
    return _stored(spark, raw_dir, "promotions_dim", (), config, out_dir)


def users_dim(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """User dimension: current copy of the enriched users."""
    return _stored(spark, raw_dir, "users_dim", (), config, out_dir)


def vehicles_dim(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Vehicle dimension: current copy of the enriched vehicles."""
    return _stored(spark, raw_dir, "vehicles_dim", (), config, out_dir)


# -- facts -------------------------------------------------------------------


def rentals_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Central rental fact: one wide row per rental with all context in euros."""
    return _lazy(spark, raw_dir, "rentals_fact", RENTAL_HUB)


def support_tickets_fact(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Ticket fact with response/resolution times and service-target outcomes."""
    return _stored(spark, raw_dir, "support_tickets_fact", (), config, out_dir)


def incidents_fact(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Incident fact with status, type, severity, cost and hours to resolution."""
    return _stored(spark, raw_dir, "incidents_fact", (), config, out_dir)


def rental_promotions_fact(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every promotion with each rental that used it, discount in euros."""
    return _stored(spark, raw_dir, "rental_promotions_fact", (), config, out_dir)


def user_daily_metrics(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each user's completed rentals summed per end date."""
    return _stored(spark, raw_dir, "user_daily_metrics", RENTAL_HUB, config, out_dir)


def vehicle_daily_metrics(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each vehicle's completed rentals summed per end date."""
    return _stored(spark, raw_dir, "vehicle_daily_metrics", RENTAL_HUB, config, out_dir)


def promotion_daily_metrics(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each promotion's rentals, revenue, discounts and redemptions per day."""
    return _stored(spark, raw_dir, "promotion_daily_metrics", RENTAL_HUB, config, out_dir)


# -- marts -------------------------------------------------------------------


def daily_kpis(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Company-wide daily rider KPIs with rolling revenue and distinct users."""
    return _stored(spark, raw_dir, "daily_kpis", USER_DAY_HUB, config, out_dir).orderBy("date")


def users_360(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every user's lifetime profile."""
    return _stored(spark, raw_dir, "users_360", USER_DAY_HUB, config, out_dir)


def user_lifecycle(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every user classified as new, active, at risk or churned."""
    return _stored(spark, raw_dir, "user_lifecycle", RENTAL_HUB, config, out_dir)


def support_daily_kpis(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Daily support measures by created and by resolved date."""
    return _stored(spark, raw_dir, "support_daily_kpis", RENTAL_HUB, config, out_dir)


def promotion_performance(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each promotion's daily measures and discount payback over its active days."""
    return _stored(spark, raw_dir, "promotion_performance", RENTAL_HUB, config, out_dir)


def incidents_daily(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Daily incident measures by created and by resolved date."""
    return _stored(spark, raw_dir, "incidents_daily", RENTAL_HUB, config, out_dir)


def vehicle_utilization(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """A zero-filled row per vehicle and day since its creation."""
    return _stored(spark, raw_dir, "vehicle_utilization", RENTAL_HUB, config, out_dir)


def rentals_explorer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Self-serve view of the rental fact, euro amounts under plain names."""
    return _published(spark, raw_dir, "rentals_explorer", RENTAL_HUB)


def tickets_explorer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Self-serve view of every ticket with its rental's context."""
    return _published(spark, raw_dir, "tickets_explorer", RENTAL_HUB)


def incidents_explorer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Self-serve view of every incident with its rental's context."""
    return _published(spark, raw_dir, "incidents_explorer", RENTAL_HUB)


def rolling_distinct_users(spark: SparkSession, raw_dir: str, days: int = 7) -> DataFrame:
    """Exact distinct users with completed rentals per trailing ``days``-day window."""
    b = Build(spark, raw_dir, store=RENTAL_HUB)
    return model.rolling_distinct_users(b, days)


def rolling_distinct_users_28(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact distinct users with completed rentals per trailing 28-day window."""
    return rolling_distinct_users(spark, raw_dir, 28)


def fx_rate_gaps(spark: SparkSession, raw_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Days on which a currency's rate is missing or older than a week."""
    config = config or RunConfig()
    return rate_gaps(read_fx_quotes(spark, raw_dir), config.calendar_start, config.as_of)


def package_revenue(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Trip packages by month and market: rentals, distance and net euro revenue."""
    return _stored(spark, raw_dir, "package_revenue", (), config, out_dir)


def reservation_funnel(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """What became of each day's reservations, per city."""
    return _stored(spark, raw_dir, "reservation_funnel", (), config, out_dir)


def user_retention(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """The share of each monthly rider cohort that still rents in later months."""
    return _stored(spark, raw_dir, "user_retention", (), config, out_dir)


def support_backlog(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Tickets in each open state at the end of every day, by priority."""
    return _stored(spark, raw_dir, "support_backlog", (), config, out_dir)


def fleet_availability(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each city's vehicles per day by status, and the share of active ones rented."""
    return _stored(spark, raw_dir, "fleet_availability", (), config, out_dir)


def vehicle_conflicts(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rentals of one vehicle that overlap in time: double bookings and late returns."""
    return _stored(spark, raw_dir, "vehicle_conflicts", (), config, out_dir)


def user_history(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each user's status and city as dated periods."""
    return _stored(spark, raw_dir, "user_history", (), config, out_dir)


def payment_reconciliation(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each completed rental's charge against payments and refunds."""
    return _stored(spark, raw_dir, "payment_reconciliation", (), config, out_dir)


def payload_changes(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every key and value type that each source has sent, with its first and last date."""
    return _stored(spark, raw_dir, "payload_changes", (), config, out_dir)


def demand_forecast(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Expected rentals per city and day for the four weeks after the run date.

    The default run date lies four weeks before the usual one, so that the
    forecast can be compared with what happened.
    """
    config = config or RunConfig(as_of=DEFAULT_AS_OF - dt.timedelta(days=28))
    return _stored(spark, raw_dir, "demand_forecast", (), config, out_dir)


# -- whole runs ----------------------------------------------------------------


def daily_refresh(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """The daily build over the whole raw tables; returns the daily KPI rows.

    ``config`` sets the business date. Every table in ``out_dir`` is replaced
    (by default a fresh folder below the session's shared one), views are
    published, and the audit report is stored beside them.
    """
    result = run_build(spark, raw_dir, out_dir or new_run_dir(spark, "fleetlens-daily"), config or RunConfig())
    return result.table("daily_kpis").orderBy("date")


def dev_window_build(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """The development build: transactional sources keep their last 30 days."""
    result = run_build(spark, raw_dir, out_dir or new_run_dir(spark, "fleetlens-dev"), development_config(config))
    return result.table("daily_kpis").orderBy("date")


def quality_audit(
    spark: SparkSession, raw_dir: str, config: RunConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Violation count, severity and status of every declared data check."""
    result = run_build(spark, raw_dir, out_dir or new_run_dir(spark, "fleetlens-audit"), config or RunConfig())
    return result.report


# -- change records ----------------------------------------------------------


def dev_recent_rows(spark: SparkSession, raw_dir: str, table: str = "raw_rental", days: int = 30) -> DataFrame:
    """Change records of the last ``days`` days before the table's newest record.

    Tables that hold several entities are anchored per entity.
    """
    raw = read_raw(spark, raw_dir, table)
    by = "entity" if "entity" in raw.columns else None
    return recent_rows(raw, days, by=by)


def latest_documents(
    spark: SparkSession, raw_dir: str, table: str = "raw_rental", previous: str | None = None, out: str | None = None
) -> DataFrame:
    """The current version of each captured document (deleted ones removed).

    The change records are merged as one batch into the state stored at
    ``previous``, or into an empty one. The new state keeps each document's
    newest record (deletes included, so later batches merge correctly) and is
    stored at ``out``, by default in a fresh folder; the live documents are
    read from it.
    """
    records = read_raw(spark, raw_dir, table)
    state = read_table(spark, previous) if previous else records.limit(0)
    path = out or f"{new_run_dir(spark, 'fleetlens-documents')}/{table}_state"
    return live_documents(spark.read.parquet(write_table(merge_batch(state, records), path)))


def incremental_staging(spark: SparkSession, raw_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stage rental change records as a stream and return the staged table.

    The stream processes every file of the raw rental table that has arrived
    and stops. A later call with the same ``run_dir`` stages new files only.
    """
    run_dir = run_dir or new_run_dir(spark, "fleetlens-stream")
    # Written as a pattern, since a stream accepts a plain path for folders only.
    source = f"{raw_dir}/{{raw_rental.parquet}}"
    start_staging(spark, source, f"{run_dir}/stage_rentals", f"{run_dir}/checkpoint", entity="rental").awaitTermination()
    return read_staged(spark, f"{run_dir}/stage_rentals")


# -- data checks ---------------------------------------------------------------


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged rentals without a rental id."""
    b = Build(spark, raw_dir, store=())
    return _written(spark, quality.not_null(b.stage_rentals, "rental_id"), "check_not_null")


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rental ids staged more than once, with their counts."""
    b = Build(spark, raw_dir, store=())
    return _written(spark, quality.unique(b.stage_rentals, "rental_id"), "check_unique")


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment currencies outside EUR, USD, CAD and GBP, with their counts."""
    b = Build(spark, raw_dir, store=())
    found = quality.accepted_values(b.stage_payments, "currency", ["EUR", "USD", "CAD", "GBP"])
    return _written(spark, found, "check_accepted_values")


def check_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refunds whose payment id matches no staged payment."""
    b = Build(spark, raw_dir, store=())
    found = quality.references(b.stage_refunds, "payment_id", b.stage_payments, "payment_id")
    return _written(spark, found, "check_references")


def check_unique_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exchange-rate quotes repeated for one date and currency pair."""
    b = Build(spark, raw_dir, store=())
    found = quality.unique_together(b.stage_fx_rates, ["date", "from_currency", "to_currency"])
    return _written(spark, found, "check_unique_together")


def check_expression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicle-days whose net revenue exceeds gross revenue."""
    found = quality.holds(vehicle_utilization(spark, raw_dir), F.expr("net_revenue <= gross_revenue"))
    return _written(spark, found, "check_expression")
