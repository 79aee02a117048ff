"""One run's tables, composed in dependency order.

``Build`` names every table of the model and builds each from its inputs on
first use. Without a ``store_dir`` or ``store`` list, tables stay lazy, so a
single query is one Catalyst plan from the raw scans to its result. Tables
named in ``store`` (all stored layers when only ``store_dir`` is given) are
written to ``store_dir`` (a fresh folder below the session's shared folder
when none is given) once and read back. That cuts lineage, lets later tables
reuse them instead of recomputing them, and means a lost executor costs a
re-read rather than a rebuild from the raw tables. Staging tables and the
explorer views are never stored; they are published as views.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import RunConfig, configure_session
from fleetlens.operators.quality import Check, write_counted
from fleetlens.operators.tables import newest_rows, recent_rows
from fleetlens.plans import dimensions, facts, intermediate, marts, monitoring, reports
from fleetlens.plans.staging import ENTITIES, select_entity_rows, stage, stage_fx_quotes
from fleetlens.sources import new_run_dir, read_fx_quotes, read_raw, sla_targets, write_buckets, write_table

# Staged table name for each entity.
STAGED_TABLES = {
    "stage_markets": "market",
    "stage_countries": "country",
    "stage_cities": "city",
    "stage_users": "user",
    "stage_vehicle_models": "vehicle_model",
    "stage_vehicle_fleets": "vehicle_fleet",
    "stage_vehicles": "vehicle",
    "stage_trip_packages": "trip_package",
    "stage_promotions": "promotion",
    "stage_user_promotions": "user_promotion",
    "stage_reservations": "reservation",
    "stage_rentals": "rental",
    "stage_rental_ratings": "rental_rating",
    "stage_payments": "payment",
    "stage_refunds": "refund",
    "stage_incidents": "incident",
    "stage_support_tickets": "support_ticket",
    "stage_ticket_history": "ticket_history",
}

INTERMEDIATE_TABLES = (
    "fx_daily_rates",
    "users_enriched",
    "vehicles_enriched",
    "rental_base",
    "rental_payments",
    "rental_ratings",
    "ticket_lifecycle",
    "rental_issues",
)
DIMENSION_TABLES = ("dates_dim", "cities_dim", "promotions_dim", "users_dim", "vehicles_dim")
FACT_TABLES = (
    "rentals_fact",
    "current_rentals",
    "rental_totals",
    "support_tickets_fact",
    "incidents_fact",
    "rental_promotions_fact",
    "user_daily_metrics",
    "vehicle_daily_metrics",
    "promotion_daily_metrics",
)
MART_TABLES = (
    "daily_kpis",
    "users_360",
    "user_lifecycle",
    "support_daily_kpis",
    "promotion_performance",
    "incidents_daily",
    "vehicle_utilization",
)
VIEW_MARTS = ("rentals_explorer", "tickets_explorer", "incidents_explorer")
STAGED_VIEWS = (*STAGED_TABLES, "stage_fx_rates")
STORED_TABLES = (*INTERMEDIATE_TABLES, *DIMENSION_TABLES, *FACT_TABLES, *MART_TABLES)

# Tables that several others join by one key, which is the key of their buckets.
BUCKET_KEYS = {"rental_base": "rental_id"}

_BUILDERS: dict[str, Callable[[Build], DataFrame]] = {}


def _builds(name: str):
    def register(fn):
        _BUILDERS[name] = fn
        return fn

    return register


class Build:
    """The tables of one run over a folder of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        config: RunConfig | None = None,
        store_dir: str | None = None,
        store: tuple[str, ...] | None = None,
        checks: Sequence[Check] = (),
    ):
        self.spark = configure_session(spark)
        self.raw_dir = raw_dir
        self.config = config or RunConfig()
        self.store = STORED_TABLES if store is None else tuple(store)
        if store_dir is None and store:
            store_dir = new_run_dir(self.spark, "fleetlens-build")
        self.store_dir = store_dir
        # Row rules of stored tables are counted while the tables are written.
        self.checks = checks
        self.violations: dict[str, int] = {}
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    # -- access -------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """The named table, built (and stored, if storing) on first use.

        Safe to call from several threads: each table is built and written
        once, and a thread that needs a table another thread is building
        waits for it.
        """
        if name in self._tables:
            return self._tables[name]
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            return self._build(name)

    def _build(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name in STAGED_TABLES:
                df = self._stage(STAGED_TABLES[name])
            elif name in _BUILDERS:
                df = _BUILDERS[name](self)
            else:
                raise KeyError(f"unknown table: {name}")
            if self.store_dir is not None and name in self.store:
                path = os.path.join(self.store_dir, name)
                rules = [c for c in self.checks if c.table == name]
                df, found = write_counted(df, rules, lambda table: self._write(table, path, BUCKET_KEYS.get(name)))
                self.violations.update(found)
            self._tables[name] = df
        return self._tables[name]

    def _write(self, df: DataFrame, path: str, bucket_key: str | None) -> DataFrame:
        return write_buckets(df, path, bucket_key) if bucket_key else self.spark.read.parquet(write_table(df, path))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    # -- inputs -------------------------------------------------------------

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name)

    def _stage(self, entity_name: str) -> DataFrame:
        entity = ENTITIES[entity_name]
        rows = select_entity_rows(self.raw(entity.source), entity)
        if self.config.dev_days is not None and entity.transactional:
            rows = recent_rows(rows, self.config.dev_days)
        return stage(rows, entity, self.config.timezone)


@_builds("stage_fx_rates")
def _stage_fx_rates(b: Build) -> DataFrame:
    return stage_fx_quotes(read_fx_quotes(b.spark, b.raw_dir))


@_builds("geography")
def _geography(b: Build) -> DataFrame:
    return intermediate.city_geography(b.stage_cities, b.stage_countries, b.stage_markets)


@_builds("fx_daily_rates")
def _fx_daily_rates(b: Build) -> DataFrame:
    c = b.config
    return intermediate.fx_daily_rates(b.stage_fx_rates, c.calendar_start, c.calendar_end_exclusive)


@_builds("users_enriched")
def _users_enriched(b: Build) -> DataFrame:
    return intermediate.users_enriched(b.stage_users, b.geography, b.config.as_of)


@_builds("vehicles_enriched")
def _vehicles_enriched(b: Build) -> DataFrame:
    return intermediate.vehicles_enriched(
        b.stage_vehicles, b.stage_vehicle_models, b.stage_vehicle_fleets, b.stage_cities
    )


@_builds("rental_base")
def _rental_base(b: Build) -> DataFrame:
    return intermediate.rental_base(
        b.stage_rentals, b.stage_reservations, b.stage_trip_packages, b.stage_cities, b.stage_countries
    )


@_builds("rental_cost_eur")
def _rental_cost_eur(b: Build) -> DataFrame:
    return intermediate.rental_cost_eur(b.rental_base, b.fx_daily_rates)


@_builds("rental_payments")
def _rental_payments(b: Build) -> DataFrame:
    return intermediate.rental_payments(
        b.stage_payments, b.stage_refunds, b.stage_promotions, b.rental_base, b.fx_daily_rates
    )


@_builds("rental_ratings")
def _rental_ratings(b: Build) -> DataFrame:
    return intermediate.rental_ratings(b.stage_rental_ratings, b.rental_base)


@_builds("ticket_lifecycle")
def _ticket_lifecycle(b: Build) -> DataFrame:
    return intermediate.ticket_lifecycle(
        b.stage_support_tickets, b.users_enriched, b.stage_ticket_history
    )


@_builds("rental_issues")
def _rental_issues(b: Build) -> DataFrame:
    return intermediate.rental_issues(b.ticket_lifecycle, b.stage_incidents, b.rental_base)


@_builds("dates_dim")
def _dates_dim(b: Build) -> DataFrame:
    c = b.config
    return dimensions.dates_dim(b.spark, c.calendar_start, c.calendar_end_exclusive)


@_builds("cities_dim")
def _cities_dim(b: Build) -> DataFrame:
    return dimensions.cities_dim(b.stage_cities, b.stage_countries, b.stage_markets)


@_builds("promotions_dim")
def _promotions_dim(b: Build) -> DataFrame:
    return b.stage_promotions.select("*")


@_builds("users_dim")
def _users_dim(b: Build) -> DataFrame:
    return b.users_enriched.select("*")


@_builds("vehicles_dim")
def _vehicles_dim(b: Build) -> DataFrame:
    return b.vehicles_enriched.select("*")


@_builds("rentals_fact")
def _rentals_fact(b: Build) -> DataFrame:
    return facts.rentals_fact(
        b.rental_base,
        b.vehicles_enriched,
        b.rental_payments,
        b.rental_ratings,
        b.rental_issues,
        b.users_enriched,
        b.fx_daily_rates,
    )


@_builds("current_rentals")
def _current_rentals(b: Build) -> DataFrame:
    """The rental fact of the newest rows alone: one row per rental.

    Each input is reduced before the joins, so the multiplied fact is not read.
    """
    version = ("updated_at", "ingestion_timestamp")
    return facts.rentals_fact(
        newest_rows(b.rental_base, "rental_id", *version),
        newest_rows(b.vehicles_enriched, "vehicle_id", *version),
        newest_rows(b.rental_payments, "rental_id"),
        newest_rows(b.rental_ratings, "rental_id"),
        newest_rows(b.rental_issues, "rental_id"),
        newest_rows(b.users_enriched, "user_id", *version),
        b.fx_daily_rates,
    )


@_builds("rental_totals")
def _rental_totals(b: Build) -> DataFrame:
    return facts.rental_totals(
        b.rental_base,
        b.vehicles_enriched,
        b.rental_payments,
        b.rental_ratings,
        b.rental_issues,
        b.users_enriched,
        b.fx_daily_rates,
    )


@_builds("support_tickets_fact")
def _support_tickets_fact(b: Build) -> DataFrame:
    return facts.support_tickets_fact(b.ticket_lifecycle, sla_targets(b.spark))


@_builds("incidents_fact")
def _incidents_fact(b: Build) -> DataFrame:
    return facts.incidents_fact(b.stage_incidents)


@_builds("rental_promotions_fact")
def _rental_promotions_fact(b: Build) -> DataFrame:
    return facts.rental_promotions_fact(b.stage_promotions, b.rental_base, b.fx_daily_rates)


@_builds("user_daily_metrics")
def _user_daily_metrics(b: Build) -> DataFrame:
    return facts.user_daily_metrics(b.rental_totals)


@_builds("vehicle_daily_metrics")
def _vehicle_daily_metrics(b: Build) -> DataFrame:
    return facts.vehicle_daily_metrics(b.rental_totals)


@_builds("promotion_daily_metrics")
def _promotion_daily_metrics(b: Build) -> DataFrame:
    return facts.promotion_daily_metrics(b.rental_totals, b.stage_user_promotions)


@_builds("daily_kpis")
def _daily_kpis(b: Build) -> DataFrame:
    c = b.config
    return marts.daily_kpis(b.user_daily_metrics, b.dates_dim, c.as_of, c.loaded_at)


@_builds("users_360")
def _users_360(b: Build) -> DataFrame:
    c = b.config
    return marts.users_360(b.users_dim, b.user_daily_metrics, c.as_of, c.loaded_at)


@_builds("user_lifecycle")
def _user_lifecycle(b: Build) -> DataFrame:
    c = b.config
    return marts.user_lifecycle(b.users_dim, b.user_daily_metrics, c.as_of, c.loaded_at)


@_builds("support_daily_kpis")
def _support_daily_kpis(b: Build) -> DataFrame:
    c = b.config
    return marts.support_daily_kpis(
        b.support_tickets_fact, b.rental_totals, b.dates_dim, c.as_of, c.loaded_at
    )


@_builds("promotion_performance")
def _promotion_performance(b: Build) -> DataFrame:
    c = b.config
    return marts.promotion_performance(
        b.promotions_dim,
        b.promotion_daily_metrics,
        c.calendar_start,
        c.calendar_end_exclusive,
        c.as_of,
        c.loaded_at,
    )


@_builds("incidents_daily")
def _incidents_daily(b: Build) -> DataFrame:
    c = b.config
    return marts.incidents_daily(b.incidents_fact, b.rental_totals, b.dates_dim, c.as_of, c.loaded_at)


@_builds("vehicle_utilization")
def _vehicle_utilization(b: Build) -> DataFrame:
    c = b.config
    return marts.vehicle_utilization(
        b.vehicles_dim, b.vehicle_daily_metrics, c.calendar_start, c.as_of, c.loaded_at
    )


@_builds("rentals_explorer")
def _rentals_explorer(b: Build) -> DataFrame:
    return marts.rentals_explorer(b.rentals_fact)


@_builds("tickets_explorer")
def _tickets_explorer(b: Build) -> DataFrame:
    return marts.tickets_explorer(b.support_tickets_fact, b.current_rentals)


@_builds("incidents_explorer")
def _incidents_explorer(b: Build) -> DataFrame:
    return marts.incidents_explorer(b.incidents_fact, b.current_rentals)


def _current(b: Build, name: str) -> DataFrame:
    """One staged row per entity that is not deleted: its newest record."""
    entity = ENTITIES[name]
    return stage(reports.current_records(b.raw(entity.source), entity), entity, b.config.timezone)


def _current_geography(b: Build) -> DataFrame:
    return intermediate.city_geography(_current(b, "city"), _current(b, "country"), _current(b, "market"))


@_builds("package_revenue")
def _package_revenue(b: Build) -> DataFrame:
    inputs = [_current(b, name) for name in ("rental", "payment", "refund", "trip_package")]
    return reports.package_revenue(*inputs, _current_geography(b), b.fx_daily_rates)


@_builds("vehicle_conflicts")
def _vehicle_conflicts(b: Build) -> DataFrame:
    return monitoring.vehicle_conflicts(_current(b, "rental"))


@_builds("user_history")
def _user_history(b: Build) -> DataFrame:
    return monitoring.user_history(stage(b.raw("raw_user"), ENTITIES["user"], b.config.timezone, ("operation", "document_id")))


@_builds("payment_reconciliation")
def _payment_reconciliation(b: Build) -> DataFrame:
    inputs = [_current(b, name) for name in ("rental", "payment", "refund")]
    return monitoring.payment_reconciliation(*inputs, _current_geography(b))


@_builds("payload_changes")
def _payload_changes(b: Build) -> DataFrame:
    parts = []
    for name in sorted({entity.source for entity in ENTITIES.values()}):
        raw = b.raw(name)
        source = F.col("entity") if "entity" in raw.columns else F.lit(name.removeprefix("raw_"))
        parts.append(raw.select(source.alias("source"), "date", "data"))
    return monitoring.payload_changes(reduce(DataFrame.unionByName, parts))


@_builds("demand_forecast")
def _demand_forecast(b: Build) -> DataFrame:
    return monitoring.demand_forecast(_current(b, "rental"), b.config.as_of)


@_builds("reservation_funnel")
def _reservation_funnel(b: Build) -> DataFrame:
    return reports.reservation_funnel(b.stage_reservations)


@_builds("user_retention")
def _user_retention(b: Build) -> DataFrame:
    return reports.user_retention(b.stage_rentals, b.stage_users, b.config.as_of)


@_builds("support_backlog")
def _support_backlog(b: Build) -> DataFrame:
    c = b.config
    return reports.support_backlog(b.stage_support_tickets, b.stage_ticket_history, c.calendar_start, c.as_of)


@_builds("fleet_availability")
def _fleet_availability(b: Build) -> DataFrame:
    c = b.config
    return reports.fleet_availability(b.stage_vehicles, b.stage_rentals, c.calendar_start, c.as_of)


def rolling_distinct_users(b: Build, days: int) -> DataFrame:
    """Exact distinct active users over trailing ``days``-day windows."""
    return marts.rolling_distinct_users(b.user_daily_metrics, b.dates_dim, b.config.as_of, days)
