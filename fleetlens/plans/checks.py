"""The declared data checks of every table, and the audit that runs them.

Each table lists its required columns, unique keys, accepted values,
references to parent tables, unique column combinations and boolean
expressions that must hold. ``{as_of}`` in an expression is the run's
business date and ``{now_local}`` the run's instant as local wall clock.
Seven checks only warn: they flag orphans that are known and tolerated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.quality import (
    ACCEPTED_VALUES,
    EXPRESSION,
    NOT_NULL,
    REFERENCES,
    UNIQUE,
    UNIQUE_TOGETHER,
    Check,
    audit,
)

# Accepted values of categorical columns after staging.
ISO_CODES = ("DE", "FR", "IT", "ES", "NL", "GB", "US", "CA")
CURRENCIES = ("EUR", "USD", "CAD", "GBP")
USER_STATUSES = ("registered", "validated", "active", "banned", "deleted")
ENERGY_TYPES = ("electric", "fuel")
SEGMENTS = ("economy", "comfort", "premium")
COMPANY_TYPES = ("owned", "leased", "partner")
VEHICLE_STATUSES = ("active", "maintenance", "decommissioned")
PACKAGE_NAMES = ("per-minute", "per-hour", "daily", "unlimited")
DISCOUNT_TYPES = ("percentage", "fixed")
RESERVATION_STATUSES = ("pending", "confirmed", "cancelled", "expired", "converted_to_rental")
RENTAL_STATUSES = ("completed", "cancelled", "ongoing")
PAYMENT_STATUSES = ("succeeded", "failed", "refunded")
PAYMENT_METHODS = ("card", "wallet")
INCIDENT_TYPES = ("accident", "damage", "theft", "breakdown", "other")
SEVERITIES = ("minor", "moderate", "severe", "critical")
INCIDENT_STATUSES = ("reported", "under_review", "resolved", "closed", "insurance_claimed")
TICKET_CATEGORIES = ("billing", "vehicle_issue", "account", "booking", "incident", "app_bug", "other")
PRIORITIES = ("low", "medium", "high", "critical")
TICKET_STATUSES = ("open", "in_progress", "escalated", "resolved", "closed")
CHANNELS = ("app", "email", "phone", "chat")
CHANGED_BY = ("user", "agent", "system")
LIFECYCLE_STAGES = ("new", "active", "at_risk", "churned")
DATE_TYPES = ("created", "resolved")


def _table(
    name: str,
    not_null: tuple[str, ...] = (),
    unique: tuple[str, ...] = (),
    accepted: Mapping[str, tuple] | None = None,
    refs: Mapping[str, tuple[str, str]] | None = None,
    together: tuple[tuple[str, ...], ...] = (),
    expressions: tuple[str, ...] = (),
    warn: tuple[str, ...] = (),
) -> list[Check]:
    """Checks of one table; ``warn`` names ``kind:column`` checks that only warn."""

    def sev(kind: str, target: str) -> str:
        return "warn" if f"{kind}:{target}" in warn else "error"

    out = [Check(name, NOT_NULL, c, severity=sev(NOT_NULL, c)) for c in not_null]
    out += [Check(name, UNIQUE, c) for c in unique]
    out += [Check(name, ACCEPTED_VALUES, c, tuple(v)) for c, v in (accepted or {}).items()]
    out += [
        Check(name, REFERENCES, c, parent, severity=sev(REFERENCES, c))
        for c, parent in (refs or {}).items()
    ]
    out += [Check(name, UNIQUE_TOGETHER, ",".join(cols)) for cols in together]
    out += [Check(name, EXPRESSION, e) for e in expressions]
    return out


def declared_checks() -> list[Check]:
    """All declared checks, in table order."""
    checks: list[Check] = []
    add = checks.extend
    # -- staging
    add(_table("stage_cities", ("city_id", "city_name", "country_id", "timezone", "created_at", "ingestion_timestamp"),
               ("city_id",), refs={"country_id": ("stage_countries", "country_id")}))
    add(_table("stage_countries", ("country_id", "country_name", "iso_code", "currency", "market_id", "created_at",
                                   "ingestion_timestamp"),
               ("country_id",), {"iso_code": ISO_CODES, "currency": CURRENCIES},
               refs={"market_id": ("stage_markets", "market_id")}))
    add(_table("stage_markets", ("market_id", "market_name", "created_at", "ingestion_timestamp"), ("market_id",)))
    add(_table("stage_users", ("user_id", "email", "status", "city_id", "created_at", "ingestion_timestamp"),
               ("user_id",), {"status": USER_STATUSES}, refs={"city_id": ("stage_cities", "city_id")}))
    add(_table("stage_vehicle_models", ("model_id", "brand", "model_name", "energy_type", "segment", "seats",
                                        "created_at", "ingestion_timestamp"),
               ("model_id",), {"energy_type": ENERGY_TYPES, "segment": SEGMENTS}))
    add(_table("stage_vehicle_fleets", ("fleet_id", "fleet_name", "company_type", "city_id", "created_at",
                                        "ingestion_timestamp"),
               ("fleet_id",), {"company_type": COMPANY_TYPES}, refs={"city_id": ("stage_cities", "city_id")}))
    add(_table("stage_vehicles", ("vehicle_id", "city_id", "model_id", "fleet_id", "status", "created_at",
                                  "ingestion_timestamp"),
               ("vehicle_id",), {"status": VEHICLE_STATUSES},
               refs={"city_id": ("stage_cities", "city_id"), "model_id": ("stage_vehicle_models", "model_id"),
                     "fleet_id": ("stage_vehicle_fleets", "fleet_id")}))
    add(_table("stage_trip_packages", ("package_id", "package_name", "active_from", "created_at",
                                       "ingestion_timestamp"),
               ("package_id",), {"package_name": PACKAGE_NAMES}))
    add(_table("stage_promotions", ("promo_id", "promo_code", "discount_amount", "discount_type", "start_date",
                                    "created_at", "ingestion_timestamp"),
               ("promo_id",), {"discount_type": DISCOUNT_TYPES}))
    add(_table("stage_user_promotions", ("user_id", "promo_id", "created_at", "ingestion_timestamp"),
               refs={"user_id": ("stage_users", "user_id"), "promo_id": ("stage_promotions", "promo_id")}))
    add(_table("stage_reservations", ("reservation_id", "user_id", "vehicle_id", "city_id", "reserved_at",
                                      "reservation_start_at", "status", "created_at", "ingestion_timestamp"),
               ("reservation_id",), {"status": RESERVATION_STATUSES},
               refs={"user_id": ("stage_users", "user_id"), "vehicle_id": ("stage_vehicles", "vehicle_id"),
                     "city_id": ("stage_cities", "city_id"), "package_id": ("stage_trip_packages", "package_id"),
                     "rental_id": ("stage_rentals", "rental_id")}))
    add(_table("stage_rentals", ("rental_id", "user_id", "vehicle_id", "start_city_id", "end_city_id", "start_time",
                                 "status", "created_at", "ingestion_timestamp"),
               ("rental_id",), {"status": RENTAL_STATUSES},
               refs={"user_id": ("stage_users", "user_id"), "vehicle_id": ("stage_vehicles", "vehicle_id"),
                     "package_id": ("stage_trip_packages", "package_id"),
                     "start_city_id": ("stage_cities", "city_id"), "end_city_id": ("stage_cities", "city_id"),
                     "promo_id": ("stage_promotions", "promo_id"),
                     "reservation_id": ("stage_reservations", "reservation_id"),
                     "incident_id": ("stage_incidents", "incident_id")}))
    add(_table("stage_rental_ratings", ("rating_id", "rental_id", "score", "created_at", "ingestion_timestamp"),
               ("rating_id",), refs={"rental_id": ("stage_rentals", "rental_id")}))
    add(_table("stage_payments", ("payment_id", "rental_id", "user_id", "amount", "status", "method", "currency",
                                  "created_at", "ingestion_timestamp"),
               ("payment_id",), {"status": PAYMENT_STATUSES, "method": PAYMENT_METHODS, "currency": CURRENCIES},
               refs={"rental_id": ("stage_rentals", "rental_id"), "user_id": ("stage_users", "user_id")}))
    add(_table("stage_refunds", ("refund_id", "payment_id", "amount", "reason", "created_at", "ingestion_timestamp"),
               ("refund_id",), refs={"payment_id": ("stage_payments", "payment_id")},
               warn=("references:payment_id",)))
    add(_table("stage_incidents", ("incident_id", "rental_id", "user_id", "vehicle_id", "city_id", "incident_type",
                                   "severity", "status", "created_at", "ingestion_timestamp"),
               ("incident_id",),
               {"incident_type": INCIDENT_TYPES, "severity": SEVERITIES, "status": INCIDENT_STATUSES},
               refs={"rental_id": ("stage_rentals", "rental_id"), "user_id": ("stage_users", "user_id"),
                     "vehicle_id": ("stage_vehicles", "vehicle_id"), "city_id": ("stage_cities", "city_id")}))
    add(_table("stage_support_tickets", ("ticket_id", "category", "priority", "status", "channel", "created_at",
                                         "ingestion_timestamp"),
               ("ticket_id",),
               {"category": TICKET_CATEGORIES, "priority": PRIORITIES, "status": TICKET_STATUSES,
                "channel": CHANNELS},
               refs={"user_id": ("stage_users", "user_id"), "rental_id": ("stage_rentals", "rental_id"),
                     "incident_id": ("stage_incidents", "incident_id"),
                     "vehicle_id": ("stage_vehicles", "vehicle_id")},
               warn=("references:rental_id", "references:incident_id")))
    add(_table("stage_ticket_history", ("history_id", "ticket_id", "changed_at", "changed_by", "field_changed",
                                        "new_value", "ingestion_timestamp"),
               ("history_id",), {"changed_by": CHANGED_BY},
               refs={"ticket_id": ("stage_support_tickets", "ticket_id")}))
    add(_table("stage_fx_rates", ("date", "from_currency", "to_currency", "rate"),
               together=(("date", "from_currency", "to_currency"),)))
    add(_table("sla_targets", ("priority", "target_hours"), ("priority",), {"priority": PRIORITIES}))
    # -- intermediate
    add(_table("users_enriched", ("user_id", "user_status", "user_tenure_days", "user_tenure_days_group",
                                  "created_at", "created_date", "ingestion_timestamp"), ("user_id",)))
    add(_table("vehicles_enriched", ("vehicle_id", "city_id", "model_id", "fleet_id", "vehicle_status",
                                     "created_at", "ingestion_timestamp"), ("vehicle_id",)))
    add(_table("rental_base", ("rental_id", "user_id", "vehicle_id", "start_city_id", "end_city_id",
                               "rental_status", "start_time", "rental_cost", "created_at", "ingestion_timestamp"),
               ("rental_id",)))
    add(_table("rental_payments", ("rental_id",), ("rental_id",)))
    add(_table("ticket_lifecycle", ("ticket_id", "user_id", "ticket_created_at"), ("ticket_id",),
               refs={"rental_id": ("rentals_fact", "rental_id"), "user_id": ("users_dim", "user_id")},
               warn=("references:rental_id", "not_null:user_id")))
    add(_table("rental_ratings", ("rental_id",), ("rental_id",),
               refs={"user_id": ("users_dim", "user_id"), "vehicle_id": ("vehicles_dim", "vehicle_id")}))
    add(_table("rental_issues", ("rental_id",), ("rental_id",),
               refs={"user_id": ("users_dim", "user_id"), "vehicle_id": ("vehicles_dim", "vehicle_id")}))
    add(_table("fx_daily_rates", ("date", "from_currency", "to_currency")))
    # -- dimensions
    add(_table("dates_dim", ("date", "year", "month", "day", "iso_week", "iso_year", "week_start_date",
                             "month_start_date", "quarter_start_date", "year_start_date"), ("date",)))
    add(_table("cities_dim", ("city_id", "city_name", "country", "iso_code", "market", "created_at",
                              "created_date", "ingestion_timestamp"), ("city_id",)))
    add(_table("promotions_dim", ("promo_id", "promo_code", "discount_amount", "discount_type", "start_date",
                                  "created_at", "ingestion_timestamp"), ("promo_id",)))
    add(_table("users_dim", ("user_id", "city_id", "country_id", "market_id", "user_email", "user_status",
                             "city_name", "country", "iso_code", "market", "user_tenure_days",
                             "user_tenure_days_group", "created_at", "created_date", "ingestion_timestamp"),
               ("user_id",)))
    add(_table("vehicles_dim", ("vehicle_id", "model_id", "fleet_id", "city_id", "vehicle_status", "created_at",
                                "created_date", "ingestion_timestamp"), ("vehicle_id",)))
    # -- facts
    add(_table("rentals_fact", ("rental_id", "user_id", "vehicle_id"), ("rental_id",),
               refs={"user_id": ("users_dim", "user_id"), "vehicle_id": ("vehicles_dim", "vehicle_id"),
                     "start_city_id": ("cities_dim", "city_id"), "end_city_id": ("cities_dim", "city_id"),
                     "vehicle_city_id": ("cities_dim", "city_id"), "promo_id": ("promotions_dim", "promo_id"),
                     "user_city_id": ("cities_dim", "city_id")}))
    add(_table("support_tickets_fact", ("ticket_id", "user_id", "is_linked_to_rental", "ticket_created_at"),
               ("ticket_id",),
               refs={"rental_id": ("rentals_fact", "rental_id"), "user_id": ("users_dim", "user_id")},
               warn=("references:rental_id", "not_null:user_id")))
    add(_table("incidents_fact", ("incident_id", "user_id", "reported_at"), ("incident_id",),
               refs={"rental_id": ("rentals_fact", "rental_id"), "vehicle_id": ("vehicles_dim", "vehicle_id"),
                     "user_id": ("users_dim", "user_id")}))
    add(_table("rental_promotions_fact", ("promo_id", "promo_code", "discount_type", "rental_id"),
               refs={"promo_id": ("promotions_dim", "promo_id"), "rental_id": ("rentals_fact", "rental_id")},
               together=(("promo_id", "rental_id"),)))
    add(_table("user_daily_metrics", ("user_id", "date"), refs={"user_id": ("users_dim", "user_id")},
               together=(("user_id", "date"),)))
    add(_table("vehicle_daily_metrics", ("vehicle_id", "date"), refs={"vehicle_id": ("vehicles_dim", "vehicle_id")},
               together=(("vehicle_id", "date"),)))
    add(_table("promotion_daily_metrics", ("promo_id", "date"), refs={"promo_id": ("promotions_dim", "promo_id")},
               together=(("promo_id", "date"),)))
    # -- marts
    add(_table("rentals_explorer", ("rental_id", "user_id", "vehicle_id"), ("rental_id",), expressions=(
        "start_time <= end_time OR end_time IS NULL",
        "rental_duration_min IS NULL OR rental_duration_min >= 0",
        "gross_revenue >= 0",
        "net_revenue <= gross_revenue",
        "created_date <= DATE'{as_of}'",
    )))
    add(_table("daily_kpis", ("date",), together=(("date",),), expressions=(
        "date <= DATE'{as_of}'",
        "total_rentals >= 0",
        "active_users >= 0",
        "gross_revenue >= 0",
        "net_revenue <= gross_revenue",
        "avg_rentals_per_user >= 0",
        "avg_revenue_per_user >= 0",
        "avg_revenue_per_rental >= 0",
        "rentals_with_refund <= total_rentals",
        "rentals_with_ticket <= total_rentals",
        "rentals_with_incident <= total_rentals",
    )))
    add(_table("users_360", ("user_id",), together=(("user_id",),), expressions=(
        "active_days >= 0",
        "active_weeks >= 0",
        "active_months >= 0",
        "active_quarters >= 0",
        "active_years >= 0",
        "activity_rate_days BETWEEN 0 AND 1",
        "activity_rate_weeks BETWEEN 0 AND 1",
        "activity_rate_months BETWEEN 0 AND 1",
        "recency_days >= 0",
        "total_rentals >= 0",
        "lifetime_gross_revenue >= 0",
        "lifetime_net_revenue <= lifetime_gross_revenue",
    )))
    add(_table("user_lifecycle", ("user_id", "lifecycle_stage"), accepted={"lifecycle_stage": LIFECYCLE_STAGES},
               refs={"user_id": ("users_dim", "user_id")}, together=(("user_id",),), expressions=(
        "frequency_total_rentals >= 0",
        "recency_days IS NULL OR recency_days >= 0",
    )))
    add(_table("tickets_explorer", ("ticket_id",), together=(("ticket_id",),), expressions=(
        "ticket_created_at <= TIMESTAMP_NTZ'{now_local}'",
        "ticket_updated_at >= ticket_created_at",
        "rental_duration_min IS NULL OR rental_duration_min >= 0",
        "gross_revenue IS NULL OR gross_revenue >= 0",
        "net_revenue IS NULL OR net_revenue <= gross_revenue",
    )))
    add(_table("support_daily_kpis", ("date_type", "date"), accepted={"date_type": DATE_TYPES},
               together=(("date_type", "date", "is_linked_to_rental", "user_city", "category", "subject",
                          "priority", "channel"),), expressions=(
        "total_tickets >= 0",
        "resolved_tickets >= 0",
        "open_tickets >= 0",
        "resolved_tickets <= total_tickets",
        "open_tickets <= total_tickets",
        "date <= DATE'{as_of}'",
    )))
    add(_table("promotion_performance", ("promo_id", "date"), together=(("promo_id", "date"),), expressions=(
        "rentals >= 0",
        "rental_revenue >= 0",
        "discount_amount >= 0",
        "rental_revenue >= discount_amount",
        "redemptions >= 0",
        "unique_users_redeemed <= redemptions",
    )))
    add(_table("incidents_explorer", ("incident_id",), together=(("incident_id",),), expressions=(
        "incident_created_at <= TIMESTAMP_NTZ'{now_local}'",
        "incident_updated_at >= incident_created_at",
        "estimated_cost IS NULL OR estimated_cost >= 0",
        "rental_duration_min IS NULL OR rental_duration_min >= 0",
        "net_revenue IS NULL OR net_revenue <= gross_revenue",
    )))
    add(_table("incidents_daily", ("date_type", "date"), accepted={"date_type": DATE_TYPES},
               together=(("date_type", "date", "incident_type", "severity", "police_report_filed"),), expressions=(
        "total_incidents >= 0",
        "resolved_incidents >= 0",
        "open_incidents >= 0",
        "resolved_incidents <= total_incidents",
        "open_incidents <= total_incidents",
        "total_estimated_cost IS NULL OR total_estimated_cost >= 0",
        "date <= DATE'{as_of}'",
    )))
    add(_table("vehicle_utilization", ("vehicle_id", "date"), together=(("vehicle_id", "date"),), expressions=(
        "rentals_count >= 0",
        "total_rental_duration_min >= 0",
        "total_rental_duration_hour >= 0",
        "total_distance_km >= 0",
        "gross_revenue >= 0",
        "net_revenue <= gross_revenue",
        "date <= DATE'{as_of}'",
    )))
    return checks


def bind(checks: list[Check], as_of: dt.date, now_local: dt.datetime) -> list[Check]:
    """Checks with the run's date and local time filled into their expressions."""
    out = []
    for c in checks:
        if c.kind == EXPRESSION:
            target = c.target.format(as_of=as_of.isoformat(), now_local=now_local.strftime("%Y-%m-%d %H:%M:%S"))
            c = Check(c.table, c.kind, target, c.values, c.severity, declared=c.target)
        out.append(c)
    return out
