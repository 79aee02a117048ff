"""Staging: raw change records typed into one table per entity.

Every staged table keeps one row per raw row (inserts, updates, deletes,
replays and unreadable payloads alike). Each payload is parsed once; the
named top-level members are cast leniently, so bad values become NULL
rather than failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import (
    clean_text,
    instant_to_local,
    iso_to_local,
    parse_document,
    number_as_sent,
    scalar_text,
    to_bigint,
    to_boolean,
    to_date_strict,
    to_double,
)

# Field kinds.
TEXT = "text"  # the scalar's text, unchanged
CLEAN = "clean"  # trimmed, lowercased, empty to NULL
TRIM = "trim"  # trimmed, empty to NULL, case kept
TIME = "time"  # ISO UTC text as local wall clock
DOUBLE = "double"
BIGINT = "bigint"
BOOLEAN = "boolean"
DATE = "date"
CREATED_DATE = "created_date"  # calendar date of the staged created_at


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = TEXT
    key: str | None = None  # JSON key when it differs from the column name
    zero_default: bool = False  # NULL becomes 0

    @property
    def json_key(self) -> str:
        return self.key or self.name


@dataclass(frozen=True)
class Entity:
    name: str
    source: str  # raw table
    fields: tuple[Field, ...]
    entity_filter: str | None = None  # value of the `entity` column, if shared
    transactional: bool = False  # trimmed to a recent window in development builds


def _f(name, kind=TEXT, key=None, zero=False) -> Field:
    return Field(name, kind, key, zero)


ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        Entity(
            "market",
            "raw_catalog",
            (
                _f("market_id", key="id"),
                _f("market_name", CLEAN, "name"),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
            entity_filter="market",
        ),
        Entity(
            "country",
            "raw_catalog",
            (
                _f("country_id", key="id"),
                _f("market_id"),
                _f("country_name", key="name"),
                _f("iso_code"),
                _f("currency"),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
            entity_filter="country",
        ),
        Entity(
            "city",
            "raw_catalog",
            (
                _f("city_id", key="id"),
                _f("country_id"),
                _f("city_name", TRIM, "name"),
                _f("timezone", TRIM),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
            entity_filter="city",
        ),
        Entity(
            "user",
            "raw_user",
            (
                _f("user_id", key="id"),
                _f("city_id"),
                _f("email", CLEAN),
                _f("status", CLEAN),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
        ),
        Entity(
            "vehicle_model",
            "raw_catalog",
            (
                _f("model_id", key="id"),
                _f("model_name", CLEAN, "name"),
                _f("brand", CLEAN),
                _f("energy_type", CLEAN),
                _f("segment", CLEAN),
                _f("seats", BIGINT, zero=True),
                _f("created_at", TIME),
            ),
            entity_filter="vehicle_model",
        ),
        Entity(
            "vehicle_fleet",
            "raw_catalog",
            (
                _f("fleet_id", key="id"),
                _f("city_id"),
                _f("fleet_name", TRIM, "name"),
                _f("company_type", CLEAN),
                _f("created_at", TIME),
            ),
            entity_filter="vehicle_fleet",
        ),
        Entity(
            "vehicle",
            "raw_vehicle",
            (
                _f("vehicle_id", key="id"),
                _f("city_id"),
                _f("model_id"),
                _f("fleet_id"),
                _f("status", CLEAN),
                _f("battery_level", BIGINT, zero=True),
                _f("fuel_level", BIGINT, zero=True),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
        ),
        Entity(
            "trip_package",
            "raw_catalog",
            (
                _f("package_id", key="id"),
                _f("package_name", CLEAN, "name"),
                _f("active_from", TIME),
                _f("active_to", TIME),
                _f("created_at", TIME),
            ),
            entity_filter="trip_package",
        ),
        Entity(
            "promotion",
            "raw_catalog",
            (
                _f("promo_id", key="id"),
                _f("promo_code", CLEAN, "code"),
                _f("discount_amount", DOUBLE),
                _f("discount_type", CLEAN),
                _f("start_date", DATE),
                _f("end_date", DATE),
                _f("created_at", TIME),
            ),
            entity_filter="promotion",
        ),
        Entity(
            "user_promotion",
            "raw_user_promotion",
            (
                _f("user_id"),
                _f("promo_id"),
                _f("redeemed_at", TIME),
                _f("created_at", TIME),
            ),
            transactional=True,
        ),
        Entity(
            "reservation",
            "raw_reservation",
            (
                _f("reservation_id", key="id"),
                _f("user_id"),
                _f("vehicle_id"),
                _f("city_id"),
                _f("package_id"),
                _f("rental_id"),
                _f("status", CLEAN),
                _f("cancellation_reason", CLEAN),
                _f("reserved_at", TIME),
                _f("reservation_start_at", TIME),
                _f("reservation_end_at", TIME),
                _f("cancelled_at", TIME),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
            transactional=True,
        ),
        Entity(
            "rental",
            "raw_rental",
            (
                _f("rental_id", key="id"),
                _f("user_id"),
                _f("vehicle_id"),
                _f("package_id"),
                _f("start_city_id"),
                _f("end_city_id"),
                _f("promo_id"),
                _f("reservation_id"),
                _f("incident_id"),
                _f("start_time", TIME),
                _f("end_time", TIME),
                _f("status", CLEAN),
                _f("distance_km", DOUBLE, zero=True),
                _f("rental_cost", DOUBLE, "final_cost", zero=True),
                _f("created_at", TIME),
                _f("created_date", CREATED_DATE),
                _f("updated_at", TIME),
            ),
            transactional=True,
        ),
        Entity(
            "rental_rating",
            "raw_rental_rating",
            (
                _f("rating_id", key="id"),
                _f("rental_id"),
                _f("score", BIGINT, zero=True),
                _f("comment", CLEAN),
                _f("created_at", TIME),
            ),
            transactional=True,
        ),
        Entity(
            "payment",
            "raw_payment",
            (
                _f("payment_id", key="id"),
                _f("rental_id"),
                _f("user_id"),
                _f("amount", DOUBLE, zero=True),
                _f("status", CLEAN),
                _f("method", CLEAN),
                _f("currency"),
                _f("created_at", TIME),
            ),
            transactional=True,
        ),
        Entity(
            "refund",
            "raw_refund",
            (
                _f("refund_id", key="id"),
                _f("payment_id"),
                _f("amount", DOUBLE, zero=True),
                _f("reason", CLEAN),
                _f("created_at", TIME),
            ),
            transactional=True,
        ),
        Entity(
            "incident",
            "raw_incident",
            (
                _f("incident_id", key="id"),
                _f("rental_id"),
                _f("user_id"),
                _f("vehicle_id"),
                _f("city_id"),
                _f("status", CLEAN),
                _f("incident_type", CLEAN, "type"),
                _f("severity", CLEAN),
                _f("description", CLEAN),
                _f("estimated_cost", DOUBLE, zero=True),
                _f("police_report_filed", BOOLEAN),
                _f("reported_at", TIME),
                _f("incident_time", TIME),
                _f("resolved_at", TIME),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
            transactional=True,
        ),
        Entity(
            "support_ticket",
            "raw_support",
            (
                _f("ticket_id", key="id"),
                _f("user_id"),
                _f("rental_id"),
                _f("incident_id"),
                _f("vehicle_id"),
                _f("category", CLEAN),
                _f("subject", CLEAN),
                _f("description", CLEAN),
                _f("priority", CLEAN),
                _f("status", CLEAN),
                _f("channel", CLEAN),
                _f("satisfaction_rating", BIGINT, zero=True),
                _f("created_at", TIME),
                _f("updated_at", TIME),
            ),
            entity_filter="support_ticket",
            transactional=True,
        ),
        Entity(
            "ticket_history",
            "raw_support",
            (
                _f("history_id", key="id"),
                _f("ticket_id"),
                _f("changed_by", CLEAN),
                _f("field_changed", CLEAN),
                _f("old_value", CLEAN),
                _f("new_value", CLEAN),
                _f("changed_at", TIME),
            ),
            entity_filter="ticket_history",
            transactional=True,
        ),
    )
}


def _typed(field: Field, text: Column, timezone: str) -> Column:
    kind = field.kind
    if kind == TEXT:
        out = text
    elif kind == CLEAN:
        out = clean_text(text, lower=True)
    elif kind == TRIM:
        out = clean_text(text, lower=False)
    elif kind == TIME:
        out = iso_to_local(text, timezone)
    elif kind == DOUBLE:
        out = to_double(text)
    elif kind == BIGINT:
        out = to_bigint(text)
    elif kind == BOOLEAN:
        out = to_boolean(text)
    elif kind == DATE:
        out = to_date_strict(text)
    else:
        raise ValueError(f"unknown field kind {kind}")
    if field.zero_default:
        zero = F.lit(0.0) if kind == DOUBLE else F.lit(0).cast(T.LongType())
        out = F.coalesce(out, zero)
    return out


def select_entity_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """The raw rows that belong to ``entity`` (shared tables hold several)."""
    if entity.entity_filter is not None:
        raw = raw.where(F.col("entity") == F.lit(entity.entity_filter))
    return raw


def stage(raw: DataFrame, entity: Entity, timezone: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type one entity's change records: one output row per raw row.

    Columns follow the entity's field list, then ``ingestion_timestamp``
    (the capture instant as local wall clock), then the raw columns in ``keep``.
    """
    rows = select_entity_rows(raw, entity)
    keys = list(dict.fromkeys(f.json_key for f in entity.fields if f.kind != CREATED_DATE))
    parsed = rows.select(
        parse_document(F.col("data"), keys).alias("_doc"), "data", "timestamp", *keep
    )
    texts = {k: scalar_text(F.col("_doc"), F.col("data"), k) for k in keys}
    columns = []
    created_at = None
    for field in entity.fields:
        if field.kind == CREATED_DATE:
            columns.append(F.to_date(created_at).alias(field.name))
            continue
        text = texts[field.json_key]
        if field.kind in (TEXT, CLEAN, TRIM):
            text = number_as_sent(text, F.col("data"), field.json_key)
        col = _typed(field, text, timezone)
        if field.name == "created_at":
            created_at = col
        columns.append(col.alias(field.name))
    columns.append(instant_to_local(F.col("timestamp"), timezone).alias("ingestion_timestamp"))
    return parsed.select(*columns, *keep)


def stage_fx_quotes(quotes: DataFrame) -> DataFrame:
    """The weekly EUR quotes in their four typed columns, unchanged."""
    return quotes.select(
        F.col("date").cast(T.DateType()).alias("date"),
        F.col("from_currency").cast(T.StringType()).alias("from_currency"),
        F.col("to_currency").cast(T.StringType()).alias("to_currency"),
        F.col("rate").cast(T.DoubleType()).alias("rate"),
    )
