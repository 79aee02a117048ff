"""Intermediate tables: one row per user, vehicle, rental or ticket version.

Change records are not compacted, so a key with several staged versions
matches several times in a join; these functions keep every match, which
the uniqueness checks then report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetlens.functions import (
    boundaries_between,
    discount,
    flag,
    round_half_away,
    to_eur,
)
from fleetlens.operators.tables import forward_fill, merge_on, spread_nulls


def city_geography(cities: DataFrame, countries: DataFrame, markets: DataFrame) -> DataFrame:
    """Cities with their country and that country's market (left joins).

    The geography catalog is small, so this pre-joined table is the one
    other tables join to; the result is the same as chaining the three left
    joins from each child table.
    """
    country = countries.select(
        F.col("country_id").alias("geo_country_id"),
        F.col("market_id").alias("geo_country_market_id"),
        F.col("country_name").alias("geo_country_name"),
        F.col("iso_code").alias("geo_iso_code"),
        F.col("currency").alias("geo_currency"),
    )
    market = markets.select(
        F.col("market_id").alias("geo_market_id"),
        F.col("market_name").alias("geo_market_name"),
    )
    city = cities.select(
        F.col("city_id").alias("geo_city_id"),
        F.col("city_name").alias("geo_city_name"),
        F.col("country_id").alias("geo_city_country_id"),
    )
    return city.join(
        country, F.col("geo_city_country_id") == F.col("geo_country_id"), "left"
    ).join(market, F.col("geo_country_market_id") == F.col("geo_market_id"), "left")


def tenure_band(days):
    """Tenure band label; NULL tenure gives NULL."""
    return (
        F.when(days < 30, "< 30 days")
        .when(days <= 90, "30-90 days")
        .when(days <= 180, "91-180 days")
        .when(days <= 365, "> 181-365 days")
        .when(days > 365, "> 365 days")
    )


def users_enriched(
    users: DataFrame, geography: DataFrame, as_of: dt.date
) -> DataFrame:
    """Each staged user row with city, country, market, tenure and status flags."""
    joined = users.join(geography, users["city_id"] == geography["geo_city_id"], "left")
    tenure = F.datediff(F.lit(as_of), F.to_date(F.col("created_at"))).cast(T.LongType())
    return joined.select(
        "user_id",
        "city_id",
        F.col("geo_country_id").alias("country_id"),
        F.col("geo_market_id").alias("market_id"),
        F.col("email").alias("user_email"),
        F.col("status").alias("user_status"),
        F.col("geo_city_name").alias("city_name"),
        F.col("geo_country_name").alias("country"),
        F.col("geo_iso_code").alias("iso_code"),
        F.col("geo_market_name").alias("market"),
        tenure.alias("user_tenure_days"),
        tenure_band(tenure).alias("user_tenure_days_group"),
        flag(F.col("status") == "active").alias("is_active_user"),
        flag(F.col("status") == "validated").alias("is_validated_user"),
        "created_at",
        F.to_date("created_at").alias("created_date"),
        "updated_at",
        "ingestion_timestamp",
    )


def vehicles_enriched(
    vehicles: DataFrame, models: DataFrame, fleets: DataFrame, cities: DataFrame
) -> DataFrame:
    """Each staged vehicle row with model, fleet and its own city's attributes."""
    model = models.select(
        F.col("model_id").alias("m_model_id"),
        "model_name",
        "brand",
        "energy_type",
        F.col("segment").alias("vehicle_segment"),
        F.col("seats").alias("vehicle_seats"),
    )
    fleet = fleets.select(F.col("fleet_id").alias("f_fleet_id"), "fleet_name", "company_type")
    city = cities.select(F.col("city_id").alias("c_city_id"), "city_name")
    joined = (
        vehicles.join(model, vehicles["model_id"] == model["m_model_id"], "left")
        .join(fleet, vehicles["fleet_id"] == fleet["f_fleet_id"], "left")
        .join(city, vehicles["city_id"] == city["c_city_id"], "left")
    )
    return joined.select(
        "vehicle_id",
        "model_id",
        "fleet_id",
        "city_id",
        "city_name",
        F.col("status").alias("vehicle_status"),
        "fuel_level",
        "battery_level",
        "model_name",
        "brand",
        "energy_type",
        "vehicle_segment",
        "vehicle_seats",
        "fleet_name",
        "company_type",
        flag(F.col("status") == "active").alias("is_active_vehicle"),
        "created_at",
        F.to_date("created_at").alias("created_date"),
        "updated_at",
        "ingestion_timestamp",
    )


def rental_base(
    rentals: DataFrame,
    reservations: DataFrame,
    packages: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Each staged rental row with reservation, package, geography and duration.

    ``status`` is the reservation's status; the rental's own is
    ``rental_status``. ``currency`` is the start country's.
    """
    res = reservations.select(
        F.col("reservation_id").alias("res_reservation_id"),
        "reserved_at",
        "reservation_start_at",
        "reservation_end_at",
        F.col("status").alias("res_status"),
        "cancellation_reason",
        "cancelled_at",
    )
    pkg = packages.select(F.col("package_id").alias("pkg_package_id"), "package_name")
    country = countries.select(
        F.col("country_id").alias("k_country_id"),
        F.col("country_name").alias("k_country_name"),
        F.col("currency").alias("k_currency"),
    )
    place = cities.select(
        F.col("city_id").alias("p_city_id"),
        F.col("city_name").alias("p_city_name"),
        F.col("country_id").alias("p_country_id"),
    ).join(country, F.col("p_country_id") == F.col("k_country_id"), "left")

    def role(prefix: str) -> DataFrame:
        return place.select(
            F.col("p_city_id").alias(f"{prefix}_city_key"),
            F.col("p_city_name").alias(f"{prefix}_city"),
            F.col("k_country_name").alias(f"{prefix}_country"),
            F.col("k_currency").alias(f"{prefix}_currency"),
        )

    start, end = role("start"), role("end")
    joined = (
        rentals.join(res, spread_nulls(rentals["reservation_id"], rentals["rental_id"]) == res["res_reservation_id"], "left")
        .join(pkg, rentals["package_id"] == pkg["pkg_package_id"], "left")
        .join(start, rentals["start_city_id"] == start["start_city_key"], "left")
        .join(end, rentals["end_city_id"] == end["end_city_key"], "left")
    )
    minutes = boundaries_between(F.col("start_time"), F.col("end_time"), "minute")
    return joined.select(
        "rental_id",
        "user_id",
        "start_city_id",
        "end_city_id",
        "vehicle_id",
        "package_id",
        "start_time",
        "end_time",
        minutes.alias("rental_duration_min"),
        (minutes / F.lit(60.0)).alias("rental_duration_hour"),
        "reservation_id",
        "incident_id",
        "promo_id",
        F.col("status").alias("rental_status"),
        "package_name",
        "start_city",
        "end_city",
        "start_country",
        "end_country",
        flag(F.col("start_city_id") != F.col("end_city_id")).alias("is_inter_city_travel"),
        F.col("start_currency").alias("currency"),
        "reserved_at",
        "reservation_start_at",
        "reservation_end_at",
        F.col("res_status").alias("status"),
        "cancellation_reason",
        "cancelled_at",
        "distance_km",
        "rental_cost",
        "created_at",
        F.to_date("created_at").alias("created_date"),
        "updated_at",
        "ingestion_timestamp",
    )


def fx_daily_rates(
    quotes: DataFrame, calendar_start: dt.date, calendar_end_exclusive: dt.date
) -> DataFrame:
    """Daily rate into euros per foreign currency, last quote carried forward.

    Quotes are units of a currency per euro, so the euro rate is 1 / quote.
    A zero or NULL quote counts as missing. Quotes before the calendar seed
    its first days; days before a currency's first usable quote have a NULL
    rate. The output is bounded by calendar days x currencies.
    """
    eur = quotes.where(F.col("from_currency") == "EUR")
    currencies = eur.select(F.col("to_currency").alias("currency")).distinct()
    usable = (
        eur.where(F.col("rate").isNotNull() & (F.col("rate") != 0))
        .groupBy(F.col("to_currency").alias("currency"), "date")
        .agg(F.max(F.lit(1.0) / F.col("rate")).alias("rate"))
    )
    last = calendar_end_exclusive - dt.timedelta(days=1)
    days = currencies.select(
        "currency", F.explode(F.sequence(F.lit(calendar_start), F.lit(last))).alias("date")
    )
    filled = forward_fill(usable, days, ["currency"], "date", "rate")
    return filled.select(
        "date",
        F.col("currency").alias("from_currency"),
        F.lit("EUR").alias("to_currency"),
        "rate",
    )


def fx_lookup(fx: DataFrame, prefix: str = "fx") -> DataFrame:
    """The daily rates renamed for a join on (date, currency).

    Bounded by calendar days x currencies whatever the data volume, so it is
    broadcast.
    """
    return F.broadcast(
        fx.select(
            F.col("date").alias(f"{prefix}_date"),
            F.col("from_currency").alias(f"{prefix}_currency"),
            F.col("rate").alias(f"{prefix}_rate"),
        )
    )


def rental_cost_eur(base: DataFrame, fx: DataFrame) -> DataFrame:
    """Each rental row's cost in euros at its end date's rate."""
    rates = fx_lookup(fx)
    end_date = F.to_date("end_time")
    joined = base.join(
        rates,
        (end_date == F.col("fx_date")) & (F.col("currency") == F.col("fx_currency")),
        "left",
    )
    return joined.select(
        "rental_id",
        "currency",
        end_date.alias("end_date"),
        "rental_cost",
        F.col("fx_rate").alias("rate"),
        to_eur(F.col("rental_cost"), F.col("fx_rate")).alias("rental_cost_eur"),
    )


def _rental_end_dates(base: DataFrame) -> DataFrame:
    return base.select(
        F.col("rental_id").alias("r_rental_id"), F.to_date("end_time").alias("r_end_date")
    )


def rental_payments(
    payments: DataFrame,
    refunds: DataFrame,
    promotions: DataFrame,
    base: DataFrame,
    fx: DataFrame,
) -> DataFrame:
    """Per rental: payments, failures, refunds and discount in euros, with revenue.

    Payments and refunds convert in the payment's own currency at the
    rental's end date; discounts in the rental's currency. Gross is paid plus
    discount and net is paid minus refunded, both from unrounded parts.
    """
    rates = fx_lookup(fx)
    ends = _rental_end_dates(base)
    # Refunds are added up by payment first, so the payments are read only once.
    returned = refunds.groupBy(F.col("payment_id").alias("returned_id")).agg(F.sum("amount").alias("returned"))
    paid = (
        payments.join(returned, payments["payment_id"] == returned["returned_id"], "left")
        .join(ends, payments["rental_id"] == ends["r_rental_id"], "left")
        .join(
            rates,
            (F.col("r_end_date") == F.col("fx_date")) & (F.col("currency") == F.col("fx_currency")),
            "left",
        )
    )
    eur = to_eur(F.col("amount"), F.col("fx_rate"))
    succeeded = F.col("status") == "succeeded"

    def sum_if(cond):
        return F.sum(F.when(cond, eur).otherwise(F.lit(0.0)))

    p = paid.groupBy("rental_id").agg(
        sum_if(succeeded).alias("p_paid"),
        sum_if(F.col("status") == "failed").alias("p_failed"),
        sum_if(succeeded & (F.col("method") == "wallet")).alias("p_wallet"),
        sum_if(succeeded & (F.col("method") == "card")).alias("p_card"),
        F.sum(to_eur(F.col("returned"), F.col("fx_rate"))).alias("f_refunded"),
    )
    # Payments without a rental and their refunds match nothing, not even each
    # other, so they are two rows.
    apart = F.col("rental_id").isNull() & F.col("f_refunded").isNotNull()
    parts = F.explode(F.when(apart, F.array(F.lit("paid"), F.lit("refunded"))).otherwise(F.array(F.lit("both")))).alias("part")
    p = p.select("*", parts).select(
        "rental_id",
        *[F.when(F.col("part") != "refunded", F.col(c)).alias(c) for c in ("p_paid", "p_failed", "p_wallet", "p_card")],
        F.when(F.col("part") != "paid", F.col("f_refunded")).alias("f_refunded"),
    )

    promo = promotions.select(
        F.col("promo_id").alias("pr_promo_id"), "discount_type", F.col("discount_amount").alias("pr_amount")
    )
    d = (
        base.where(F.col("promo_id").isNotNull())
        .select("rental_id", "promo_id", "rental_cost", "currency", F.to_date("end_time").alias("d_end_date"))
        .join(promo, F.col("promo_id") == F.col("pr_promo_id"), "inner")
        .join(
            rates,
            (F.col("d_end_date") == F.col("fx_date")) & (F.col("currency") == F.col("fx_currency")),
            "left",
        )
        .select(
            "rental_id",
            to_eur(
                discount(F.col("discount_type"), F.col("pr_amount"), F.col("rental_cost")),
                F.col("fx_rate"),
            ).alias("d_discount"),
        )
    )

    merged = merge_on(["rental_id"], p, d)
    paid_amt = F.coalesce("p_paid", F.lit(0.0))
    refunded_amt = F.coalesce("f_refunded", F.lit(0.0))
    discount_amt = F.coalesce("d_discount", F.lit(0.0))
    return merged.select(
        "rental_id",
        round_half_away(paid_amt, 2).alias("paid_amount"),
        round_half_away(refunded_amt, 2).alias("refunded_amount"),
        round_half_away(F.coalesce("p_failed", F.lit(0.0)), 2).alias("failed_amount"),
        round_half_away(F.coalesce("p_wallet", F.lit(0.0)), 2).alias("wallet_paid_amount"),
        round_half_away(F.coalesce("p_card", F.lit(0.0)), 2).alias("card_paid_amount"),
        round_half_away(discount_amt, 2).alias("discount_amount"),
        round_half_away(paid_amt + discount_amt, 2).alias("gross_revenue"),
        round_half_away(paid_amt - refunded_amt, 2).alias("net_revenue"),
        (refunded_amt > 0).alias("has_refund"),
        (discount_amt > 0).alias("has_promotion"),
    )


def rental_ratings(ratings: DataFrame, base: DataFrame) -> DataFrame:
    """Per rated rental: mean score, count, least delay after the trip, star flags."""
    rb = base.select(
        F.col("rental_id").alias("r_rental_id"),
        F.col("user_id").alias("r_user_id"),
        F.col("vehicle_id").alias("r_vehicle_id"),
        F.col("end_time").alias("r_end_time"),
    )
    joined = ratings.join(rb, ratings["rental_id"] == rb["r_rental_id"], "left")
    delay = boundaries_between(F.col("r_end_time"), F.col("created_at"), "hour")
    agg = joined.groupBy("rental_id").agg(
        F.max("r_user_id").alias("user_id"),
        F.max("r_vehicle_id").alias("vehicle_id"),
        F.avg(F.col("score").cast(T.DoubleType())).alias("avg_rating_value"),
        F.count(F.lit(1)).alias("rating_count"),
        F.min(delay).alias("first_rating_delay_hours"),
    )
    return agg.select(
        "rental_id",
        "user_id",
        "vehicle_id",
        "avg_rating_value",
        "rating_count",
        "first_rating_delay_hours",
        flag(F.col("avg_rating_value") == 5).alias("is_5_star_rating"),
        flag(F.col("avg_rating_value") == 1).alias("is_1_star_rating"),
    )


TICKET_GROUP = (
    "ticket_id",
    "rental_id",
    "user_id",
    "user_city_id",
    "user_city",
    "category",
    "subject",
    "description",
    "priority",
    "status",
    "channel",
    "ticket_support_rating",
    "ticket_created_at",
    "ticket_updated_at",
)


def ticket_lifecycle(
    tickets: DataFrame, users: DataFrame, history: DataFrame
) -> DataFrame:
    """Each ticket's status history reduced to counts and milestone times.

    Only 'status' changes count, and tickets without one drop out. The
    history is aggregated per ticket before it meets the tickets, so a long
    history never multiplies against repeated ticket or user versions; the
    counts are then scaled by how many (ticket, user) version pairs share a
    group, which gives exactly the counts of the row-level join.
    """
    status = history.where(F.col("field_changed") == "status")
    per_ticket = status.groupBy(F.col("ticket_id").alias("h_ticket_id")).agg(
        F.count_if(F.col("new_value") == "reopened").alias("h_reopen"),
        F.count_if(F.col("new_value") == "escalated").alias("h_escalated"),
        F.min(F.when(F.col("new_value") == "in_progress", F.col("changed_at"))).alias("h_first_response"),
        F.min(F.when(F.col("new_value") == "escalated", F.col("changed_at"))).alias("h_first_escalated"),
        F.max(F.when(F.col("new_value") == "resolved", F.col("changed_at"))).alias("h_resolved"),
    )
    user = users.select(
        F.col("user_id").alias("u_user_id"),
        F.col("city_id").alias("user_city_id"),
        F.col("city_name").alias("user_city"),
    )
    joined = (
        tickets.join(user, tickets["user_id"] == user["u_user_id"], "left")
        .join(per_ticket, tickets["ticket_id"] == per_ticket["h_ticket_id"], "inner")
        .select(
            "ticket_id",
            "rental_id",
            "user_id",
            "user_city_id",
            "user_city",
            "category",
            "subject",
            "description",
            "priority",
            "status",
            "channel",
            F.col("satisfaction_rating").alias("ticket_support_rating"),
            F.col("created_at").alias("ticket_created_at"),
            F.col("updated_at").alias("ticket_updated_at"),
            "h_reopen",
            "h_escalated",
            "h_first_response",
            "h_first_escalated",
            "h_resolved",
        )
    )
    grouped = joined.groupBy(*TICKET_GROUP).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.first("h_reopen").alias("h_reopen"),
        F.first("h_escalated").alias("h_escalated"),
        F.first("h_first_response").alias("first_response_at"),
        F.first("h_first_escalated").alias("first_escalated_at"),
        F.first("h_resolved").alias("resolved_at"),
    )
    return grouped.select(
        "ticket_id",
        "rental_id",
        "user_id",
        "user_city_id",
        "user_city",
        F.col("rental_id").isNotNull().alias("is_linked_to_rental"),
        "category",
        "subject",
        "description",
        "priority",
        "status",
        "channel",
        "ticket_support_rating",
        (F.col("h_reopen") * F.col("pairs")).alias("reopen_count"),
        (F.col("h_escalated") * F.col("pairs")).alias("escalation_count"),
        (F.col("h_escalated") > 0).alias("ticket_has_escalation"),
        "first_response_at",
        "first_escalated_at",
        "resolved_at",
        "ticket_created_at",
        "ticket_updated_at",
    )


def rental_issues(
    lifecycle: DataFrame, incidents: DataFrame, base: DataFrame
) -> DataFrame:
    """Per rental: support ticket and incident counts, costs, flags and times."""
    t = (
        lifecycle.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(
            round_half_away(F.avg(F.col("ticket_support_rating").cast(T.DoubleType())), 2).alias(
                "ticket_support_rating"
            ),
            F.count(F.lit(1)).alias("t_count"),
            F.min("ticket_created_at").alias("first_ticket_created_at"),
            F.max("ticket_created_at").alias("last_ticket_created_at"),
            F.bool_or("ticket_has_escalation").alias("ticket_has_escalation"),
            F.min("first_response_at").alias("ticket_first_response_at"),
            F.min("first_escalated_at").alias("ticket_first_escalated_at"),
            F.max("resolved_at").alias("ticket_resolved_at"),
        )
    )
    i = incidents.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("i_count"),
        F.count_if(F.col("severity") == "critical").alias("i_critical"),
        F.count_if(F.col("police_report_filed")).alias("i_police"),
        F.sum("estimated_cost").alias("incident_estimated_cost"),
        F.min("reported_at").alias("first_incident_reported_at"),
        F.max("reported_at").alias("last_incident_reported_at"),
    )
    merged = merge_on(["rental_id"], t, i)
    rb = base.select(
        F.col("rental_id").alias("r_rental_id"),
        F.col("user_id").alias("r_user_id"),
        F.col("vehicle_id").alias("r_vehicle_id"),
        F.col("start_city_id").alias("r_city_id"),
    )
    joined = merged.join(rb, merged["rental_id"] == rb["r_rental_id"], "left")
    zero = F.lit(0).cast(T.LongType())
    ticket_count = F.coalesce(F.col("t_count"), zero)
    incident_count = F.coalesce(F.col("i_count"), zero)
    return joined.select(
        "rental_id",
        F.col("r_user_id").alias("user_id"),
        F.col("r_vehicle_id").alias("vehicle_id"),
        F.col("r_city_id").alias("city_id"),
        "ticket_support_rating",
        ticket_count.alias("ticket_count"),
        "first_ticket_created_at",
        "last_ticket_created_at",
        "ticket_first_response_at",
        "ticket_first_escalated_at",
        "ticket_resolved_at",
        "ticket_has_escalation",
        (ticket_count > 0).alias("has_support_ticket"),
        incident_count.alias("incident_count"),
        F.coalesce(F.col("i_critical"), zero).alias("critical_incident_count"),
        F.coalesce(F.col("i_police"), zero).alias("incidents_with_police_report_filed"),
        "incident_estimated_cost",
        "first_incident_reported_at",
        "last_incident_reported_at",
        (incident_count > 0).alias("has_incident"),
    )


def rate_gaps(quotes: DataFrame, first_day: dt.date, last_day: dt.date, max_age: int = 7) -> DataFrame:
    """Days whose euro rate is missing or carried from a quote over ``max_age`` days old.

    Each usable quote is paired with the next one, and only the days in between
    that are too old are generated; days before the first usable quote have no
    ``quote_date``. Quotes of 0 or NULL count as missing.
    """
    euro = quotes.where(F.col("from_currency") == "EUR")
    usable = euro.where(F.col("rate") != 0).select("to_currency", F.col("date").alias("quote_date"))
    none_yet = euro.select("to_currency", F.lit(None).cast("date").alias("quote_date"))
    dated = usable.unionByName(none_yet).distinct()
    following = F.lead("quote_date").over(Window.partitionBy("to_currency").orderBy(F.asc_nulls_first("quote_date")))
    start = F.greatest(F.date_add("quote_date", max_age + 1), F.lit(first_day))
    end = F.least(F.date_sub(following, 1), F.lit(last_day))
    spans = dated.select("to_currency", "quote_date", start.alias("start"), end.alias("end")).where("start <= end")
    days = spans.select(F.explode(F.sequence("start", "end")).alias("date"), F.col("to_currency").alias("from_currency"), "quote_date")
    return days.withColumn("age_days", F.date_diff("date", "quote_date").cast("long"))
