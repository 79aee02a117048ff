"""Reports that count every rental, reservation, ticket or vehicle once.

The facts and marts keep every version of a record. These reports first reduce
the change records to one state per entity (and day), so repeated records and
their order of arrival change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import parse_document, scalar_text, to_eur
from fleetlens.operators.tables import entity_days
from fleetlens.plans.intermediate import fx_lookup
from fleetlens.plans.staging import Entity, select_entity_rows

# A reservation's outcome is the first of these that it ever had as status.
OUTCOMES = ("converted_to_rental", "cancelled", "expired", "confirmed", "pending")
# Ticket states that the backlog report counts.
BACKLOG_STATES = ("open", "in_progress", "escalated", "reopened")
VEHICLE_STATES = ("active", "maintenance", "decommissioned")
# Before any change that a history can hold.
BEGINNING = "0001-01-01"


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def current_records(raw: DataFrame, entity: Entity) -> DataFrame:
    """The newest change record of every entity that is not deleted.

    Records are reduced per document first, where a delete wins over other
    records of the same instant, and then per business id, as several documents
    can carry the same one. Further ties go to the greatest text. Records without
    a business id are left out. Both steps are maxima, which combine before the
    shuffle.
    """
    deleted = F.coalesce(F.col("operation") == "delete", F.lit(False)).alias("deleted")
    newest = select_entity_rows(raw, entity).groupBy("document_id").agg(F.max(F.struct("timestamp", deleted, "data")).alias("v"))
    live = newest.where("not v.deleted").select("v.timestamp", "v.data")
    key = entity.fields[0].json_key
    business_id = scalar_text(parse_document(F.col("data"), [key]), F.col("data"), key)
    keyed = live.withColumn("business_id", business_id).where("business_id is not null")
    one = keyed.groupBy("business_id").agg(F.max(F.struct("timestamp", "data")).alias("v"))
    return one.select("v.timestamp", "v.data", F.lit(entity.entity_filter).alias("entity"))


def package_revenue(
    rentals: DataFrame, payments: DataFrame, refunds: DataFrame, packages: DataFrame, geography: DataFrame, fx: DataFrame
) -> DataFrame:
    """Completed rentals, distance and net euro revenue by month, package and market.

    All inputs hold one row per id. Money is added up per rental and currency
    before it meets the rentals, and converted at the rate of the rental's end
    date.
    """
    returned = refunds.groupBy("payment_id").agg(F.sum("amount").alias("returned"))
    paid = F.when(F.col("status") == "succeeded", F.col("amount"))
    money = (
        payments.where("rental_id is not null")
        .join(returned, "payment_id", "left")
        .groupBy("rental_id", F.col("currency").alias("paid_currency"))
        .agg(F.sum(paid).alias("paid"), F.sum("returned").alias("returned"))
    )
    done = rentals.where("status = 'completed'").select(
        "rental_id", "package_id", "start_city_id", "distance_km", F.to_date("end_time").alias("end_date")
    )
    in_euros = done.join(money, "rental_id", "left").join(
        fx_lookup(fx), (F.col("end_date") == F.col("fx_date")) & (F.col("paid_currency") == F.col("fx_currency")), "left"
    )
    per_rental = in_euros.groupBy("rental_id", "package_id", "start_city_id", "end_date").agg(
        F.first("distance_km").alias("distance_km"),
        F.sum(to_eur(F.col("paid"), F.col("fx_rate"))).alias("paid"),
        F.sum(to_eur(F.col("returned"), F.col("fx_rate"))).alias("returned"),
    )
    cities = geography.select(F.col("geo_city_id").alias("start_city_id"), F.col("geo_market_name").alias("market"))
    named = per_rental.join(packages.select("package_id", "package_name"), "package_id", "left").join(cities, "start_city_id", "left")
    sums = named.groupBy(F.trunc("end_date", "month").alias("month"), "package_name", "market").agg(
        F.count("*").alias("rentals"),
        F.sum("distance_km").alias("total_distance_km"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid_amount"),
        F.coalesce(F.sum("returned"), F.lit(0.0)).alias("refunded_amount"),
    )
    net = F.col("paid_amount") - F.col("refunded_amount")
    return sums.select("*", net.alias("net_revenue"), (net / F.col("rentals")).alias("avg_revenue_per_rental"))


def reservation_funnel(reservations: DataFrame) -> DataFrame:
    """What became of each day's reservations, per city."""
    rank = F.coalesce(*[F.when(F.col("status") == outcome, k) for k, outcome in enumerate(OUTCOMES)])
    each = reservations.where("reservation_id is not null").groupBy("reservation_id").agg(
        F.min(rank).alias("outcome"), F.min(F.to_date("reserved_at")).alias("date"), F.min("city_id").alias("city_id")
    )
    names = ("converted", "cancelled", "expired", "confirmed", "pending")
    counts = each.groupBy("date", "city_id").agg(
        F.count("*").alias("reservations"),
        *[_count_if(F.col("outcome") == k).alias(f"{name}_reservations") for k, name in enumerate(names)],
    )
    demand = F.col("reservations") - F.col("cancelled_reservations") - F.col("expired_reservations")
    rate = F.col("converted_reservations") / F.col("reservations")
    return counts.select("*", demand.alias("demand_reservations"), rate.alias("conversion_rate"))


def user_retention(rentals: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """The share of each monthly cohort of riders that rents in every later month.

    A cohort's months are few, so its counts are gathered in one map, from which
    idle months are filled in.
    """
    end_date = F.to_date("end_time")
    ended = rentals.where((F.col("status") == "completed") & F.col("user_id").isNotNull() & (end_date <= F.lit(as_of)))
    months = ended.select("user_id", F.trunc(end_date, "month").alias("month")).distinct()
    deleted = users.where("status = 'deleted'").select("user_id").distinct()
    riders = months.join(deleted, "user_id", "left_anti").withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))

    def months_after_cohort(day: Column) -> Column:
        years = F.year(day) - F.year("cohort_month")
        return (12 * years + F.month(day) - F.month("cohort_month")).cast("long")

    counts = riders.groupBy("cohort_month", months_after_cohort(F.col("month")).alias("months_since")).agg(F.count("*").alias("n"))
    active = F.map_from_entries(F.collect_list(F.struct("months_since", "n"))).alias("active")
    every = F.explode(F.sequence(F.lit(0).cast("long"), months_after_cohort(F.lit(as_of)))).alias("months_since")
    grid = counts.groupBy("cohort_month").agg(active).select("cohort_month", "active", every)
    users_then = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0).cast("long"))
    sized = grid.select("cohort_month", "months_since", F.try_element_at("active", F.lit(0).cast("long")).alias("cohort_users"), users_then.alias("active_users"))
    return sized.withColumn("retention_rate", F.col("active_users") / F.col("cohort_users"))


def support_backlog(tickets: DataFrame, history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Tickets in each open state at the end of every day, by priority.

    A ticket adds one to a state's count on the day it enters it and takes one
    away on the day it leaves. Running totals of these steps give the backlog, so
    no ticket is repeated for the days it stays open.
    """
    known = tickets.where("ticket_id is not null").groupBy("ticket_id").agg(
        F.min(F.to_date("created_at")).alias("created"), F.max(F.struct("ingestion_timestamp", "priority")).alias("newest")
    )
    known = known.where("created is not null").select("ticket_id", "created", "newest.priority")
    changes = history.where("field_changed = 'status' and new_value is not null and changed_at is not null")
    changes = changes.groupBy("ticket_id", F.to_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", "ingestion_timestamp", "new_value")).alias("last")
    )
    states = changes.select("ticket_id", "day", F.col("last.new_value").alias("state")).unionByName(
        known.select("ticket_id", F.lit(BEGINNING).cast("date").alias("day"), F.lit("open").alias("state"))
    )
    ended = F.lead("day").over(Window.partitionBy("ticket_id").orderBy("day"))
    entered = F.greatest("day", "created", F.lit(first_day))
    spans = states.withColumn("ended", ended).join(known, "ticket_id").withColumn("entered", entered).where("ended is null or ended > entered")
    step = lambda day, change: F.struct(F.col(day).alias("date"), F.lit(change).alias("change"))
    steps = spans.select("priority", "state", F.explode(F.array(step("entered", 1), step("ended", -1))).alias("s"))
    steps = steps.select("s.date", "priority", "state", "s.change").where(F.col("date") <= F.lit(last_day))
    every_day = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date")
    calendar = known.select("priority").distinct().select(every_day, "priority", F.lit("open").alias("state"), F.lit(0).alias("change"))
    daily = steps.unionByName(calendar).groupBy("date", "priority").agg(
        *[F.sum(F.when(F.col("state") == state, F.col("change")).otherwise(0)).alias(state) for state in BACKLOG_STATES]
    )
    so_far = Window.partitionBy("priority").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("date", "priority", *[F.sum(s).over(so_far).alias(f"{s}_tickets") for s in BACKLOG_STATES])
    return totals.withColumn("backlog_tickets", F.col("open_tickets") + F.col("in_progress_tickets"))


def fleet_availability(vehicles: DataFrame, rentals: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each city's vehicles per day by status, and the share of active ones rented."""
    since = F.coalesce("updated_at", "ingestion_timestamp")
    changes = vehicles.where("vehicle_id is not null and status is not null").withColumn("since", since)
    changes = changes.groupBy("vehicle_id", F.to_date("since").alias("day")).agg(
        F.max(F.struct("since", "ingestion_timestamp", "status", "city_id")).alias("last")
    )
    following = F.lead("day").over(Window.partitionBy("vehicle_id").orderBy("day"))
    spans = changes.select("vehicle_id", "day", "last.status", "last.city_id", F.date_sub(following, 1).alias("until"))
    start, end = F.greatest("day", F.lit(first_day)), F.least(F.coalesce("until", F.lit(last_day)), F.lit(last_day))
    states = entity_days(spans, start, end).select("vehicle_id", "date", "status", "city_id")
    trips = rentals.where("status = 'completed' and vehicle_id is not null and start_time is not null and end_time is not null")
    start, end = F.greatest(F.to_date("start_time"), F.lit(first_day)), F.least(F.to_date("end_time"), F.lit(last_day))
    rented = entity_days(trips.select("vehicle_id", "start_time", "end_time"), start, end).select("vehicle_id", "date").distinct()
    counts = states.join(rented.withColumn("rented", F.lit(True)), ["vehicle_id", "date"], "left").groupBy("date", "city_id").agg(
        F.count("*").alias("vehicles"),
        *[_count_if(F.col("status") == state).alias(f"{state}_vehicles") for state in VEHICLE_STATES],
        _count_if((F.col("status") == "active") & F.col("rented")).alias("rented_vehicles"),
    )
    rate = F.when(F.col("active_vehicles") > 0, F.col("rented_vehicles") / F.col("active_vehicles"))
    return counts.withColumn("utilization_rate", rate)
