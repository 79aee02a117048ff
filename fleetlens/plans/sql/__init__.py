"""Reference SQL for DuckDB, for the tables whose content plain SQL states well.

Each ``<table>.sql`` file is one query over the raw tables (registered as
views under their own names) or over the tables named in ``UPSTREAM``.
``reference_sql`` chains a table's upstream queries into one WITH statement
so it runs on the raw tables alone. Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources

_STAGED = (
    "stage_markets", "stage_countries", "stage_cities", "stage_users", "stage_vehicle_models",
    "stage_vehicle_fleets", "stage_vehicles", "stage_trip_packages", "stage_promotions",
    "stage_user_promotions", "stage_reservations", "stage_rentals", "stage_rental_ratings",
    "stage_payments", "stage_refunds", "stage_incidents", "stage_support_tickets",
    "stage_ticket_history", "stage_fx_rates",
)

# Tables each query reads besides the raw tables.
UPSTREAM: dict[str, tuple[str, ...]] = {
    **{name: () for name in _STAGED},
    "dates_dim": (),
    "fx_daily_rates": ("stage_fx_rates",),
    "promotions_dim": ("stage_promotions",),
    "incidents_fact": ("stage_incidents",),
    "check_not_null": ("stage_rentals",),
    "check_unique": ("stage_rentals",),
    "check_accepted_values": ("stage_payments",),
    "check_references": ("stage_refunds", "stage_payments"),
    "check_unique_together": ("stage_fx_rates",),
    "dev_recent_rows": (),
    "latest_documents": (),
}


def query_text(name: str) -> str:
    """The query body of one table, as stored beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _ordered(name: str, seen: dict[str, None]) -> None:
    for dep in UPSTREAM[name]:
        _ordered(dep, seen)
    seen.setdefault(name, None)


def reference_sql(name: str) -> str:
    """One statement computing ``name`` from the raw tables alone."""
    order: dict[str, None] = {}
    _ordered(name, order)
    upstream = [n for n in order if n != name]
    if not upstream:
        return query_text(name)
    ctes = ",\n".join(f"{n} AS (\n{query_text(n)}\n)" for n in upstream)
    return f"WITH {ctes}\nSELECT * FROM (\n{query_text(name)}\n)"


def names() -> tuple[str, ...]:
    """Every table with reference SQL."""
    return tuple(UPSTREAM)
