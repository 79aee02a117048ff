"""Run parameters and the session settings every job relies on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Default business date of a run; tenure, recency and calendars count from it.
DEFAULT_AS_OF = dt.date(2025, 6, 30)
# First day of the reporting calendar.
DEFAULT_CALENDAR_START = dt.date(2024, 7, 1)
# Business times are reported as wall clock of this zone.
BUSINESS_TIMEZONE = "Europe/Berlin"


def _now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class RunConfig:
    """Parameters fixed once per run.

    as_of          business date that replaces "today" everywhere.
    calendar_start first calendar day.
    loaded_at      the run's instant, stamped on mart rows.
    dev_days       when set, transactional sources keep only their last
                   ``dev_days`` days of change records (development builds).
    """

    as_of: dt.date = DEFAULT_AS_OF
    calendar_start: dt.date = DEFAULT_CALENDAR_START
    timezone: str = BUSINESS_TIMEZONE
    loaded_at: dt.datetime = field(default_factory=_now_utc)
    dev_days: int | None = None

    @property
    def calendar_end_exclusive(self) -> dt.date:
        """The calendar runs to as_of + 365 days, that day excluded."""
        return self.as_of + dt.timedelta(days=365)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume.

    Wall-clock arithmetic (truncation, casts between zoned and unzoned
    timestamps) is done in a UTC session, and adaptive execution is on so
    that joins whose build side turns out small at run time are broadcast,
    skewed partitions are split (even where that costs an extra shuffle, as
    one account can hold a large share of all rentals) and tiny shuffle
    partitions are coalesced.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark
