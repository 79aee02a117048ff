"""Domain-free table operators used by the models.

Each is a DataFrame-to-DataFrame function built from joins, aggregates,
windows and generators, so Spark partitions and shuffles the work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def date_spine(spark, start: dt.date, end_exclusive: dt.date, name: str = "date") -> DataFrame:
    """One row per day from ``start`` up to ``end_exclusive`` (excluded).

    Its size is fixed by the two dates, never by the data, so it is safe to
    broadcast.
    """
    last = end_exclusive - dt.timedelta(days=1)
    if last < start:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.DateType())]))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last))).alias(name)
    )


def entity_days(
    df: DataFrame, lo: Column, hi: Column, name: str = "date"
) -> DataFrame:
    """A row per input row and day in the inclusive range [lo, hi].

    This is the range join of an interval table against a calendar, done by
    generating only the days each row needs instead of pairing every row
    with every calendar day. Rows with a NULL bound or ``lo > hi`` give
    nothing.
    """
    valid = df.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
    return valid.withColumn(name, F.explode(F.sequence(lo, hi)))


def merge_on(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer joins on ``keys``; each key is the first non-NULL of its sides.

    NULL keys never match, so a row with a NULL key survives on its own.
    """
    out = dfs[0]
    for other in dfs[1:]:
        out = out.join(other, list(keys), "full")
    return out


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL with 0 in the named numeric columns, keeping their types."""
    fills = {}
    for c in columns:
        dtype = df.schema[c].dataType
        zero = F.lit(0.0) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.lit(0)
        fills[c] = F.coalesce(F.col(c), zero.cast(dtype))
    return df.withColumns(fills)


def forward_fill(
    events: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Carry the latest known value of each key forward over a set of days.

    ``events`` holds (keys, date, value) observations at any dates (earlier
    ones seed the first days); ``days`` holds the (keys, date) rows wanted.
    Each wanted row gets the value of the latest observation on or before
    its date, or NULL before the first one. One window per key; its size is
    bounded by the number of days plus observations of that key.
    """
    tagged = events.select(
        *keys, date_col, F.col(value_col).alias("_value"), F.lit(0).alias("_is_day")
    ).unionByName(
        days.select(*keys, date_col, F.lit(None).cast(T.DoubleType()).alias("_value"), F.lit(1).alias("_is_day"))
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(date_col), F.col("_is_day"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = tagged.withColumn(value_col, F.last("_value", ignorenulls=True).over(w))
    return filled.where(F.col("_is_day") == 1).drop("_value", "_is_day")


def rolling_distinct_counts(
    activity: DataFrame, id_col: str, date_col: str, days: DataFrame, windows: dict[str, int]
) -> DataFrame:
    """Exact numbers of distinct ids active in trailing windows, all in one run.

    ``windows`` names a column and gives its length in days, the day itself
    included. Spark has no distinct window aggregate, and a range self-join pairs
    every day with every activity row. Instead each distinct (id, day) counts from
    its own day until that id's next active day or the window's end, whichever
    comes first. One id's stretches never overlap, so a running total of entries
    and exits is exact, and no row is repeated for the days it covers. Activity
    before the first wanted day still counts.
    """
    active = activity.where(F.col(id_col).isNotNull() & F.col(date_col).isNotNull()).select(id_col, F.col(date_col).alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy(id_col).orderBy("day"))

    def step(day: Column, changes: dict[str, int]) -> Column:
        return F.struct(day.alias("day"), *[F.lit(changes.get(name, 0)).cast(T.LongType()).alias(name) for name in windows])

    exits = [step(F.least(F.date_add("day", length), "following"), {name: -1}) for name, length in windows.items()]
    steps = active.withColumn("following", following).select(F.inline(F.array(step(F.col("day"), dict.fromkeys(windows, 1)), *exits)))
    calendar = days.select(F.inline(F.array(step(F.col(date_col), {}))))
    changes = steps.unionByName(calendar).groupBy("day").agg(*[F.sum(name).alias(name) for name in windows])
    # One row per day of the data, so a single task can add them up.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = changes.select(F.col("day").alias(date_col), *[F.sum(name).over(so_far).alias(name) for name in windows])
    return days.join(counts, date_col, "left")


def rolling_distinct_count(
    activity: DataFrame, id_col: str, date_col: str, days: DataFrame, window_days: int, out_col: str
) -> DataFrame:
    """Exact number of distinct ids active in the trailing ``window_days`` days."""
    return rolling_distinct_counts(activity, id_col, date_col, days, {out_col: window_days})


def trailing_sum(col: str, rows: int, order_by: str, partition_by: Sequence[str] = ()) -> Column:
    """Sum of ``col`` over this and the previous ``rows - 1`` rows."""
    w = Window.orderBy(order_by) if not partition_by else Window.partitionBy(*partition_by).orderBy(order_by)
    return F.sum(col).over(w.rowsBetween(1 - rows, 0))


def spread_nulls(key: Column, among: Column) -> Column:
    """A text key for the left side of a left join, with NULLs dealt out evenly.

    Rows without a key match nothing, but a shuffle sends all of them to one
    partition. Here each gets a key that no row of the other side has, made of a
    hash of ``among``, so they spread like any others.
    """
    return F.coalesce(key, F.concat(F.lit("\x00"), F.xxhash64(among).cast("string")))


def newest_rows(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """One row per non-NULL ``key``: the greatest by ``order``, then by its values.

    Select the columns you need first: all of them travel with the maximum.
    """
    others = [c for c in rows.columns if c not in (key, *order)]
    newest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order, *others)).alias("newest"))
    return newest.select(key, "newest.*").select(rows.columns)


def latest_versions(
    records: DataFrame, key: str = "document_id", order_col: str = "timestamp"
) -> DataFrame:
    """The newest record per key, whatever its operation (deletes included).

    A max over a struct led by the ordering column is an ordinary aggregate,
    so it combines map-side: a key with millions of versions still ships one
    partial row per task. Ties on the ordering column resolve to the largest
    remaining fields, so the result is deterministic.
    """
    others = [c for c in records.columns if c not in (key, order_col)]
    newest = records.groupBy(key).agg(F.max(F.struct(order_col, *others)).alias("_v"))
    return newest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [order_col, *others]]).select(
        *records.columns
    )


def current_documents(records: DataFrame, key: str = "document_id") -> DataFrame:
    """Documents whose newest record is not a delete, as that record."""
    return latest_versions(records, key).where(F.col("operation") != F.lit("delete"))


def merge_batch(state: DataFrame, batch: DataFrame, key: str = "document_id") -> DataFrame:
    """Apply a batch of change records to a stored state, newest record per key.

    The state keeps each key's newest record, deletes included, so a delete
    stays a delete when an older record arrives or a batch is applied
    again: merging is idempotent and order-insensitive within the newest
    timestamp. Read it through ``live_documents``.
    """
    return latest_versions(state.unionByName(batch.select(*state.columns)), key)


def live_documents(state: DataFrame) -> DataFrame:
    """The documents of a merged state that are not deleted."""
    return state.where(F.col("operation") != F.lit("delete"))


def recent_rows(
    records: DataFrame,
    days: int,
    ts_col: str = "timestamp",
    by: str | None = None,
    partition_col: str | None = "date",
) -> DataFrame:
    """Records at or after the newest ``ts_col`` minus ``days`` x 24 hours.

    The anchor is the table's own newest record, or each group's when ``by``
    is given. Anchors are one value per group and are fetched first (as epoch
    microseconds, so no time zone is involved), so the filter reaches the
    scan as literals: Parquet skips row groups by ``ts_col`` statistics, and
    the ``partition_col`` bound (a day of slack) prunes date partitions.
    """
    span = days * 86_400_000_000
    newest = F.unix_micros(F.max(ts_col)).alias("m")
    if by is None:
        anchors = [(None, records.agg(newest).first()["m"])]
    else:
        anchors = [(r[by], r["m"]) for r in records.groupBy(by).agg(newest).collect()]
    parts = []
    earliest = None
    for group, micros in anchors:
        if micros is None:
            continue
        cutoff = micros - span
        earliest = cutoff if earliest is None else min(earliest, cutoff)
        cond = F.col(ts_col) >= F.timestamp_micros(F.lit(cutoff))
        if by is not None:
            member = F.col(by).isNull() if group is None else (F.col(by) == F.lit(group))
            cond = member & cond
        parts.append(cond)
    if not parts:
        return records.limit(0)
    keep = parts[0]
    for p in parts[1:]:
        keep = keep | p
    out = records.where(keep)
    if partition_col and partition_col in records.columns:
        first_day = dt.datetime.fromtimestamp(earliest / 1e6, tz=dt.timezone.utc).date()
        out = out.where(F.col(partition_col) >= F.lit(first_day - dt.timedelta(days=1)))
    return out
