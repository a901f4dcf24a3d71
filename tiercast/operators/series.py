"""Convert daily series between sparse rows, chunks, zero-filled rows and one array per series.

Every representation starts by summing rows per series and day, or per series and chunk of days.
This uses partial aggregation before the shuffle and distributes a skewed series by date, so any
later group per series is bounded by the calendar length, regardless of its input row count.

Partial aggregation barely reduces a full history of raw sales, and makes each task buffer all the
rows it scans. When ``tasks`` is given, rows are therefore first repartitioned by series and date
range.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName, as_column, evaluate_once
from tiercast.functions.dates import period_start
from tiercast.functions.numbers import finite_or_zero, null_to_zero
from tiercast.functions.stretches import (
    CHUNK_DAYS,
    concat_chunks,
    chunk_start_date,
    sum_into_chunk,
    sum_chunks,
    zero_fill_chunk,
)
from tiercast.runtime.workspace import checkpoint
from tiercast.sources import files

NODE_KEYS = ("unique_id",)
PAIR_KEYS = ("shop_id", "item_id")
PAIR_DAY_KEYS = (*PAIR_KEYS, "ds")
INPUT_BYTES_PER_TASK = 32 << 20
# A sales row takes a few bytes on disk, but up to 100 times that in memory during aggregation.
SUMMED_BYTES_PER_TASK = 4 << 20
SPAN_DAYS = 4 * CHUNK_DAYS

# Packed series are small but expensive to model, so size their tasks by row count instead of bytes.
ROWS_PER_TASK = 2_000_000

_PACKED_COLUMNS = ("first_ds", "last_ds", "y")


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range. Empty if either bound is missing or ``first`` is after ``last``."""

    first: dt.date | None
    last: dt.date | None

    @classmethod
    def of(
        cls, df: DataFrame, first_col: str = "ds", last_col: str | None = None
    ) -> "Calendar":
        """Build a calendar from the :func:`get_date_bounds` of ``df``. Runs one aggregation."""
        return cls(*get_date_bounds(df, first_col, last_col).first())

    @property
    def days(self) -> int:
        """The number of days."""
        if self.first is None or self.last is None:
            return 0
        return max(0, (self.last - self.first).days + 1)

    @property
    def first_ds(self) -> Column:
        """The first day as a literal."""
        return F.lit(self.first and self.first.isoformat()).cast("date")

    @property
    def last_ds(self) -> Column:
        """The last day as a literal."""
        return F.lit(self.last and self.last.isoformat()).cast("date")

    def contains(self, date_col: ColumnOrName = "ds") -> Column:
        """Return a predicate that is true when ``date_col`` falls within the calendar."""
        return (
            as_column(date_col).between(self.first_ds, self.last_ds)
            if self.days
            else F.lit(False)
        )

    def all_days(self) -> Column:
        """Return an array of all dates in the calendar."""
        if not self.days:
            return F.array().cast("array<date>")
        return F.sequence(self.first_ds, self.last_ds)


def get_date_bounds(
    df: DataFrame, first_col: str = "ds", last_col: str | None = None
) -> DataFrame:
    """Return one row with the minimum of ``first_col`` and the maximum of ``last_col``.

    ``last_col`` defaults to ``first_col``.
    """
    return df.agg(
        F.min(first_col).alias("first_ds"),
        F.max(last_col or first_col).alias("last_ds"),
    )


def build_daily_calendar(bounds: DataFrame) -> DataFrame:
    """Expand the output of :func:`get_date_bounds` to one ``ds`` row per day."""
    return bounds.select(F.explode(F.sequence("first_ds", "last_ds")).alias("ds"))


def get_distinct_series(df: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the distinct combinations of ``keys``."""
    return df.select(*keys).distinct()


def filter_series(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``.

    Apply this to aggregated rather than raw rows. If ``keys_df`` is small, Catalyst still pushes
    the filter below the aggregation; otherwise, aggregating first keeps hot keys out of the join.
    """
    return df.join(keys_df, keys_df.columns, "left_semi")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join side that grows with the data.

    Sales compress so well that Spark's file size estimate can treat millions of rows as small.
    """
    return df.hint("merge")


def stack(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, recording each row's source name in ``label_col``."""
    labeled_dfs = [df.withColumn(label_col, F.lit(name)) for name, df in dfs.items()]
    return reduce(DataFrame.unionByName, labeled_dfs)


def build_calendar_grid(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Expand each row of ``series`` to one row per calendar day ``ds``, without a join."""
    return series.withColumn("ds", F.explode(calendar.all_days()))


def estimate_aggregation_partitions(df: DataFrame) -> int:
    """Estimate a partition count that bounds how much of ``df`` each task aggregates or sorts.

    The count scales with input file size and may exceed ``spark.sql.shuffle.partitions``, which is
    used only when there are no input files. There is at least one partition per core.
    """
    spark = df.sparkSession
    file_sizes = files.get_file_sizes(spark, list(map(unquote, df.inputFiles())))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = (
        1 + sum(file_sizes) // SUMMED_BYTES_PER_TASK
        if file_sizes
        else shuffle_partitions
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _aggregate_by_day(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tasks: int | None,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate per series and date, first repartitioning into ``tasks`` partitions if given."""
    if tasks is None:
        return df.groupBy(*keys, date_col).agg(*aggregates)
    with_span = df.withColumn("_span", period_start(date_col, SPAN_DAYS))
    repartitioned = with_span.repartition(tasks, *keys, "_span")
    return (
        repartitioned.groupBy(*keys, date_col, "_span").agg(*aggregates).drop("_span")
    )


def aggregate_daily(
    df: DataFrame, keys: Sequence[str] = PAIR_KEYS, tasks: int | None = None
) -> DataFrame:
    """Sum ``y`` per series and observed day, including duplicates. Null or non-finite ``y`` is 0."""
    return _aggregate_by_day(
        df, keys, "ds", tasks, F.sum(finite_or_zero("y")).alias("y")
    )


def aggregate_chunks(
    df: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    value_cols: Sequence[str] = ("y",),
    tasks: int | None = None,
) -> DataFrame:
    """Compute the same sums as :func:`aggregate_daily`, with one row per series and chunk.

    Each row has the chunk's ``start``, its first and last observed dates ``first_ds`` and
    ``last_ds``, and one array for each of ``value_cols``.
    """
    indexed = df.select(
        *keys,
        "ds",
        chunk_start_date("ds").alias("start"),
        F.datediff("ds", chunk_start_date("ds")).alias("position"),
        *[finite_or_zero(name).alias(name) for name in value_cols],
    )
    return _aggregate_by_day(
        indexed,
        keys,
        "start",
        tasks,
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        *[sum_into_chunk(name, "position").alias(name) for name in value_cols],
    )


def merge_chunks(
    chunks: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ("y",)
) -> DataFrame:
    """Roll up the output of :func:`aggregate_chunks` to fewer keys."""
    return chunks.groupBy(*keys, "start").agg(
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
        *[sum_chunks(name).alias(name) for name in value_cols],
    )


def explode_observed_days(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode chunks into one row with ``ds`` and ``y`` per observed day."""
    return (
        chunks.select(*keys, "start", F.posexplode("y").alias("position", "y"))
        .filter(F.col("y").isNotNull())
        .select(*keys, F.date_add("start", F.col("position")).alias("ds"), "y")
    )


def spread(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, as Spark would size tasks by their input alone.

    Uses ``tasks`` partitions, or one per input file plus one per ``INPUT_BYTES_PER_TASK`` of it.
    The count is capped at the session's shuffle partitions, then raised to at least one per core.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        shuffle_partitions, tasks or _estimate_input_partitions(df, shuffle_partitions)
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _estimate_input_partitions(df: DataFrame, partition_limit: int) -> int:
    """Estimate a partition count from input file sizes.

    Returns ``partition_limit`` without reading sizes if there are no files or at least that many.
    """
    paths = list(map(unquote, df.inputFiles()))
    if not 0 < len(paths) < partition_limit:
        return partition_limit
    return sum(
        1 + size // INPUT_BYTES_PER_TASK
        for size in files.get_file_sizes(df.sparkSession, paths)
    )


def zero_fill_chunks(
    chunks: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    value_cols: Sequence[str] = ("y",),
    calendar: Calendar | None = None,
    leading_zeros: bool = True,
) -> DataFrame:
    """Explode chunks into one row per series and calendar day, filling missing days with 0.

    The calendar defaults to the date range of all series. If ``leading_zeros`` is false, each
    series starts at its first observation. Each chunk fills the gap that follows it, so the
    zero-filled rows are never shuffled.
    """
    series_window = Window.partitionBy(*keys).orderBy("start")
    spans = chunks.withColumns(
        {
            "is_first": F.lag("start").over(series_window).isNull(),
            "end": F.date_sub(F.lead("start").over(series_window), 1),
        }
    )
    if calendar is None:
        spans = checkpoint(spans)
        calendar = Calendar.of(spans, "first_ds", "last_ds")
    series_start = calendar.first_ds if leading_zeros else F.col("first_ds")
    fill_start = F.when(F.col("is_first"), series_start).otherwise(
        F.greatest("start", calendar.first_ds)
    )
    fill_end = F.least("end", calendar.last_ds)
    positions = F.sequence(
        F.datediff(fill_start, "start"), F.datediff(fill_end, "start")
    )
    position = F.col("position")
    return (
        spans.filter(fill_start <= fill_end)
        .withColumn("position", F.explode(positions))
        .select(
            *keys,
            F.date_add("start", position).alias("ds"),
            *[null_to_zero(F.get(name, position)).alias(name) for name in value_cols],
        )
    )


def zero_fill(df: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return daily totals per series over the date range of ``df``, filling missing days with 0."""
    chunks = spread(aggregate_chunks(df, keys), *keys)
    return zero_fill_chunks(chunks, keys, calendar=Calendar.of(df))


def collect_sorted_chunks() -> Column:
    """Aggregate zero-filled ``(start, y)`` chunks into a sorted array, skipping null dates."""
    chunk = F.struct("start", zero_fill_chunk("y").alias("y"))
    return F.sort_array(F.collect_list(F.when(F.col("start").isNotNull(), chunk)))


def pack_series(df: DataFrame, keys: Sequence[str] = NODE_KEYS) -> DataFrame:
    """Pack each series into one row: its keys, ``first_ds``, ``last_ds`` and the daily array ``y``.

    All series span the date range of ``df``; missing days are filled with 0.
    """
    first_date, last_date, row_count = df.agg(
        F.min("ds"), F.max("ds"), F.count("*")
    ).first()
    calendar = Calendar(first_date, last_date)
    y = concat_chunks("stretches", calendar.first_ds, calendar.last_ds)
    return (
        spread(aggregate_chunks(df, keys), *keys, tasks=1 + row_count // ROWS_PER_TASK)
        .groupBy(*keys)
        .agg(collect_sorted_chunks().alias("stretches"))
        .select(
            *keys,
            calendar.first_ds.alias("first_ds"),
            calendar.last_ds.alias("last_ds"),
            evaluate_once(y).alias("y"),
        )
    )


def series_keys(packed: DataFrame) -> list[str]:
    """Return the key columns that identify a packed series."""
    return [name for name in packed.columns if name not in _PACKED_COLUMNS]


def unpack_series(packed: DataFrame) -> DataFrame:
    """Explode to one row per series and day, with 0-based index ``day`` and length ``days``."""
    exploded = packed.select(
        *series_keys(packed),
        "first_ds",
        F.size("y").alias("days"),
        F.posexplode("y").alias("day", "value"),
    )
    ds = F.date_add("first_ds", F.col("day")).alias("ds")
    return exploded.select(
        *series_keys(packed), ds, "day", "days", F.col("value").alias("y")
    )


def split_holdout(
    packed: DataFrame, days_back: Column, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Split series into training and holdout sets ``days_back`` days before their end.

    ``days_back`` may be a generator expression that yields several cutoffs. Returns the packed
    series through each ``cutoff`` and the daily rows for the ``horizon`` days after it. Cutoffs
    that leave no training data are skipped.
    """
    keys = [*series_keys(packed), "cutoff"]
    train_days = F.size("y") - F.col("days_back")
    splits = (
        packed.withColumn("days_back", days_back)
        .filter(train_days > 0)
        .withColumn("cutoff", F.date_sub("last_ds", F.col("days_back")))
    )
    train = splits.select(
        *keys,
        "first_ds",
        F.col("cutoff").alias("last_ds"),
        F.slice("y", 1, train_days).alias("y"),
    )
    holdout = splits.select(
        *keys, F.posexplode(F.slice("y", train_days + 1, horizon)).alias("ahead", "y")
    )
    return train, holdout.select(
        *keys, F.date_add("cutoff", F.col("ahead") + 1).alias("ds"), "y"
    )
