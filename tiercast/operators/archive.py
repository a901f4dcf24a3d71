"""Query the archive of exported leaf forecasts, which may have overlapping runs and duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.numbers import finite_or_null, is_finite
from tiercast.operators.series import PAIR_DAY_KEYS


def deduplicate_forecasts(archive: DataFrame) -> DataFrame:
    """Return one row per run, pair and day, with its ``horizon`` in days."""
    deduplicated = archive.select(
        "run_at", "last_ds", *PAIR_DAY_KEYS, "y_hat", "y_rec"
    ).distinct()
    return deduplicated.withColumn("horizon", F.datediff("ds", "last_ds"))


def get_published_forecasts(archive: DataFrame) -> DataFrame:
    """Return the rows of :func:`deduplicate_forecasts` that have a finite ``y_rec``."""
    return deduplicate_forecasts(archive.filter(is_finite("y_rec")))


def get_current_forecasts(archive: DataFrame) -> DataFrame:
    """Return the latest finite ``y_rec`` by ``run_at`` for each pair and day."""
    valid_forecasts = archive.filter(is_finite("y_rec"))
    return valid_forecasts.groupBy(*PAIR_DAY_KEYS).agg(
        F.max_by("y_rec", "run_at").alias("y_rec")
    )


def is_latest_run(archive: DataFrame) -> Column:
    """Return a predicate for the latest ``run_at`` in ``archive``. Eagerly runs one aggregation."""
    latest_run_at = archive.agg(F.max("run_at").cast("string")).first()[0]
    return F.col("run_at") == F.lit(latest_run_at).cast(
        archive.schema["run_at"].dataType
    )


def to_serving_rows(archive: DataFrame) -> DataFrame:
    """Convert published forecasts to the serving table schema. ``runs`` lists their source runs."""
    return get_published_forecasts(archive).select(
        *PAIR_DAY_KEYS,
        "run_at",
        finite_or_null("y_hat").alias("y_hat"),
        "y_rec",
        "horizon",
        F.array("run_at").alias("runs"),
    )


def get_latest_serving_rows(serving_rows: DataFrame) -> DataFrame:
    """Return the latest serving row per pair and day. Idempotent and independent of run order."""
    return serving_rows.groupBy(*PAIR_DAY_KEYS).agg(
        F.max("run_at").alias("run_at"),
        *[
            F.max_by(name, "run_at").alias(name)
            for name in ("y_hat", "y_rec", "horizon")
        ],
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"),
    )


def compute_forecast_revisions(archive: DataFrame) -> DataFrame:
    """Summarize, per run and shop, changes from the forecasts last published for the same days."""
    previous = F.lag("y_rec").over(Window.partitionBy(*PAIR_DAY_KEYS).orderBy("run_at"))
    change = F.col("y_rec") - F.col("previous")
    abs_change = F.sum(F.abs(change))
    return (
        get_published_forecasts(archive)
        .withColumn("previous", previous)
        .filter(F.col("previous").isNotNull())
        .groupBy("run_at", "shop_id")
        .agg(
            F.count("*").alias("compared"),
            F.sum(change).alias("net_change"),
            abs_change.alias("abs_change"),
            F.max(F.abs(change)).alias("max_change"),
            F.try_divide(abs_change, F.sum(F.abs("previous"))).alias("relative_change"),
        )
    )
