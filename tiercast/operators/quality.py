"""Data quality checks for forecast inputs."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.columns import evaluate_once
from tiercast.functions.dates import months_since, parse_sales_date
from tiercast.functions.node_ids import (
    ROOT_LABEL,
    SEPARATOR,
    depth_of,
    is_numbered_path,
    parent_of,
)
from tiercast.functions.numbers import is_finite
from tiercast.operators.sales import PERIOD_COLUMN, has_missing_key
from tiercast.operators.series import (
    NODE_KEYS,
    PAIR_KEYS,
    PAIR_DAY_KEYS,
    Calendar,
    aggregate_daily,
    get_distinct_series,
    filter_series,
)
from tiercast.operators.skew import (
    NUM_SALTS,
    hash_bucket,
    explode_salts,
    collect_salt_bitmask,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint, materialize_to_parquet

SALES_RULES = (
    "missing_ids",
    "bad_dates",
    "bad_blocks",
    "missing_quantities",
    "negative_quantities",
    "unknown_shops",
    "unknown_items",
)
COHERENCE_TOLERANCE = 0.001


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, or null if there are none."""
    joined = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.split(F.nullif(joined, F.lit("")), ",")


def _with_salt(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.withColumn("salt", hash_bucket(NUM_SALTS, *raw_sales.columns))


def profile_sales(raw_sales: DataFrame) -> DataFrame:
    """Materialize one profile row for each received day, each shop and each item in a single scan.

    In each row, the other two grouping columns are null. Day rows provide the row count
    ``n_rows``, and shop and item rows provide the ``salts`` observed for that id.
    """
    salted = _with_salt(raw_sales).withColumn("received_day", F.to_date("received_at"))
    dimensions = ["received_day", *PAIR_KEYS]
    profile = salted.groupingSets(
        [[dimension] for dimension in dimensions], *dimensions
    ).agg(F.count("*").alias("n_rows"), collect_salt_bitmask("salt").alias("salts"))
    return materialize_to_parquet(profile, "census")


def _find_unknown_ids(
    profile: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Return the ids missing from a dimension table, with one row per observed ``salt``.

    There are far fewer unknown ids than known ones, so Spark can usually broadcast them. When it
    can't, the salt spreads a hot key's rows over many tasks.
    """
    unknown_ids = profile.filter(F.col(key).isNotNull()).join(
        dimension_df, key, "left_anti"
    )
    salted = unknown_ids.select(key, explode_salts("salts").alias("salt"))
    return materialize_to_parquet(
        salted.withColumn(f"unlisted_{key}", F.lit(True)), "unlisted"
    )


def find_rule_violations(
    raw_sales: DataFrame,
    profile: DataFrame,
    shops: DataFrame,
    items: DataFrame,
    first_month: dt.date,
) -> DataFrame:
    """Return the raw sales that violate any of ``SALES_RULES``, with a ``broken_rules`` array.

    ``profile`` is the output of :func:`profile_sales` for ``raw_sales``, and ``first_month`` is
    the month with period number 0.
    """
    quantity, ds = F.col("item_cnt_day"), F.col("ds")
    rules = {
        "missing_ids": has_missing_key(),
        "bad_dates": ds.isNull(),
        "bad_blocks": F.col(PERIOD_COLUMN).isNull()
        | (F.col(PERIOD_COLUMN) != months_since(ds, first_month)),
        "missing_quantities": ~is_finite(quantity),
        "negative_quantities": is_finite(quantity) & (quantity < 0),
        "unknown_shops": F.col("unlisted_shop_id"),
        "unknown_items": F.col("unlisted_item_id"),
    }
    unknown_shops, unknown_items = run_concurrently(
        raw_sales.sparkSession,
        lambda: _find_unknown_ids(profile, shops, "shop_id"),
        lambda: _find_unknown_ids(profile, items, "item_id"),
    )
    return (
        _with_salt(raw_sales)
        .join(unknown_shops, ["shop_id", "salt"], "left")
        .join(unknown_items, ["item_id", "salt"], "left")
        .withColumn("ds", evaluate_once(parse_sales_date("date")))
        .filter(F.greatest(*rules.values()))
        .select(
            *raw_sales.columns, _matching_condition_names(rules).alias("broken_rules")
        )
    )


def count_daily_violations(profile: DataFrame, violations: DataFrame) -> DataFrame:
    """Count the total rows, violations of each rule and usable rows per received day."""
    received_day = F.to_date("received_at").alias("received_day")
    is_violated = {rule: F.array_contains("broken_rules", rule) for rule in SALES_RULES}
    violation_counts = violations.groupBy(received_day).agg(
        *[F.count_if(condition).alias(rule) for rule, condition in is_violated.items()],
        F.count_if(is_violated["missing_ids"] | is_violated["bad_dates"]).alias(
            "unusable_rows"
        ),
    )
    return (
        profile.select("received_day", "n_rows")
        .dropna()
        .join(violation_counts, "received_day", "left")
        .fillna(0)
        .withColumn("usable_rows", F.col("n_rows") - F.col("unusable_rows"))
        .drop("unusable_rows")
    )


def repeated_days(sales: DataFrame) -> DataFrame:
    """Return the days on which a shop-item pair has multiple rows.

    A single distinct quantity suggests that the same row was resent.
    """
    return (
        sales.groupBy(*PAIR_DAY_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("y").alias("quantities"),
            F.sum("y").alias("y"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("n_rows") > 1)
    )


def arrival_delay() -> Column:
    """Return the number of calendar days from the sale date to ``received_at``."""
    return F.datediff(F.to_date("received_at"), "ds")


def compute_delay_distribution(sales: DataFrame) -> DataFrame:
    """Count rows per shop and delay in days, with the cumulative share of the shop's rows."""
    shop_window = Window.partitionBy("shop_id")
    cumulative_share = F.sum("n_rows").over(shop_window.orderBy("delay_days")) / F.sum(
        "n_rows"
    ).over(shop_window)
    grouped = sales.groupBy("shop_id", arrival_delay().alias("delay_days"))
    return grouped.agg(F.count("*").alias("n_rows")).withColumn(
        "share_by_then", cumulative_share
    )


def find_reporting_gaps(report_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find reporting gaps of at least ``min_days`` after each shop's first report.

    ``report_days`` has one row per ``shop_id`` and ``ds``. ``is_open`` flags gaps that extend to
    the latest date across all shops.
    """
    next_report = F.lead("ds").over(Window.partitionBy("shop_id").orderBy("ds"))
    last_ds = F.coalesce(F.date_sub(next_report, 1), Calendar.of(report_days).last_ds)
    return report_days.select(
        "shop_id",
        F.date_add("ds", 1).alias("first_ds"),
        last_ds.alias("last_ds"),
        F.datediff(last_ds, "ds").alias("days"),
        next_report.isNull().alias("is_open"),
    ).filter(F.col("days") >= min_days)


def check_panel_readiness(
    panel: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Count missing days, duplicate days, non-finite values and invalid labels per series."""
    error_count_cols = ("missing_days", "repeated_days", "bad_values", "bad_labels")
    return (
        panel.groupBy(*keys, "ds")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_finite("y")).alias("bad_values"),
            F.count_if(~F.col("total").eqNullSafe(ROOT_LABEL)).alias("bad_labels"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            (Calendar.of(panel).days - F.count("*")).alias("missing_days"),
            F.count_if(F.col("n_rows") > 1).alias("repeated_days"),
            F.sum("bad_values").alias("bad_values"),
            F.sum("bad_labels").alias("bad_labels"),
        )
        .withColumn("is_ready", F.greatest(*error_count_cols) == 0)
    )


def validate_hierarchy(
    series: DataFrame, models: DataFrame, leaf_depth: int = 3
) -> DataFrame:
    """Check that series and models form a valid tree; return one row per node and ``problem``."""
    nodes = checkpoint(series.groupBy("unique_id").agg(F.max("ds").alias("last_ds")))
    parent_ids = nodes.select(parent_of("unique_id").alias("unique_id")).distinct()
    true_lit = F.lit(True)
    with_children = parent_ids.withColumn("has_children", true_lit)
    parents = filter_series(nodes, parent_ids).select(
        F.col("unique_id").alias("parent_id"), true_lit.alias("has_parent")
    )
    with_model = models.select("unique_id", true_lit.alias("has_model")).distinct()

    has_series = F.col("last_ds").isNotNull()
    depth = depth_of("unique_id")
    problems = {
        "bad_id": has_series & ~is_numbered_path("unique_id", 1, leaf_depth),
        "no_parent": has_series & (depth > 1) & F.col("has_parent").isNull(),
        "no_children": has_series
        & (depth < leaf_depth)
        & F.col("has_children").isNull(),
        "ends_early": F.col("last_ds") < Calendar.of(nodes, "last_ds").last_ds,
        "no_model": F.col("has_model").isNull(),
        "no_series": ~has_series,
    }
    return (
        nodes.join(with_model, "unique_id", "full")
        .join(with_children, "unique_id", "left")
        .withColumn("parent_id", parent_of("unique_id"))
        .join(parents, "parent_id", "left")
        .select(
            "unique_id", F.explode(_matching_condition_names(problems)).alias("problem")
        )
    )


def find_incoherent_days(
    series: DataFrame, tolerance: float = COHERENCE_TOLERANCE
) -> DataFrame:
    """Return the days on which a parent differs from the sum of its direct children."""
    children = series.filter(F.col("unique_id").contains(SEPARATOR))
    rolled_up = aggregate_daily(
        children.withColumn("unique_id", parent_of("unique_id")), NODE_KEYS
    )
    child_sums = materialize_to_parquet(
        rolled_up.withColumnRenamed("y", "children_sum"), "children-sums"
    )
    parents = filter_series(
        aggregate_daily(series, NODE_KEYS), get_distinct_series(child_sums, NODE_KEYS)
    )
    return (
        parents.join(child_sums, ["unique_id", "ds"], "full")
        .fillna(0.0)
        .withColumn("gap", F.col("y") - F.col("children_sum"))
        .filter(F.abs("gap") > tolerance)
    )
