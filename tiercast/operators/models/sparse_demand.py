"""Models for the many pairs whose sales history is too sparse or short for exponential smoothing.

These use only the days with sales, since zero-filling would needlessly inflate the row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.dates import days_inclusive
from tiercast.functions.node_ids import UNKNOWN_LABEL
from tiercast.functions.numbers import null_to_zero
from tiercast.operators.series import (
    PAIR_KEYS,
    Calendar,
    explode_observed_days,
    aggregate_chunks,
    estimate_aggregation_partitions,
)

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49


def classify_demand(daily_sales: DataFrame) -> DataFrame:
    """Classify each pair's demand as smooth, erratic, intermittent or lumpy.

    Uses the average demand interval ``adi`` and the squared coefficient of variation ``cv2``.
    A demand day has a positive total. Pairs with fewer than two are classified as 'too_few'.
    """
    has_demand = F.col("y") > 0
    demand_size = F.when(has_demand, F.col("y"))
    demand_date = F.when(has_demand, F.col("ds"))
    count = F.count(demand_size)
    is_low_adi = F.round("adi", 9) < ADI_THRESHOLD
    is_low_cv2 = F.round("cv2", 9) < CV2_THRESHOLD
    demand_class = (
        F.when(F.col("demand_days") < 2, "too_few")
        .when(is_low_adi, F.when(is_low_cv2, "smooth").otherwise("erratic"))
        .otherwise(F.when(is_low_cv2, "intermittent").otherwise("lumpy"))
    )
    demand_stats = daily_sales.groupBy(*PAIR_KEYS).agg(
        count.cast("int").alias("demand_days"),
        F.when(
            count > 1, F.datediff(F.max(demand_date), F.min(demand_date)) / (count - 1)
        ).alias("adi"),
        F.when(
            count > 1,
            F.try_divide(F.var_pop(demand_size), F.pow(F.avg(demand_size), 2)),
        ).alias("cv2"),
    )
    return demand_stats.withColumn("demand_class", demand_class)


def estimate_demand_rates(
    daily_sales: DataFrame,
    calendar: Calendar,
    size_alpha: float = 0.1,
    probability_alpha: float = 0.02,
) -> DataFrame:
    """Estimate each pair's daily demand rate ``y_hat`` at the end of the calendar.

    Uses the TSB method (Teunter, Syntetos and Babai, 2011). ``demand_size`` is the smoothed demand
    size and ``demand_chance`` the smoothed demand probability, updated daily so that the rate of a
    discontinued pair decays. Both recursions are expressed as weighted sums.
    """
    has_demand = F.col("y") > 0
    demand = F.when(has_demand, F.col("y"))
    demand_date = F.when(has_demand, F.col("ds"))
    recency_window = Window.partitionBy(*PAIR_KEYS).orderBy(F.desc("ds"))
    later_demands = F.count(demand).over(
        recency_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def decay_factor(since: Column) -> Column:
        return F.pow(1 - probability_alpha, F.datediff(calendar.last_ds, since))

    # Each demand is weighted by the smoothing factor; the first is adjusted to the initial state.
    decayed_size = demand * F.pow(1 - size_alpha, F.col("later_demands"))
    size = size_alpha * F.sum(decayed_size) + (1 - size_alpha) * F.min_by(
        decayed_size, demand_date
    )
    initial_adjustment = (
        F.count(demand) / days_inclusive(F.min(demand_date), calendar.last_ds)
        - probability_alpha
    )
    probability = probability_alpha * F.sum(
        decay_factor(demand_date)
    ) + initial_adjustment * decay_factor(F.min(demand_date))
    rates = (
        daily_sales.withColumn("later_demands", later_demands)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count(demand).cast("int").alias("demand_days"),
            size.alias("demand_size"),
            null_to_zero(probability).alias("demand_chance"),
        )
    )
    return rates.withColumn(
        "y_hat", null_to_zero("demand_size") * F.col("demand_chance")
    )


def compute_launch_curves(
    sales: DataFrame, catalog: DataFrame, calendar: Calendar, days: int = 30
) -> DataFrame:
    """Compute the mean sales ``y_hat`` of new pairs by category and days since launch.

    A pair counts as new if it has no rows in the calendar's first ``days`` days and its own first
    ``days`` days all fall within the calendar.
    """
    launch_date = F.col("launch")
    age = F.col("age_days")
    is_new = launch_date.between(
        F.date_add(calendar.first_ds, days), F.date_sub(calendar.last_ds, days - 1)
    )
    launch_chunks = (
        aggregate_chunks(sales, tasks=estimate_aggregation_partitions(sales))
        .withColumn("launch", F.min("first_ds").over(Window.partitionBy(*PAIR_KEYS)))
        .filter(is_new & (F.datediff("first_ds", launch_date) < days))
    )
    item_totals = (
        explode_observed_days(launch_chunks, ["item_id", "launch"])
        .withColumn("age_days", F.datediff("ds", launch_date))
        .filter(age < days)
        .groupBy("item_id", age)
        .agg(F.count_if(age == 0).alias("pairs"), F.sum("y").alias("y"))
    )
    sales_by_age = F.map_from_entries(F.collect_list(F.struct(age, "y")))
    return (
        item_totals.join(catalog.select("item_id", "category"), "item_id", "left")
        .fillna(UNKNOWN_LABEL, subset=["category"])
        .groupBy("category", age)
        .agg(F.sum("pairs").alias("pairs"), F.sum("y").alias("y"))
        .groupBy("category")
        .agg(F.sum("pairs").alias("pairs"), sales_by_age.alias("sold"))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("y_hat", null_to_zero(F.element_at("sold", age)) / F.col("pairs"))
        .select("category", age, "pairs", "y_hat")
    )
