"""Jobs that maintain the model store, a table with one ETS model per node."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.ets import point_forecast
from tiercast.functions.numbers import is_finite
from tiercast.operators.ets.fit import MODEL_COLUMNS, fit_auto_ets
from tiercast.operators.ets.forecast import get_latest_models
from tiercast.operators.ets.update import roll_forward
from tiercast.operators.series import (
    NODE_KEYS,
    Calendar,
    get_distinct_series,
    filter_series,
    pack_series,
    stack,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint, materialize_to_parquet
from tiercast.sources.bundle import DEFAULT_SEASON_LENGTH
from tiercast.sources.stored_table import VersionedTable, save_table
from tiercast.sources.tables import SCHEMAS

MAX_MODEL_AGE_DAYS = 45
# Refitted models are committed in batches of about this size to limit the work lost on failure.
SERIES_PER_BATCH = 20_000_000

_STORED_COLUMNS = ("unique_id", "model_id", *MODEL_COLUMNS)


def import_models(saved_models: DataFrame, path: str) -> None:
    """Initialise the store with each node's latest model from a log of saved models."""
    save_table(get_latest_models(saved_models).select(*_STORED_COLUMNS), path)


def update_models(history: DataFrame, path: str, report_path: str) -> DataFrame:
    """Roll the stored models forward through ``history``; return them with the ``days`` processed.

    Series whose model is missing, unusable or divergent are left unchanged and reported at
    ``report_path``. Each model tracks its last processed date, so the update is idempotent.
    """
    spark = history.sparkSession
    store = VersionedTable(spark, path)
    rolled = checkpoint(roll_forward(store.read(), history).drop("errors"))
    has_problem = F.col("problem").isNotNull()
    updated = rolled.filter(~has_problem).drop("problem")
    run_concurrently(
        spark,
        lambda: store.upsert(updated.select(*_STORED_COLUMNS), NODE_KEYS),
        lambda: save_table(
            rolled.filter(has_problem).select("unique_id", "problem"), report_path
        ),
    )
    return updated


def _split_into_batches(packed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the series by hashed id into ``num_batches`` batches of roughly equal size."""
    if num_batches <= 1:
        return [packed] * num_batches
    batch_index = F.pmod(F.xxhash64("unique_id"), F.lit(num_batches))
    packed = checkpoint(packed)
    return [packed.filter(batch_index == i) for i in range(num_batches)]


def _new_model_id(stored: DataFrame) -> Column:
    """Generate a unique id above the stored maximum, falling back to that maximum on overflow."""
    max_id = F.lit(stored.agg(F.max("model_id")).first()[0] or 0)
    return F.coalesce(F.try_add(max_id, F.monotonically_increasing_id() + 1), max_id)


def refit_stale_models(
    history: DataFrame,
    path: str,
    season_length: int = DEFAULT_SEASON_LENGTH,
    max_age_days: int = MAX_MODEL_AGE_DAYS,
    wave_series: int = SERIES_PER_BATCH,
) -> DataFrame:
    """Fit and upsert models only for series whose stored model is missing, invalid or expired.

    Returns every series' model with its ``old_model_id`` and the ``outcome``: 'new', 'refit' or
    'kept'. Models are committed in batches of about ``wave_series``, and a rerun after a failure
    skips those already committed. If the store doesn't exist, it is created by fitting every series.
    """
    store = VersionedTable(history.sparkSession, path)
    store.create(SCHEMAS["ets_states"])
    stored = store.read()
    is_expired = F.datediff(Calendar.of(history).last_ds, "last_ds") > max_age_days
    outcome = (
        F.when(F.col("model_id").isNull(), "new")
        .when(is_expired | ~is_finite("level_state"), "refit")
        .otherwise("kept")
    )
    outcomes = checkpoint(
        get_distinct_series(history, NODE_KEYS)
        .join(stored, "unique_id", "left")
        .select(
            "unique_id",
            F.col("model_id").alias("old_model_id"),
            outcome.alias("outcome"),
        )
    )
    stale_ids = outcomes.filter(F.col("outcome") != "kept").select("unique_id")
    packed = filter_series(pack_series(history), stale_ids)
    for batch in _split_into_batches(
        packed, math.ceil(stale_ids.count() / wave_series)
    ):
        model_id = _new_model_id(store.read())
        models = fit_auto_ets(batch, season_length).withColumn("model_id", model_id)
        store.upsert(models.select(*_STORED_COLUMNS), NODE_KEYS)
    return outcomes.join(store.read(), "unique_id")


def update_or_refit_models(
    history: DataFrame,
    nodes: DataFrame,
    path: str,
    horizon: int,
    season_length: int = DEFAULT_SEASON_LENGTH,
) -> DataFrame:
    """Upsert and return a model as of the history's last day for each of ``nodes`` with a series.

    ``source`` is 'updated' if the stored model could be rolled forward and produces ``horizon``
    finite forecasts. Otherwise, or if the model is newer than the history, a new one is 'fitted'.
    """
    store = VersionedTable(history.sparkSession, path)
    store.create(SCHEMAS["ets_states"])
    stored = store.read()
    steps = F.sequence(F.lit(1), F.lit(horizon))
    is_current = F.col("problem").isNull() & (
        F.col("last_ds") <= Calendar.of(history).last_ds
    )
    is_usable = F.when(
        is_current, F.forall(steps, lambda step: point_forecast(step).isNotNull())
    )
    rolled = filter_series(roll_forward(stored, history), nodes)
    is_usable = is_usable.otherwise(False).alias("is_usable")
    rolled = materialize_to_parquet(
        rolled.select(*_STORED_COLUMNS, is_usable), "rolled"
    )
    series_to_fit = filter_series(
        pack_series(history), rolled.filter("NOT is_usable").select(*NODE_KEYS)
    )
    fitted = fit_auto_ets(series_to_fit, season_length).withColumn(
        "model_id", _new_model_id(stored)
    )
    by_source = {
        "updated": rolled.filter("is_usable").select(*_STORED_COLUMNS),
        "fitted": fitted.select(*_STORED_COLUMNS),
    }
    models = materialize_to_parquet(stack(by_source, "source"), "models")
    store.upsert(models.drop("source"), NODE_KEYS)
    return models
