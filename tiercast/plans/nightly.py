"""Nightly incremental forecast job that runs between full refits."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.dates import check_horizon
from tiercast.functions.node_ids import depth_of
from tiercast.operators.ets.forecast import DEFAULT_HORIZON, forecast_ets
from tiercast.operators.reconcile.least_squares import nonnegative
from tiercast.operators.reconcile.tree import (
    get_ancestor_ids,
    build_forecast_tree,
    flag_leaves_at_depth,
)
from tiercast.operators.series import NODE_KEYS, get_distinct_series
from tiercast.plans.model_store import update_or_refit_models
from tiercast.runtime.workspace import materialize_to_parquet
from tiercast.sources.bundle import DEFAULT_SEASON_LENGTH
from tiercast.sources.exports import write_predictions


def refresh_forecasts(
    history: DataFrame,
    models_path: str,
    output_path: str,
    horizon: int = DEFAULT_HORIZON,
    season_length: int = DEFAULT_SEASON_LENGTH,
    leaf_depth: int = 3,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Update or refit every node's stored model, forecast, reconcile and export the leaves.

    Nodes are the series at ``leaf_depth`` and any of their ancestors that have a series. Returns
    ``unique_id, ds, source, y_hat, y_rec`` for all nodes, where ``source`` is 'updated' or
    'fitted'. The next run starts from the models stored here, so a rerun without new data produces
    the same forecasts.
    """
    check_horizon(horizon)
    leaves = get_distinct_series(history, NODE_KEYS).filter(
        depth_of("unique_id") == leaf_depth
    )
    nodes = leaves.unionByName(get_ancestor_ids(leaves))
    models = update_or_refit_models(history, nodes, models_path, horizon, season_length)
    base = forecast_ets(models, horizon, [*NODE_KEYS, "source"]).drop("step")
    reconciled = nonnegative(
        build_forecast_tree(flag_leaves_at_depth(base, leaf_depth))
    )
    reconciled = materialize_to_parquet(
        reconciled.filter(F.col("source").isNotNull()), "forecasts"
    )
    columns = ["unique_id", "ds", "source", "y_hat", "y_rec"]
    write_predictions(
        reconciled.filter("is_leaf").select(*columns), output_path, run_time
    )
    return reconciled.select(*columns)
