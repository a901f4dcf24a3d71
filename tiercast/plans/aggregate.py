"""Stage two: aggregate a panel into the bundle that the forecasting stage loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiercast.functions.node_ids import is_numbered_path
from tiercast.operators.hierarchy import (
    hierarchy_rollup,
    level_tags,
    restore_keys,
    split_by_key_validity,
    summing_matrix,
)
from tiercast.operators.series import NODE_KEYS, get_distinct_series
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint
from tiercast.sources.bundle import (
    DEFAULT_LEVEL_TYPES,
    DEFAULT_LEVELS,
    DEFAULT_SEASON_LENGTH,
    Bundle,
    Settings,
    load_bundle,
    save_bundle,
)
from tiercast.sources.inputs import Source, open_panel
from tiercast.sources.stored_table import save_table


def _save_and_reload_bundle(
    settings: Settings, series: DataFrame, leaves: DataFrame, bundle_path: str
) -> Bundle:
    matrix = summing_matrix(leaves, settings.levels)
    tags = level_tags(leaves, settings.levels)
    save_bundle(
        Bundle(settings, series.select("unique_id", "ds", "y"), matrix, tags),
        bundle_path,
    )
    return load_bundle(series.sparkSession, bundle_path)


def build_hierarchy(
    spark: SparkSession,
    panel: Source,
    bundle_path: str,
    levels: Sequence[str] = DEFAULT_LEVELS,
    season_length: int = DEFAULT_SEASON_LENGTH,
) -> Bundle:
    """Roll up the panel to every level, save the bundle, and return it reloaded from storage.

    ``levels`` are the key columns from the root down; a missing one raises ``ValueError``. Rows
    whose keys can't form a node id are written to the ``quarantine`` table under ``bundle_path``.
    """
    settings = Settings(tuple(levels), season_length)
    valid_df, rejected_df = split_by_key_validity(
        open_panel(spark, panel, settings.levels), levels
    )
    leaves, _ = run_concurrently(
        spark,
        lambda: checkpoint(get_distinct_series(valid_df, levels)),
        lambda: save_table(rejected_df, f"{bundle_path}/quarantine"),
    )
    return _save_and_reload_bundle(
        settings, hierarchy_rollup(valid_df, levels), leaves, bundle_path
    )


def bundle_node_series(
    series: DataFrame, bundle_path: str, season_length: int = DEFAULT_SEASON_LENGTH
) -> Bundle:
    """Save a bundle for pre-aggregated total, shop and item series.

    The hierarchy is derived from the well-formed leaf ids. Other series are saved too, and the
    forecasting stage reports them as excluded.
    """
    leaves = checkpoint(get_distinct_series(series, NODE_KEYS)).filter(
        is_numbered_path("unique_id")
    )
    leaf_keys = restore_keys(leaves, StructType.fromDDL(DEFAULT_LEVEL_TYPES))
    return _save_and_reload_bundle(
        Settings(season_length=season_length), series, leaf_keys, bundle_path
    )
