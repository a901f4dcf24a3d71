"""Run all three pipeline stages as one job that resumes from the first incomplete stage."""

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiercast.functions.dates import check_horizon
from tiercast.operators.ets.forecast import DEFAULT_HORIZON
from tiercast.operators.panel import DEFAULT_PERIODS
from tiercast.operators.series import PAIR_KEYS
from tiercast.plans.aggregate import build_hierarchy
from tiercast.plans.forecast import batch_forecast
from tiercast.plans.prepare import prepare_panel
from tiercast.sources import files
from tiercast.sources.bundle import (
    DEFAULT_LEVELS,
    DEFAULT_SEASON_LENGTH,
    Settings,
    load_bundle,
)
from tiercast.sources.csv_files import read_written_csv
from tiercast.sources.exports import export_path
from tiercast.sources.inputs import Source, get_source_fingerprint
from tiercast.sources.versions import get_current_version, load_record, save_record

_log = logging.getLogger(__name__)


def _find_resumable_run(
    spark: SparkSession,
    path: str,
    request: dict[str, Any],
    run_time: dt.datetime | None,
) -> dict[str, Any] | None:
    """Return the saved state of the run to resume, or None if no run matches."""
    if get_current_version(spark, path) is None:
        return None
    run = load_record(spark, path)
    if run["request"] != request:
        return None
    if run_time is None:
        return None if "forecast" in run["finished"] else run
    return run if run["run_time"] == run_time.isoformat() else None


def run_end_to_end(
    spark: SparkSession,
    sales: Source,
    work_path: str,
    output_path: str,
    levels: Sequence[str] = DEFAULT_LEVELS,
    season_length: int = DEFAULT_SEASON_LENGTH,
    horizon: int = DEFAULT_HORIZON,
    periods: int = DEFAULT_PERIODS,
    run_time: dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Prepare, aggregate, forecast and export; return the exported leaf forecasts.

    The ``levels`` below ``total`` are the series key columns. The panel, the bundle and the run
    state are stored under ``work_path``.

    If the settings and input files match an interrupted run, that run resumes with its original
    run time. Passing the ``run_time`` of a matching completed run returns its export. Any other
    call starts a new run. A DataFrame input can't be fingerprinted from its files, so it resumes
    only with the same ``run_id``.
    """
    check_horizon(horizon)
    settings = Settings(tuple(levels), season_length)
    keys = [level for level in settings.levels if level != "total"] or PAIR_KEYS
    fingerprint = (
        get_source_fingerprint(spark, sales)
        if isinstance(sales, str)
        else run_id or uuid.uuid4().hex
    )
    panel_path, bundle_path, progress_path = (
        f"{work_path}/{name}" for name in ("panel", "bundle", "progress")
    )
    request = {
        "input": fingerprint,
        "periods": periods,
        "levels": list(settings.levels),
        "season_length": settings.season_length,
        "horizon": horizon,
        "output_path": output_path,
    }
    run = _find_resumable_run(spark, progress_path, request, run_time)
    run_time = (
        dt.datetime.fromisoformat(run["run_time"])
        if run
        else run_time or dt.datetime.now()
    )
    target_path = export_path(output_path, run_time)
    if run is None:
        if files.exists(spark, target_path):
            raise FileExistsError(target_path)
        run = {"request": request, "run_time": run_time.isoformat(), "finished": []}
        save_record(spark, progress_path, run)

    def mark_finished(stage: str) -> None:
        run["finished"].append(stage)
        save_record(spark, progress_path, run)
        _log.info("run of %s: finished %s", run["run_time"], stage)

    panel: Source = panel_path
    if "prepare" not in run["finished"]:
        panel = prepare_panel(spark, sales, panel_path, periods, keys=keys)
        mark_finished("prepare")
    if "aggregate" not in run["finished"]:
        build_hierarchy(spark, panel, bundle_path, levels, season_length)
        mark_finished("aggregate")
    if files.exists(spark, target_path):
        forecast_schema = StructType.fromDDL("ds date, y_hat double, y_rec double")
        schema = StructType(
            [*forecast_schema, *load_bundle(spark, bundle_path).level_types]
        )
        forecasts = read_written_csv(spark, target_path, schema)
    else:
        forecasts = batch_forecast(
            spark, bundle_path, output_path, horizon, run_time
        ).rows
    if "forecast" not in run["finished"]:
        mark_finished("forecast")
    return forecasts
