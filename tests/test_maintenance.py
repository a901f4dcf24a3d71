"""Table maintenance jobs: load ordering, idempotency and failure recovery."""

import datetime as dt
import math

import numpy as np
import pytest

from tests.support.compare import run_sql
from tests.support.frames import (
    day,
    frame,
    make_node_history,
    read_last_commit,
    to_sorted_tuples,
    make_sale_row,
)
from tests.support.optimality import hierarchy_groups_of
from tests.support.stops import fail_at_commit
from tiercast.operators.deliveries import BLOCK_LINES, parse_deliveries
from tiercast.operators.hierarchy import hierarchy_rollup
from tiercast.operators.panel import build_complete_panel
from tiercast.operators.sales import clean_sales
from tiercast.plans import corrections, model_store, nightly, serving
from tiercast.plans.forecast import forecast_saved_models
from tiercast.plans.ingest import ingest_deliveries
from tiercast.plans.refresh import HierarchyStore
from tiercast.queries import forecasting, maintenance
from tiercast.queries.common_sql import LATEST_MODELS_CTE
from tiercast.sources.bundle import DEFAULT_LEVELS
from tiercast.sources.stored_table import load_table

NOON = dt.datetime(2023, 6, 1, 12)


def make_corrections(spark, *changes):
    rows = [
        (correction_id, change_type, 1, item, day(0), y, NOON)
        for correction_id, change_type, item, y in changes
    ]
    return frame(spark, "sales_corrections", rows)


def make_two_sales(spark):
    return clean_sales(
        frame(
            spark,
            "daily_sales",
            [make_sale_row(0, 0, 1, 1, 3.0), make_sale_row(0, 0, 1, 2, 4.0)],
        )
    )


def make_level_model_row(model_id, node, last_day, level):
    return (
        model_id,
        node,
        day(last_day),
        "A",
        "N",
        "N",
        0.5,
        None,
        None,
        1,
        level,
        None,
        None,
        1,
    )


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, path):
    # Synthetic input that includes deliberately malformed lines.
    status_by_line = {
        "item_id,note,shop_id,date,date_block_num,item_cnt_day,shop_id": None,
        f'7,"{"a,""b" * 5000}",1,1.1.2023,0,"-2.50",x': "ok",
        "7,,1,1.1.2023,0,,": "ok",
        '7,"open,1,1.1.2023,0,1,': "shape",
        "7,,1,1.1.2023,0,1": "shape",
        "7,,1,29.2.2023,0,1,": "date",
        "7,, 1,1.1.2023,0,1,": "key",
        "7,,1,1.1.2023,0,1e3,": "quantity",
    }
    rows = [
        ("a.csv", line_no, line)
        for line_no, line in enumerate([*status_by_line, ""], 1)
    ]
    lines = frame(
        spark, "sales_file_lines", [*rows, *rows, ("b.csv", 2, "1.1.2023,0,1,7,1")]
    )
    sales_path = f"{path}/sales"
    quarantine_path = f"{path}/quarantine"
    with fail_at_commit(quarantine_path):
        ingest_deliveries(lines, sales_path, quarantine_path)
    for _ in range(2):
        ingest_deliveries(lines, sales_path, quarantine_path)
    assert to_sorted_tuples(load_table(spark, sales_path)) == [
        ("a.csv", 2, day(0), 0, 1, 7, -2.5),
        ("a.csv", 3, day(0), 0, 1, 7, None),
    ]
    assert to_sorted_tuples(load_table(spark, quarantine_path)) == [
        *[(*row, status_by_line[row[2]]) for row in rows[3:-1]],
        ("b.csv", 2, "1.1.2023,0,1,7,1", "header"),
    ]


def test_header_is_applied_to_every_block_of_large_file(spark):
    header = "date,date_block_num,shop_id,item_id,item_cnt_day"
    lines = spark.range(1, 3 * BLOCK_LINES + 2).selectExpr(
        "'large.csv' AS file_name",
        "id AS line_no",
        f"if(id = 1, '{header}', '1.1.2023,0,1,' || id || ',2') AS line",
    )
    assert parse_deliveries(lines).where("item_id = line_no").count() == 3 * BLOCK_LINES


def test_merge_corrections_handles_out_of_order_batches_replays_and_failures(
    spark, path
):
    table_path = f"{path}/table"
    quarantine_path = f"{path}/quarantine"
    corrections.store_quantities(make_two_sales(spark), table_path)
    newer = make_corrections(
        spark, (8, "delete", 1, None), (9, "set", 3, 7.0), (7, "SET", 2, 1.0)
    )
    older = make_corrections(
        spark, (1, "set", 1, 5.0), (2, "delete", 3, None), (3, "set", 2, math.nan)
    )
    with fail_at_commit(table_path):
        corrections.merge_corrections(newer, table_path, quarantine_path)
    for batch in (newer, older, newer):
        corrections.merge_corrections(batch, table_path, quarantine_path)
    current = to_sorted_tuples(
        corrections.read_current_quantities(spark, table_path),
        "item_id",
        "y",
        "correction_id",
    )
    assert current == [(2, 4.0, None), (3, 7.0, 9)]
    invalid = to_sorted_tuples(
        load_table(spark, quarantine_path), "correction_id", "reason"
    )
    assert invalid == [(3, "bad_quantity"), (7, "unknown_change_type")]


def test_patch_node_totals_is_idempotent_and_ignores_stale_corrections(spark, path):
    corrections.store_node_totals(make_two_sales(spark), path)
    batch = make_corrections(spark, (8, "delete", 1, None), (9, "set", 3, 7.0))
    for _ in range(2):
        corrections.patch_node_totals(batch, path)
    older = make_corrections(spark, (2, "set", 1, 50.0), (3, "set", 3, 50.0))
    assert corrections.patch_node_totals(older, path).isEmpty()
    assert dict(to_sorted_tuples(load_table(spark, path), "unique_id", "y")) == {
        "Total": 11,
        "Total/1": 11,
        "Total/1/1": 0,
        "Total/1/2": 4,
        "Total/1/3": 7,
    }


def test_incremental_hierarchy_refresh_matches_full_rebuild(spark, path, monkeypatch):
    monkeypatch.setattr("tiercast.plans.refresh.COMPACT_AFTER_APPENDS", 2)
    batches = [
        [
            make_sale_row(5, 0, 1, 1, 2.0),
            make_sale_row(6, 1, 1, 1, 3.0),
            make_sale_row(0, 0, 2, 1, 4.0),
        ],
        # A second pair qualifies and extends the date range; the first gets a late-arriving row.
        [
            make_sale_row(200, 1, 2, 1, 1.0),
            make_sale_row(5, None, 1, 1, 10.0),
            make_sale_row(7, 0, 1, 2, 6.0),
        ],
        # The second pair exceeds the period count, so it and its shop are removed; a third qualifies.
        [make_sale_row(9, 2, 2, 1, 8.0), make_sale_row(8, 1, 1, 2, -1.0)],
        # One leaf gets a new sale, and the removed pair remains excluded.
        [make_sale_row(12, 1, 1, 2, 2.0)],
    ]
    failing_tables = [None, "pairs", "node_series", None]
    store = HierarchyStore(spark, path, periods=2)
    loaded_rows = []
    for batch_id, (rows, failing_table) in enumerate(zip(batches, failing_tables)):
        batch = frame(spark, "daily_sales", rows)
        if failing_table:
            with fail_at_commit(f"{path}/{failing_table}"):
                store.load(str(batch_id), batch)
        store.load(str(batch_id), batch)
        store.load("0", batch)
        loaded_rows += rows
        panel = build_complete_panel(
            clean_sales(frame(spark, "daily_sales", loaded_rows)), periods=2
        )
        rebuilt = hierarchy_rollup(panel, DEFAULT_LEVELS).drop("depth")
        assert to_sorted_tuples(store.read()) == to_sorted_tuples(rebuilt)
    assert to_sorted_tuples(
        read_last_commit(spark, f"{path}/pairs"), "shop_id", "item_id"
    ) == [(1, 2)]
    assert len(store.pairs.live_folders()) == 2


def test_serving_upsert_keeps_latest_valid_run_regardless_of_load_order(spark, path):
    def make_run(day_offset, y_rec):
        row = (
            NOON + dt.timedelta(day_offset),
            day(day_offset),
            day(9),
            1.0,
            y_rec,
            "Total",
            1,
            1,
        )
        return frame(spark, "forecast_archive", [row, row])

    for exports in (
        make_run(1, 5.0),
        make_run(2, math.nan),
        make_run(0, 4.0),
        make_run(1, 5.0),
    ):
        serving.upsert_runs(exports, path)
    served = to_sorted_tuples(
        serving.read_serving_forecasts(spark, path), "y_rec", "horizon", "versions"
    )
    assert served == [(5.0, 8, 2)]


def test_update_models_is_idempotent_and_reports_omitted_series(spark, path):
    store_path = f"{path}/models"
    report_path = f"{path}/omitted"
    zero_level_model = (
        4,
        "zero",
        day(0),
        "M",
        "N",
        "M",
        0.5,
        None,
        0.1,
        1,
        0.0,
        None,
        [1.0],
        1,
    )
    saved_models = [
        make_level_model_row(1, "a", 0, 2),
        make_level_model_row(2, "broken", 0, None),
        zero_level_model,
    ]
    model_store.import_models(frame(spark, "ets_states", saved_models), store_path)
    history = make_node_history(
        spark, dict.fromkeys(["a", "broken", "new", "zero"], [2, 4, 6])
    )
    for expected_days in (2, 0):
        updated = model_store.update_models(history, store_path, report_path)
        assert to_sorted_tuples(updated, "unique_id", "days", "level_state") == [
            ("a", expected_days, 4.5)
        ]
    stored = to_sorted_tuples(load_table(spark, store_path), "unique_id", "last_ds")
    assert stored == [("a", day(2)), ("broken", day(0)), ("zero", day(0))]
    omitted = to_sorted_tuples(load_table(spark, report_path))
    assert omitted == [
        ("broken", "unusable_model"),
        ("new", "no_model"),
        ("zero", "diverged"),
    ]


def test_refit_populates_new_store_for_forecasting(spark, path):
    store_path = f"{path}/models"
    result = model_store.refit_stale_models(
        make_node_history(spark, {"Total/1/2": [6] * 10}), store_path
    )
    assert to_sorted_tuples(result, "outcome") == [("new",)]
    export = forecast_saved_models(
        load_table(spark, store_path), f"{path}/exports", horizon=1
    )
    assert to_sorted_tuples(export.rows) == [(day(10), 6.0, 6.0, "Total", 1, 2)]


def test_nightly_job_updates_usable_models_and_fits_remaining_series(spark, path):
    saved_models = [
        make_level_model_row(1, "T/1/a", 4, 2),
        make_level_model_row(2, "T/1/broken", 0, None),
    ]
    saved_models += [
        make_level_model_row(3, "T/1/ahead", 9, 1),
        make_level_model_row(4, "T/2", 0, 1),
    ]
    model_store.import_models(
        frame(spark, "ets_states", saved_models), f"{path}/models"
    )
    leaves = ["T/1/a", "T/1/ahead", "T/1/broken"]
    history = make_node_history(
        spark, {**dict.fromkeys([*leaves, "T/2", "T/1/a/x"], [6] * 7), "T": [21] * 7}
    )

    def run_nightly(hour):
        run_time = NOON.replace(hour=hour)
        return nightly.refresh_forecasts(
            history, f"{path}/models", path, horizon=1, run_time=run_time
        )

    first_run = run_nightly(1)
    second_run = run_nightly(2)
    assert to_sorted_tuples(first_run) == [
        ("T", day(7), "fitted", 21, 20),
        ("T/1/a", day(7), "updated", 5, 6),
        ("T/1/ahead", day(7), "fitted", 6, 7),
        ("T/1/broken", day(7), "fitted", 6, 7),
    ]
    assert to_sorted_tuples(second_run, "source") == [("updated",)] * 4
    assert to_sorted_tuples(second_run.drop("source")) == to_sorted_tuples(
        first_run.drop("source")
    )
    exported = spark.read.csv(f"{path}/predictions_20230601_010000", header=True)
    assert to_sorted_tuples(exported, "unique_id") == [(leaf,) for leaf in leaves]


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_nightly_job_forecasts_every_node(spark, data, folder):
    ids = set(
        run_sql("SELECT DISTINCT unique_id FROM node_history", data[folder])[
            0
        ].to_pylist()
    )
    nodes = {
        node
        for leaf in ids
        if leaf.count("/") == 2
        for node in hierarchy_groups_of(leaf)
    } & ids
    result = forecasting.refresh_forecasts(spark, data[folder]).toPandas()
    assert sorted(result.unique_id) == sorted(30 * list(nodes))
    assert np.isfinite(result.y_hat).all() and (result.y_rec >= 0).all()


def test_refit_handles_max_bigint_model_id(spark, path):
    saved_models = frame(
        spark, "ets_states", [make_level_model_row(2**63 - 1, "a", 0, None)]
    )
    model_store.import_models(saved_models, path)
    result = model_store.refit_stale_models(
        make_node_history(spark, {"a": [6] * 10}), path
    )
    assert to_sorted_tuples(result, "old_model_id", "outcome", "level_state") == [
        (2**63 - 1, "refit", 6)
    ]


def test_refit_skips_committed_models_after_failure(spark, path):
    saved_models = [
        make_level_model_row(1, "fresh", 14, 1),
        make_level_model_row(2, "old", 13, 1),
    ]
    saved_models += [
        make_level_model_row(3, "broken", 59, math.nan),
        make_level_model_row(4, "no_series", 0, 1),
    ]
    model_store.import_models(frame(spark, "ets_states", saved_models), path)
    stale_series = ["old", "broken", "new_1", "new_2", "new_3", "new_4"]
    history = make_node_history(
        spark, dict.fromkeys(["fresh", *stale_series], [6] * 60)
    )
    with fail_at_commit(path, skip=1):
        model_store.refit_stale_models(history, path, wave_series=3)
    committed_ids = dict(
        to_sorted_tuples(
            load_table(spark, path).where("model_id > 4"), "unique_id", "model_id"
        )
    )
    assert 0 < len(committed_ids) < len(stale_series)

    result = model_store.refit_stale_models(history, path)
    retained_ids = dict(
        to_sorted_tuples(result.where("outcome = 'kept'"), "unique_id", "model_id")
    )
    assert retained_ids == {**committed_ids, "fresh": 1}
    final_models = load_table(spark, path)
    levels = dict(to_sorted_tuples(final_models, "unique_id", "level_state"))
    assert levels == {**dict.fromkeys(stale_series, 6), "fresh": 1, "no_series": 1}
    assert len(set(to_sorted_tuples(final_models, "model_id"))) == final_models.count()


@pytest.mark.parametrize("folder", ["plain", "odd", "empty"])
def test_refits_only_missing_invalid_or_stale_models(spark, data, folder):
    sql = f"""
        WITH {LATEST_MODELS_CTE}
        SELECT *, (SELECT max(ds) FROM node_history) AS today
        FROM (SELECT DISTINCT unique_id FROM node_history) LEFT JOIN models USING (unique_id)"""
    old_models = {
        row["unique_id"]: row for row in run_sql(sql, data[folder]).to_pylist()
    }
    result = maintenance.refit_stale_models(spark, data[folder]).collect()
    assert sorted(model.unique_id for model in result) == sorted(old_models)
    for model in result:
        old_model = old_models[model.unique_id]
        assert model.old_model_id == old_model["model_id"]
        is_valid = old_model["level_state"] is not None and np.isfinite(
            old_model["level_state"]
        )
        if is_valid and (old_model["today"] - old_model["last_ds"]).days <= 45:
            assert model[2:] == (
                "kept",
                *[old_model[name] for name in model.__fields__[3:]],
            )
        else:
            assert model.outcome == (
                "new" if old_model["model_id"] is None else "refit"
            )
            assert model.last_ds == old_model["today"] and np.isfinite(
                model.level_state
            )
