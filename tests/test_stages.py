"""Tests for the three stages and the end-to-end pipeline: inputs, outputs, errors and restarts."""

import datetime as dt
import gzip
import logging
import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.activity import capture_spark_activity
from tests.support.frames import (
    day,
    frame,
    make_node_history,
    to_sorted_tuples,
    make_sale_row,
)
from tests.support.stops import fail_at_commit
from tiercast import cli
from tiercast.plans import end_to_end
from tiercast.plans.aggregate import build_hierarchy, bundle_node_series
from tiercast.plans.forecast import batch_forecast, forecast_saved_models
from tiercast.plans.ingest import ingest_deliveries
from tiercast.plans.prepare import prepare_panel
from tiercast.sources.bundle import Settings, load_bundle
from tiercast.sources.csv_files import read_file_lines, read_panel_csv
from tiercast.sources.stored_table import load_table
from tiercast.sources.versions import get_current_version

HEADER = "date,date_block_num,shop_id,item_id,item_cnt_day"
LINES = (
    "30.01.2023,0,2,10,1",
    "2.2.2023,1,2,10,3",
    "31.01.2023,0,2,11,2",
    "01.02.2023,1,2,11,-1",
    "30.01.2023,0,10,10,4",
    "01.02.2023,1,10,10,0",
    "28.01.2023,0,10,11,9",
    "29.01.2023,0,10,11,9",
)
PANEL = {(2, 10): [1, 0, 0, 3], (2, 11): [0, 2, -1, 0], (10, 10): [4, 0, 0, 0]}
RUN_TIME = dt.datetime(2023, 2, 3, 6, 5, 4)
EXPORT_NAME = "predictions_20230203_060504"


def write_lines(base_dir, lines, filename="sales.csv"):
    (base_dir / "in").mkdir(exist_ok=True)
    (base_dir / "in" / filename).write_text("\n".join(lines) + "\n")
    return str(base_dir / "in")


def collect_series(df, *keys):
    sorted_pdf = df.toPandas().sort_values("ds")
    return (
        sorted_pdf.groupby(list(keys) if len(keys) > 1 else keys[0])
        .y.agg(list)
        .to_dict()
    )


def read_export(export_dir):
    return pd.concat(
        map(pd.read_csv, Path(export_dir).glob("*.csv")), ignore_index=True
    )


class TestPrepare:
    def test_keeps_only_complete_pairs_and_uses_their_date_range(
        self, spark, tmp_path, path
    ):
        panel = prepare_panel(
            spark, write_lines(tmp_path, [HEADER, *LINES]), path, periods=2
        )
        assert panel.columns == ["shop_id", "item_id", "ds", "y", "total"]
        assert collect_series(panel, "shop_id", "item_id") == PANEL
        assert to_sorted_tuples(read_panel_csv(spark, path)) == to_sorted_tuples(panel)

    def test_resolves_columns_by_name_in_each_file(self, spark, tmp_path, path):
        def reorder_fields(line, extra_field):
            return ",".join([extra_field, *reversed(line.split(","))])

        write_lines(tmp_path, [HEADER, *LINES[:3]])
        reordered = [
            reorder_fields(HEADER, "note"),
            *[reorder_fields(line, '"a, ""b"""') for line in LINES[3:]],
        ]
        panel = prepare_panel(
            spark, write_lines(tmp_path, reordered, "shop 10 [b].csv"), path, 2
        )
        assert collect_series(panel, "shop_id", "item_id") == PANEL

    def test_builds_panel_from_ingested_table(self, spark, tmp_path, path):
        lines_df = read_file_lines(spark, write_lines(tmp_path, [HEADER, *LINES]))
        ingest_deliveries(lines_df, f"{path}/sales", f"{path}/bad-lines")
        panel = prepare_panel(
            spark, f"{path}/sales", f"{path}/panel", periods=2, strict=True
        )
        assert collect_series(panel, "shop_id", "item_id") == PANEL

    def test_accepts_single_files_and_glob_patterns(self, spark, tmp_path, path):
        input_dir = write_lines(tmp_path, [f"\ufeff{HEADER}", *LINES])
        pd.read_csv(f"{input_dir}/sales.csv", dtype={"date": str}).to_parquet(
            f"{input_dir}/s.parquet"
        )
        for source in ("sales.csv", "*.csv", "s.parquet"):
            panel = prepare_panel(spark, f"{input_dir}/{source}", path, periods=2)
            assert collect_series(panel, "shop_id", "item_id") == PANEL

    def test_supports_custom_series_keys(self, spark, tmp_path, path):
        source = write_lines(
            tmp_path, [f"channel,{HEADER}", *[f"web,{line}" for line in LINES]]
        )
        panel = prepare_panel(
            spark, source, path, periods=2, keys=["channel", "item_id"]
        )
        expected = {("web", 10): [0, 0, 5, 0, 0, 3], ("web", 11): [9, 9, 0, 2, -1, 0]}
        assert collect_series(panel, "channel", "item_id") == expected

    def test_shop_and_item_columns_are_optional_with_custom_keys(
        self, spark, tmp_path, path
    ):
        lines = [
            "sku,date,date_block_num,item_cnt_day",
            "NA,1.1.2023,0,2",
            ",1.1.2023,0,5",
        ]
        panel = prepare_panel(
            spark, write_lines(tmp_path, lines), path, periods=1, keys=["sku"]
        )
        assert collect_series(panel, "sku") == {"NA": [2]}

    def test_parses_float_formatted_integers_and_null_markers(
        self, spark, tmp_path, path, caplog
    ):
        item = 123456789012345679
        lines = [f"1.1.2023,0.0,2.0,{item}.0,3.0", f"2.1.2023,1,2,{item},NA"]
        lines += [
            f"3.1.2023,null,2.00,{item},4",
            f"1.1.2023,0,NA,{item},9",
            "1.1.2023,0,2.5,1,9",
        ]
        with caplog.at_level(logging.INFO, "tiercast"):
            panel = prepare_panel(
                spark, write_lines(tmp_path, [HEADER, *lines]), path, periods=2
            )
        assert collect_series(panel, "shop_id", "item_id") == {(2, item): [3, 0, 4]}
        reasons = to_sorted_tuples(load_table(spark, f"{path}/_quarantine"), "reason")
        assert reasons == [("bad_number",), ("missing_id",)]
        assert f"wrote the panel to {path}; 2 rows set aside" in caplog.text

    def test_pandas_csv_and_parquet_inputs_produce_same_panel(
        self, spark, data, tmp_path, path
    ):
        parquet_path = f"{data['small']}/daily_sales.parquet"
        sales = pd.read_parquet(parquet_path, dtype_backend="numpy_nullable")
        sales.astype({"shop_id": float, "date_block_num": float}).to_csv(
            tmp_path / "sales.csv"
        )
        csv_rows = to_sorted_tuples(
            prepare_panel(spark, str(tmp_path / "sales.csv"), f"{path}/csv")
        )
        assert (
            csv_rows
            == to_sorted_tuples(prepare_panel(spark, parquet_path, f"{path}/table"))
            != []
        )

    def test_scans_input_once_and_supports_gzip(self, spark, tmp_path, path):
        source = write_lines(tmp_path, ["", HEADER, *LINES[:3]])
        remaining_csv = "\n".join([HEADER, *LINES[3:]])
        Path(source, "more.csv.gz").write_bytes(gzip.compress(remaining_csv.encode()))
        with capture_spark_activity(spark) as activity:
            panel = prepare_panel(spark, source, path, periods=2)
        assert activity.queries_with("Scan (csv|text)") == 1
        assert collect_series(panel, "shop_id", "item_id") == PANEL

    def test_sums_duplicates_and_zero_fills_missing_quantities(self, spark, path):
        rows = [make_sale_row(0, 0, 1, 1, 2.0)] * 2 + [
            make_sale_row(0, None, 1, 1, 0.5),
            make_sale_row(0, 0, 1, 1, math.inf),
        ]
        rows += [make_sale_row(2, 1, 1, 1, None), make_sale_row(2, 1, 1, 1, math.nan)]
        panel = prepare_panel(spark, frame(spark, "daily_sales", rows), path, periods=2)
        assert collect_series(panel, "item_id") == {1: [4.5, 0, 0]}

    def test_rerun_overwrites_previous_output(self, spark, tmp_path, path):
        source = write_lines(tmp_path, [HEADER, *LINES])
        for periods, at_least, num_pairs in [
            (1, True, 4),
            (1, False, 1),
            (3, False, 0),
        ]:
            prepare_panel(spark, source, path, periods, at_least)
            assert (
                len(collect_series(read_panel_csv(spark, path), "shop_id", "item_id"))
                == num_pairs
            )
            raw_df = spark.read.csv(path, header=True)
            assert raw_df.count() == read_panel_csv(spark, path).count()

    def test_quarantines_invalid_rows_with_reason(self, spark, tmp_path, path):
        # Synthetic malformed records.
        invalid_lines = [
            "31.02.2023,1,2,10,5",
            "1.2.2023,1,,10,5",
            "1.2.2023,1,2,10,five",
        ]
        source = write_lines(tmp_path, [HEADER, *LINES, *invalid_lines])
        with pytest.raises(ValueError, match="31.02.2023"):
            prepare_panel(spark, source, path, 2, strict=True)
        assert not Path(path).exists()
        assert (
            collect_series(prepare_panel(spark, source, path, 2), "shop_id", "item_id")
            == PANEL
        )
        quarantine = to_sorted_tuples(
            load_table(spark, f"{path}/_quarantine"), "reason", "item_cnt_day"
        )
        assert quarantine == [
            ("bad_date", "5"),
            ("bad_number", "five"),
            ("missing_id", "5"),
        ]

    def test_fails_fast_on_missing_column(self, spark, tmp_path, path):
        source = write_lines(
            tmp_path, ["date,shop_id,item_id,item_cnt_day", "1.1.2023,1,1,1"]
        )
        for sales in (source, frame(spark, "daily_sales", []).drop("date_block_num")):
            with pytest.raises(ValueError, match="date_block_num"):
                prepare_panel(spark, sales, path)
        assert not Path(path).exists()


class TestAggregate:
    def test_builds_bundle_from_prepared_panel(self, spark, tmp_path, path):
        prepare_panel(
            spark, write_lines(tmp_path, [HEADER, *LINES]), f"{path}/panel", 2
        )
        build_hierarchy(spark, f"{path}/panel", f"{path}/bundle", season_length=7)
        bundle = load_bundle(spark, f"{path}/bundle")
        assert bundle.settings == Settings(
            ("total", "shop_id", "item_id"), 7, "auto_ets", "D"
        )
        assert collect_series(bundle.series, "unique_id") == {
            "Total": [5, 2, -1, 3],
            "Total/2": [1, 2, -1, 3],
            "Total/10": [4, 0, 0, 0],
            **{
                f"Total/{shop}/{item}": values for (shop, item), values in PANEL.items()
            },
        }
        leaf_df = bundle.series.withColumnRenamed("unique_id", "leaf_id")
        rollup_df = (
            bundle.summing_matrix.join(leaf_df, "leaf_id")
            .groupBy("unique_id", "ds")
            .sum("y")
        )
        assert to_sorted_tuples(rollup_df) == to_sorted_tuples(bundle.series)
        assert to_sorted_tuples(bundle.level_tags.groupBy("level").count()) == [
            ("total", 1),
            ("total/shop_id", 2),
            ("total/shop_id/item_id", 3),
        ]

    def test_quarantines_rows_with_invalid_keys(self, spark, tmp_path, path):
        lines = ["y,ds,shop_id,total", "1,2023-01-01,7,All", "2,2023-01-01,7,All/web"]
        source = write_lines(tmp_path, [*lines, "3,2023-01-01,,All", "4,soon,7,All"])
        bundle = build_hierarchy(spark, source, path, ["total", "shop_id"])
        assert to_sorted_tuples(bundle.series) == [
            ("All", day(0), 1.0),
            ("All/7", day(0), 1.0),
        ]
        assert to_sorted_tuples(
            load_table(spark, f"{path}/quarantine"), "y", "reason"
        ) == [
            (2.0, "separator_in_key"),
            (3.0, "missing_key"),
            (4.0, "missing_key"),
        ]

    @pytest.mark.parametrize(
        ("levels", "season_length"),
        [(["total", "region"], 30), ([], 30), (["total"], 0)],
    )
    def test_rejects_invalid_settings(self, spark, path, levels, season_length):
        with pytest.raises(ValueError):
            build_hierarchy(
                spark, frame(spark, "leaf_panel", []), path, levels, season_length
            )


class TestForecast:
    @pytest.fixture
    def bundle_path(self, spark, tmp_path):
        node_values = {
            "Total": 23,
            "Total/2": 7,
            "Total/10": 3,
            "Total/2/10": 4,
            "Total/2/11": 3,
        }
        node_values |= {
            "Total/10/10": 3,
            "Total/2/011": 50,
            "Total/5": 50,
            "total/2/10": 50,
        }
        series = make_node_history(
            spark, {node: [value] * 10 for node, value in node_values.items()}
        )
        bundle_node_series(series, str(tmp_path / "bundle"))
        return str(tmp_path / "bundle")

    def test_all_levels_are_reconciled_before_leaves_are_exported(
        self, spark, bundle_path, path
    ):
        export = batch_forecast(spark, bundle_path, path, 1, RUN_TIME)
        assert export.path == f"{path}/{EXPORT_NAME}"
        export_pdf = read_export(export.path).sort_values(["shop_id", "item_id"])
        assert list(export_pdf.columns) == [
            "ds",
            "y_hat",
            "y_rec",
            "total",
            "shop_id",
            "item_id",
        ]
        assert export_pdf.ds.tolist() == [day(10).isoformat()] * 3
        assert export_pdf.y_hat.tolist() == [4, 3, 3]
        assert export_pdf.y_rec.tolist() == pytest.approx([6, 5, 6])
        assert to_sorted_tuples(export.left_out) == [
            ("Total/2/011",),
            ("Total/5",),
            ("total/2/10",),
        ]

    def test_does_not_overwrite_existing_exports(self, spark, bundle_path, path):
        first = batch_forecast(spark, bundle_path, path, 1, RUN_TIME)
        with pytest.raises(FileExistsError):
            batch_forecast(spark, bundle_path, path, 2, RUN_TIME)
        second = batch_forecast(spark, bundle_path, path, 2, all_levels=True)
        assert (len(read_export(first.path)), len(read_export(second.path))) == (3, 12)

    def test_fails_fast_on_invalid_horizon_or_incomplete_bundle(
        self, spark, bundle_path, path
    ):
        with pytest.raises(ValueError, match="horizon"):
            batch_forecast(spark, bundle_path, path, 0)
        version_dir = Path(get_current_version(spark, bundle_path).folder)
        for artifact in ("settings.json", "series", "summing_matrix", "level_tags"):
            moved_path = (version_dir / artifact).rename(version_dir / "hidden")
            with pytest.raises(FileNotFoundError, match=artifact):
                batch_forecast(spark, bundle_path, path)
            moved_path.rename(version_dir / artifact)
        assert not Path(path).exists()

    def test_reports_saved_models_without_forecasts(self, spark, path):
        def make_model_row(model_id, node, level):
            return (
                model_id,
                node,
                day(0),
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

        models = [
            make_model_row(1, "Total/1/1", 2),
            make_model_row(2, "Total/1/2", 3),
            make_model_row(3, "Total/1/2", None),
        ]
        export = forecast_saved_models(frame(spark, "ets_states", models), path, 1)
        assert to_sorted_tuples(export.rows) == [(day(1), 2.0, 2.0, "Total", 1, 1)]
        assert to_sorted_tuples(export.left_out) == [("Total/1/2", 1)]


class TestWholeJob:
    STAGES = ("prepare_panel", "build_hierarchy", "batch_forecast")

    def test_interrupted_run_resumes_at_first_incomplete_stage(
        self, spark, tmp_path, path, monkeypatch
    ):
        source = write_lines(tmp_path, [HEADER, *LINES])

        def run(output_dir, allowed_stages=self.STAGES, run_time=None):
            def interrupt(*args, **kwargs):
                raise InterruptedError

            with monkeypatch.context() as patch:
                for stage in set(self.STAGES) - set(allowed_stages):
                    patch.setattr(end_to_end, stage, interrupt)
                return end_to_end.run_end_to_end(
                    spark,
                    source,
                    f"{output_dir}/work",
                    output_dir,
                    horizon=2,
                    periods=2,
                    run_time=run_time,
                )

        with pytest.raises(InterruptedError):
            run(path, self.STAGES[:1], RUN_TIME)
        with pytest.raises(InterruptedError):
            run(path, self.STAGES[1:2])
        resumed_rows = to_sorted_tuples(run(path, self.STAGES[2:]))
        assert len(read_export(f"{path}/{EXPORT_NAME}")) == len(resumed_rows) == 6
        assert to_sorted_tuples(run(path, (), RUN_TIME)) == resumed_rows
        assert to_sorted_tuples(run(f"{path}-unbroken")) == resumed_rows
        with pytest.raises(InterruptedError):
            run(path, ())

    @pytest.mark.parametrize(
        ("kind", "run_id", "expected"),
        [("file", None, 9), ("frame", None, 9), ("frame", "a", 5)],
    )
    def test_changed_input_triggers_full_rerun_unless_run_id_is_reused(
        self, spark, tmp_path, path, kind, run_id, expected
    ):
        def run(units):
            sales = write_lines(tmp_path, [HEADER, f"1.1.2023,0,1,1,{units}"])
            if kind == "frame":
                sales = frame(spark, "daily_sales", [make_sale_row(0, 0, 1, 1, units)])
            settings = {"horizon": 1, "periods": 1, "run_id": run_id}
            return end_to_end.run_end_to_end(
                spark, sales, f"{path}/work", path, **settings
            )

        with fail_at_commit(f"{path}/work/bundle"):
            run(5)
        assert to_sorted_tuples(run(9), "y_rec") == [(expected,)]

    def test_reads_additional_hierarchy_levels_from_raw_sales(
        self, spark, tmp_path, path
    ):
        lines = [f"region,{HEADER}", "north,1.1.2023,0,1,1,2", "south,1.1.2023,0,2,1,3"]
        levels = ["total", "region", "shop_id", "item_id"]
        result = end_to_end.run_end_to_end(
            spark,
            write_lines(tmp_path, lines),
            f"{path}/work",
            path,
            levels,
            horizon=1,
            periods=1,
        )
        assert to_sorted_tuples(result, "region", "shop_id", "y_rec") == [
            ("north", 1, 2),
            ("south", 2, 3),
        ]

    def test_forecasts_constant_and_seasonal_series_end_to_end(self, spark, path):
        rows = [make_sale_row(i, i // 60, 1, 1, 4.0) for i in range(180)]
        rows += [
            make_sale_row(i, i // 60, 2, 1, float(i % 30)) for i in range(180) if i % 30
        ]
        sales = frame(spark, "daily_sales", rows)
        result = end_to_end.run_end_to_end(
            spark, sales, f"{path}/work", path, periods=3
        )
        expected = F.when(F.col("shop_id") == 1, 4).otherwise(
            F.datediff("ds", F.lit(day(180)))
        )
        abs_error = F.greatest(
            F.abs(F.col("y_hat") - expected), F.abs(F.col("y_rec") - expected)
        )
        assert result.agg(F.count("*"), F.max(abs_error)).first() == (
            60,
            pytest.approx(0, abs=1e-8),
        )

    def test_cli_individual_stages_match_end_to_end_run(self, spark, tmp_path, path):
        source = write_lines(tmp_path, [HEADER, *LINES])
        options = ["--horizon", "3", "--run-time", RUN_TIME.isoformat()]
        cli.main(["prepare", source, f"{path}/panel", "--periods", "2"])
        cli.main(["aggregate", f"{path}/panel", f"{path}/bundle"])
        cli.main(["forecast", f"{path}/bundle", f"{path}/staged", *options])
        cli.main(
            ["run", source, f"{path}/work", f"{path}/whole", "--periods", "2", *options]
        )
        staged_pdf, end_to_end_pdf = (
            read_export(f"{path}/{name}/{EXPORT_NAME}").set_index(
                ["shop_id", "item_id", "ds"]
            )
            for name in ("staged", "whole")
        )
        assert len(end_to_end_pdf) == 9
        pd.testing.assert_frame_equal(
            staged_pdf.sort_index(), end_to_end_pdf.sort_index()
        )


def test_cli_lists_and_runs_named_queries(spark, data, path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "summing_matrix: Which leaves make up each node." in capsys.readouterr().out
    cli.main(["query", "summing_matrix", data["small"], path])
    assert set(pd.read_parquet(path).leaf_id.value_counts()) == {3}
