"""Tests that streaming jobs recover from mid-batch failures and handle late-arriving data."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from tests.support.frames import (
    make_arrow_table,
    day,
    frame,
    read_last_commit,
    to_sorted_tuples,
    make_sale_row,
)
from tests.support.stops import fail_at_commit
from tiercast.sources.stored_table import load_table
from tiercast.sources.tables import SCHEMAS, table_path
from tiercast.streaming import corrections, forecasts, sales
from tiercast.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    read_parquet_stream,
    replay_table,
    start_foreach_batch,
)

NOON = dt.datetime(2023, 6, 1, 12)


@pytest.fixture
def deliver_twice(spark, tmp_path, path):
    """Run a job on two batches, failing twice in the second, and return the output after each."""

    def run(start_query, source_table, sink_table, batch1, batch2, read_output=None):
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()

        def process_available():
            start_query(
                read_parquet_stream(spark, str(input_dir), SCHEMAS[source_table]), path
            ).awaitTermination()
            return to_sorted_tuples(
                read_output(spark, path)
                if read_output
                else load_table(spark, f"{path}/{sink_table}")
            )

        pq.write_table(
            make_arrow_table(source_table, batch1), input_dir / "first.parquet"
        )
        before = process_available()
        pq.write_table(
            make_arrow_table(source_table, batch2), input_dir / "second.parquet"
        )
        for committed in (False, True):
            with fail_at_commit(f"{path}/{sink_table}", committed=committed):
                process_available()
        return before, process_available()

    return run


def test_ingest_deduplicates_across_batches(spark, path, deliver_twice):
    batch1 = [make_sale_row(0, None, 1, 1, math.nan), make_sale_row(0, 0, None, 1, 1.0)]
    batch2 = [
        make_sale_row(0, None, 1, 1, None, delay=300),
        make_sale_row(0, 0, 1, 1, 2.0),
        make_sale_row(0, 0, 1, None, 1.0),
    ]
    before, after = deliver_twice(
        sales.start_ingest, "daily_sales", "sales", batch1, batch2
    )
    assert before == [(day(0), None, 1, 1, 9.99, None)]
    assert after == [*before, (day(0), 0, 1, 1, 9.99, 2.0)]
    assert (
        to_sorted_tuples(load_table(spark, f"{path}/quarantine"), "reason")
        == [("missing_id",)] * 2
    )


def test_late_rows_update_totals(deliver_twice):
    batch1 = [make_sale_row(0, 0, 1, 1, 2.0, delay=2)]
    batch2 = [make_sale_row(0, 0, 2, 1, 5.0, delay=3)]
    before, after = deliver_twice(
        sales.start_node_totals, "daily_sales", "totals", batch1, batch2
    )
    assert before == [("Total", day(0), 2, 1, 0, 2), ("Total/1", day(0), 2, 1, 0, 2)]
    assert after == [
        ("Total", day(0), 7, 2, 1, 2),
        before[1],
        ("Total/2", day(0), 5, 1, 1, 0),
    ]


def test_late_rows_split_and_retract_sales_gaps(deliver_twice):
    batch1 = [make_sale_row(offset, 0, 1, 1, 1.0) for offset in (0, 4, 14)] + [
        make_sale_row(11, 0, 2, 1, 0.0)
    ]
    batch2 = [make_sale_row(2, 0, 1, 1, 1.0), make_sale_row(9, 0, 1, 1, 1.0)]
    start_query = sales.start_shop_sales_gaps
    before, after = deliver_twice(
        start_query, "daily_sales", "silences", batch1, batch2
    )
    open_gap = (2, day(12), day(14), 3, True)
    assert before == [
        (1, day(1), day(3), 3, False),
        (1, day(5), day(13), 9, False),
        open_gap,
    ]
    assert after == [
        (1, day(5), day(8), 4, False),
        (1, day(10), day(13), 4, False),
        open_gap,
    ]


def test_pair_qualifies_by_first_seen_times_and_can_exceed_period_count(
    spark, path, deliver_twice
):
    def start_query(raw_df, path):
        return sales.start_completeness(raw_df, path, periods=2)

    batch1 = [
        make_sale_row(0, 0, 1, 1, 1.0),
        make_sale_row(40, 1, 1, 1, 1.0),
        make_sale_row(0, 0, 1, 2, 1.0),
    ]
    batch2 = [
        make_sale_row(35, 1, 1, 1, 1.0),
        make_sale_row(70, 2, 1, 1, 1.0),
        make_sale_row(1, None, 1, 2, 1.0),
    ]
    batch1 += [make_sale_row(0, 0, 2, 1, 1.0), make_sale_row(40, 1, 2, 1, 1.0)]
    batch2 += [make_sale_row(41, 1, 2, 1, 1.0)]
    read_output = sales.read_qualified_pairs
    before, after = deliver_twice(
        start_query, "daily_sales", "qualified", batch1, batch2, read_output
    )
    assert before == [(shop, 1, 2, batch1[1][-1], True) for shop in (1, 2)]
    assert after == [(1, 1, 3, batch2[0][-1], False), before[1]]
    assert to_sorted_tuples(read_last_commit(spark, f"{path}/qualified")) == after[:1]
    assert read_last_commit(spark, f"{path}/sightings").count() == 2


@pytest.mark.parametrize(("compact_after", "written"), [(50, 3), (1, 4)])
def test_smoothed_levels_apply_late_rows_by_event_date(
    spark, path, deliver_twice, monkeypatch, compact_after, written
):
    monkeypatch.setattr(sales, "COMPACT_AFTER_APPENDS", compact_after)
    batch1 = [make_sale_row(1, 0, 1, 1, 10.0)]
    batch2 = [make_sale_row(0, 0, 1, 2, 100.0), make_sale_row(2, 0, 1, 2, 20.0)]
    start_query = sales.start_smoothed_levels
    read_output = sales.read_smoothed_levels
    before, after = deliver_twice(
        start_query, "daily_sales", "levels", batch1, batch2, read_output
    )
    assert [row[1:] for row in before] == [(day(1), 1.0)] * 3
    assert [row[1:] for row in after] == [
        (day(2), pytest.approx(y)) for y in (11, 11, 0.9, 10.1)
    ]
    assert read_last_commit(spark, f"{path}/levels").count() == written


def test_stream_does_not_modify_caller_session_config(spark, data, path, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", lambda *args: pytest.fail(f"set {args}"))
    source_path = table_path(data["one_day"], "daily_sales")
    stream = replay_table(spark, source_path, SCHEMAS["daily_sales"], batches=1)
    sales.start_node_totals(stream, path).awaitTermination()


def test_out_of_order_correction_does_not_undo_delete(spark, path, deliver_twice):
    batch1 = [(5, "delete", 1, 1, day(0), 8.0, NOON)]
    batch2 = [(4, "set", 1, 1, day(0), 3.0, NOON), (9, "hold", 1, 1, day(0), 1.0, NOON)]
    start_query = corrections.start_overrides
    before, after = deliver_twice(
        start_query, "sales_corrections", "overrides", batch1, batch2
    )
    assert before == [(1, 1, day(0), 5, True, None, 1)]
    assert after == [(1, 1, day(0), 5, True, None, 2)]
    assert to_sorted_tuples(
        load_table(spark, f"{path}/quarantine"), "correction_id"
    ) == [(9,)]


def test_parent_forecast_update_affects_only_leaves_on_same_date(deliver_twice):
    batch1 = [(5, "T/1/1", day(0), 4.0), (6, "T/1/1", day(1), 4.0)]
    batch2 = [
        (7, "T/1", day(0), 10.0),
        (1, "T/1/1", day(0), 99.0),
        (8, "T/1/1", day(0), math.nan),
    ]
    start_query = forecasts.start_reconciliation
    before, after = deliver_twice(
        start_query, "base_forecasts", "reconciled", batch1, batch2
    )
    assert before == [("T/1/1", day(0), 5, 4.0, 4.0), ("T/1/1", day(1), 6, 4.0, 4.0)]
    assert after == [("T/1/1", day(0), 5, 4.0, 7.0), before[1]]


def test_forecast_errors_use_running_total_per_pair(spark, deliver_twice):
    keys = [(offset, item) for offset in (0, 1) for item in (1, 2)]
    rows = [
        (NOON, day(-1), day(offset), 0.0, 3.0, "Total", 1, item)
        for offset, item in keys
    ]

    def start_query(raw_df, path):
        return forecasts.start_forecast_errors(
            raw_df, frame(spark, "forecast_archive", rows), path
        )

    batch1 = [make_sale_row(0, 0, 1, 1, 2.0)]
    batch2 = [make_sale_row(0, 0, 1, 1, 2.0), make_sale_row(1, 0, 1, 9, 50.0)]
    before, after = deliver_twice(start_query, "daily_sales", "errors", batch1, batch2)
    assert before == [(1, day(0), 2, 6.0, 2.0, 4.0)]
    assert after == [(1, day(0), 2, 6.0, 4.0, 4.0), (1, day(1), 2, 6.0, 0.0, 6.0)]


def test_replay_table_emits_all_rows_across_multiple_batches(spark, data, path):
    source_path = table_path(data["small"], "daily_sales")
    batch_sizes = []
    stream = replay_table(spark, source_path, SCHEMAS["daily_sales"])
    query = start_foreach_batch(
        stream,
        path,
        lambda df, batch_id: batch_sizes.append(df.count()),
        AVAILABLE_NOW_TRIGGER,
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (
        3,
        pq.read_metadata(source_path).num_rows,
    )
