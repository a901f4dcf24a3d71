"""Tests for versioned outputs and tables, CSV I/O and the shared checkpoint directory."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.frames import day, frame, to_sorted_tuples
from tests.support.stops import fail_at_commit
from tiercast.runtime.workspace import new_scratch_path, get_checkpoint_dir
from tiercast.sources import csv_files
from tiercast.sources.stored_table import (
    PARTITION_DAYS_SETTING,
    BatchId,
    VersionedTable,
)
from tiercast.sources.versions import load_record, write_version, save_record

SCHEMA = "key string, ds date, y double"


@pytest.fixture(params=["ds", None], ids=["partitioned", "whole"])
def table(request, spark, path):
    versioned_table = VersionedTable(spark, path, request.param)
    versioned_table.append(
        frame(spark, SCHEMA, [("a", day(0), 1.0), ("b", day(500), 2.0)]),
        BatchId("s", 0),
    )
    return versioned_table


def test_upsert_updates_and_inserts_with_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.upsert(
        frame(spark, SCHEMA, [("a", day(0), 5.0), ("a", day(1), 6.0)]), ["key", "ds"]
    )
    assert to_sorted_tuples(table.read(), "y") == [(2.0,), (5.0,), (6.0,)]
    assert to_sorted_tuples(snapshot_df, "y") == [(1.0,), (2.0,)]


def test_append_is_idempotent_per_batch_id(spark, table):
    df = frame(spark, SCHEMA, [("c", day(0), 3.0)])
    for batch_id in (
        BatchId("s", 0),
        BatchId("s", 1),
        BatchId("s", 1),
        BatchId("s", 0),
        BatchId("other"),
    ):
        table.append(df, batch_id)
    assert table.read().count() == 4
    assert table.loads() == {"s": 1, "other": 0}


def test_compaction_preserves_rows_and_batch_ids(table):
    table.append(table.read(), BatchId("s", 1))
    rows_before = to_sorted_tuples(table.read())
    dirs_before = table.live_folders()
    table.compact()
    assert (to_sorted_tuples(table.read()), table.loads()) == (rows_before, {"s": 1})
    assert len(table.live_folders()) < len(dirs_before)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "y", F.when(F.col("key") == "b", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(
            failing_df.withColumn("y", F.col("y").cast("double")), BatchId("s", 1)
        )
    assert to_sorted_tuples(table.read(), "y") == [(1.0,), (2.0,)]
    assert not table.has_taken(BatchId("s", 1))


def test_merge_can_delete_all_rows(table):
    table.merge(table.read(), lambda target_df, source_df: target_df.filter("y > 9"))
    assert to_sorted_tuples(table.read()) == []
    assert table.read().columns == ["key", "ds", "y"]


def test_merge_rewrites_only_affected_partitions(spark, path, configure):
    configure(PARTITION_DAYS_SETTING, "1")
    table = VersionedTable(spark, path, "ds")
    table.replace(frame(spark, SCHEMA, [("a", day(i), 0.0) for i in range(4)]))
    dirs_before = set(table.live_folders())
    configure(PARTITION_DAYS_SETTING, "1000")
    table.upsert(frame(spark, SCHEMA, [("a", day(2), 9.0)]), ["key", "ds"])
    assert (len(dirs_before), len(dirs_before & set(table.live_folders()))) == (4, 3)
    assert [y for _, y in to_sorted_tuples(table.read(), "ds", "y")] == [0, 0, 9, 0]


def test_overwrite_does_not_delete_existing_files(spark, tmp_path):
    output_dir = tmp_path / "output [2023]"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("keep me")
    df = frame(spark, SCHEMA, [("a", day(0), 1.0)])
    with pytest.raises(FileExistsError):
        csv_files.write_panel_csv(df, str(output_dir))
    assert [file.name for file in output_dir.iterdir()] == ["notes.txt"]

    csv_files.write_panel_csv(df, f"{output_dir}/panel")
    original_files = {file.name for file in output_dir.glob("panel/*.csv")}
    csv_files.write_panel_csv(df.limit(0), f"{output_dir}/panel")
    assert csv_files.read_panel_csv(spark, f"{output_dir}/panel").count() == 0
    assert (
        original_files
        == {file.name for file in output_dir.glob("panel/_previous-*/*.csv")}
        != set()
    )


def test_partially_written_panel_is_rejected_until_rewritten(spark, path):
    df = frame(spark, SCHEMA, [("a", day(0), 1.0)])
    with fail_at_commit(path, skip=1):
        csv_files.write_panel_csv(df.union(df), path)
    with pytest.raises(RuntimeError, match="not finished"):
        csv_files.read_panel_csv(spark, path)
    csv_files.write_panel_csv(df, path)
    assert to_sorted_tuples(csv_files.read_panel_csv(spark, path)) == to_sorted_tuples(
        df
    )


def test_conflicting_concurrent_commit_fails(spark, path):
    with pytest.raises(FileExistsError), write_version(spark, path):
        save_record(spark, path, {"winner": 1})
    assert load_record(spark, path) == {"winner": 1}


def test_csv_round_trip_preserves_special_characters_and_precision(spark, path):
    keys = [" padded ", "", 'say "hi", then\nleave', "back\\slash", "ünï/çode", None]
    values = [0.1 + 0.2, -1e-300, 1.5e300, math.inf, None, 0.0]
    df = frame(spark, SCHEMA, zip(keys, map(day, range(6)), values))
    csv_files.write_panel_csv(df, path)
    assert to_sorted_tuples(csv_files.read_panel_csv(spark, path)) == to_sorted_tuples(
        df
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "large.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    (tmp_path / "small.csv").write_text("1\r\n2\r\n3")
    lines_df = csv_files.read_file_lines(spark, str(tmp_path))
    assert lines_df.count() == lines_df.filter("string(line_no) = line").count() == 2003


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first = new_scratch_path(spark, "a")
    second = new_scratch_path(spark, "a")
    assert first != second and first.startswith(f"{checkpoint_dir}/")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_gzip_csv_limits_rows_per_file_and_preserves_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_GZIP_FILE", 2)
    df = frame(
        spark,
        "key string",
        [(text,) for text in (" padded ", "NA", "7.0", 'a,"b"', "é")],
    )
    export_dir = tmp_path / "export"
    csv_files.write_csv(df.coalesce(1), str(export_dir), gzip=True)
    assert [file.suffix for file in export_dir.glob("part-*")] == [".gz"] * 3
    assert to_sorted_tuples(
        csv_files.read_csv_as_strings(spark, str(export_dir), ["key"])
    ) == to_sorted_tuples(df)
