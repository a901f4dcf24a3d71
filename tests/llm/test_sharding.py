"""Tests that shards are balanced key ranges with contiguous slot numbers."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import in_order, get_physical_plan, table
from tiercast.llm.sharding import assign_shards, write_shards

RECORDS_SCHEMA = "key string, size long"
RNG = random.Random(0)
RANDOM_RECORDS = [
    (f'k{RNG.randrange(10**6)}"é', int(RNG.lognormvariate(4, 1)) + 1)
    for _ in range(6000)
]
CASES = {
    "varied": RANDOM_RECORDS,
    "hot and null keys": RANDOM_RECORDS[:2000]
    + [("k5", 90)] * 3000
    + [(None, 70), (None, None)] * 500,
    "one giant": [("a", 10**7), *RANDOM_RECORDS[:500]],
    "fewer than shards": RANDOM_RECORDS[:2],
    "none": [],
}


@pytest.mark.parametrize("case", CASES)
def test_shards_are_balanced_ranges(spark, case):
    records_df = table(spark, CASES[case], RECORDS_SCHEMA).withColumn(
        "slot", F.lit("clash")
    )
    sharded_df = assign_shards(records_df, F.col("key"), F.col("size"), shards=5)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(sharded_df)
    )
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert in_order(row[:2] for row in rows) == in_order(CASES[case])
    assert [row.key or "" for row in rows] == sorted(row.key or "" for row in rows)

    counts, sizes = Counter(), Counter()
    for row in rows:
        assert row.slot == counts[row.shard] and 0 <= row.shard < 5
        counts[row.shard] += 1
        sizes[row.shard] += row.size or 1
    mean_shard_size = sum(sizes.values()) / 5
    max_record_size = max((row.size or 1 for row in rows), default=0)
    assert all(
        abs(sizes[shard] - mean_shard_size) <= 0.004 * mean_shard_size + max_record_size
        for shard in range(5)
    )


def test_timestamp_keys_keep_microsecond_precision(spark):
    records_df = spark.range(300).select(
        "id", F.timestamp_micros(999 - F.col("id")).alias("at")
    )
    rows = assign_shards(records_df, F.col("at"), F.lit(1), shards=3).collect()
    assert all(100 * row.shard + row.slot == 299 - row.id for row in rows)


def test_shard_files_are_sorted_by_slot(spark, path):
    sharded_df = assign_shards(
        table(spark, RANDOM_RECORDS[:200], RECORDS_SCHEMA),
        F.col("key"),
        F.col("size"),
        2,
    )
    write_shards(sharded_df, path)
    first_shard = spark.read.parquet(f"{path}/shard=0").collect()
    assert [row.slot for row in first_shard] == list(range(len(first_shard)))
    assert spark.read.parquet(path).count() == 200
