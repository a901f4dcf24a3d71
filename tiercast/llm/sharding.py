"""Range-partition records into shards of similar size, using sampled splitters as boundaries.

Executors run only built-in expressions. The driver collects only the samples and one row per
range, so the number of collected rows depends on the shard and partition counts, not on data size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, LongType

from tiercast.llm.frames import pack_record, with_stable_row_id, unpack_record

_RANGES_PER_SHARD = 32
_SAMPLES_PER_RANGE = 8
# Splitters are serialised as JSON, whose default formats truncate timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class _KeyRange(NamedTuple):
    """Statistics for the rows from a JSON-encoded splitter up to, but excluding, the next one."""

    splitter: str
    rows: int
    size: int
    largest: int

    @property
    def divisible(self) -> int:
        """The size of the range excluding its largest record, since records cannot be split."""
        return self.size - self.largest


def assign_shards(
    records: DataFrame, key: Column, size: Column, shards: int, tolerance: float = 0.004
) -> DataFrame:
    """Assign each record a ``shard`` and a zero-based ``slot`` within it, in ``key`` order.

    Keys are sampled in proportion to ``size``, the sample's quantiles split the records into many
    ranges, and the size of each range is computed. Ranges that far exceed their target size, which
    is tighter across a shard boundary, are resampled and split again. Each shard consists of
    consecutive ranges, and deviates from the mean size by at most ``tolerance`` times the mean plus
    the largest record. Slots are numbered per range, so no task processes a whole shard.

    Rows with equal keys are adjacent, in unspecified order. A splitter may fall between them, so a
    hot key can span multiple shards. Null keys sort first. A size that is null or below 1 is
    treated as 1. Shards can be empty if there are few records. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    weight = F.greatest(size.cast("long"), F.lit(1))
    keyed = with_stable_row_id(
        records.select(pack_record(), key.alias("key"), weight.alias("size")),
        "shard-keys",
    )
    keyed = keyed.withColumn("position", F.struct("key", "row"))
    ranges = _find_ranges(keyed, shards, tolerance)

    total_size = sum(key_range.size for key_range in ranges)
    shard_by_range = []
    first_slots = []
    shard_row_counts = [0] * shards
    offset = 0
    for key_range in ranges:
        shard = (2 * offset + key_range.size) * shards // (2 * total_size)
        shard_by_range.append(shard)
        first_slots.append(shard_row_counts[shard])
        shard_row_counts[shard] += key_range.rows
        offset += key_range.size

    rank = F.row_number().over(Window.partitionBy("range").orderBy("key", "row"))
    sharded = _assign_ranges(
        keyed, [key_range.splitter for key_range in ranges]
    ).withColumns(
        {
            "shard": F.get(_json_array_literal(shard_by_range, IntegerType()), "range"),
            "slot": F.get(_json_array_literal(first_slots, LongType()), "range")
            + rank
            - 1,
        }
    )
    return unpack_record(sharded, ["shard", "slot"])


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard with each file sorted by slot."""
    repartitioned = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)


def _find_ranges(df: DataFrame, shards: int, tolerance: float) -> list[_KeyRange]:
    """Start from a single range of all rows and subdivide until no range is oversized."""
    ranges = _compute_range_stats(df, ["null"])
    total_size = sum(key_range.size for key_range in ranges)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base_size = total_size / max(shards * _RANGES_PER_SHARD, 2 * num_partitions)
    attempt = 0
    while True:
        target_sizes, offset = {}, 0
        for range_id, key_range in enumerate(ranges):
            spans_shards = (
                offset * shards // total_size
                != ((offset + key_range.size) * shards - 1) // total_size
            )
            target_size = (
                min(base_size, tolerance * total_size / shards / 4)
                if spans_shards
                else base_size
            )
            if key_range.divisible > 4 * target_size:
                target_sizes[range_id] = target_size
            offset += key_range.size
        if not target_sizes:
            return ranges
        ranges = _compute_range_stats(
            df, _subdivide_ranges(df, ranges, target_sizes, attempt)
        )
        attempt += 1


def _subdivide_ranges(
    df: DataFrame, ranges: list[_KeyRange], target_sizes: dict[int, float], seed: int
) -> list[str]:
    """Return the existing splitters plus new ones that split ranges to their ``target_sizes``."""
    size_lookup = _json_array_literal(
        [target_sizes.get(i, "null") for i in range(len(ranges))], DoubleType()
    )
    sample_interval = F.get(size_lookup, "range") / _SAMPLES_PER_RANGE
    uniform_draw = F.pmod(F.xxhash64("position", F.lit(seed)), F.lit(2**53)) / 2**53
    sample = (
        _assign_ranges(df, [key_range.splitter for key_range in ranges])
        .filter(uniform_draw * sample_interval < F.col("size"))
        .select(
            "range", "position", F.greatest("size", sample_interval).alias("weight")
        )
    )
    # The sample size is bounded, so sort it in one partition. A global sort would scan all rows twice.
    sorted_sample = sample.repartition(1).sortWithinPartitions("position")
    sorted_sample = sorted_sample.withColumn(
        "position", F.to_json("position", _MICROSECOND_TIMESTAMP_FORMATS)
    )
    splitters = [[key_range.splitter] for key_range in ranges]
    running_weight = dict.fromkeys(target_sizes, 0.0)
    for range_id, position, weight in sorted_sample.collect():
        if (
            running_weight[range_id]
            and running_weight[range_id] + weight > target_sizes[range_id]
        ):
            splitters[range_id].append(position)
            running_weight[range_id] = 0.0
        running_weight[range_id] += weight
    return [splitter for range_splitters in splitters for splitter in range_splitters]


def _compute_range_stats(df: DataFrame, splitters: list[str]) -> list[_KeyRange]:
    stats = _assign_ranges(df, splitters).groupBy("range")
    stats = stats.agg(F.count("*"), F.sum("size"), F.max("size"))
    return [
        _KeyRange(splitters[range_id], *values)
        for range_id, *values in sorted(stats.collect())
    ]


def _assign_ranges(df: DataFrame, splitters: list[str]) -> DataFrame:
    """Add a ``range`` column using binary search. The first splitter is never compared."""
    boundaries = _json_array_literal(splitters, df.schema["position"].dataType)
    strides = [1 << bit for bit in reversed(range(max(len(splitters), 1).bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = F.get(boundaries, index + stride) <= F.col("position")
        return F.when(can_advance, index + stride).otherwise(index)

    return df.withColumn("range", F.aggregate(F.lit(strides), F.lit(0), advance_index))


def _json_array_literal(values: list, element_type: DataType) -> Column:
    """Build an array from JSON values. Catalyst constant-folds it to one literal at any length."""
    return F.from_json(
        F.lit(f"[{','.join(map(str, values))}]"),
        ArrayType(element_type),
        _MICROSECOND_TIMESTAMP_FORMATS,
    )
