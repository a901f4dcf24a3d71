"""Apply vectorised NumPy code to blocks of packed series."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.functions.columns import ColumnOrName
from tiercast.kernels.arrow import to_lists, to_matrix, to_vector

# Values per block: large enough to amortize NumPy call overhead, small enough to bound task memory.
BLOCK_VALUES = 400_000

BlockFunction = Callable[[np.ndarray, pa.RecordBatch], Mapping[str, np.ndarray | None]]


def _to_arrow_array(
    result: np.ndarray | None, field: pa.Field, length: int
) -> pa.Array:
    if result is None:
        return pa.nulls(length, field.type)
    return (to_lists(result.T) if result.ndim == 2 else pa.array(result)).cast(
        field.type
    )


def map_blocks(
    packed: DataFrame,
    func: BlockFunction,
    output_ddl: str,
    alike: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Apply ``func`` per block, replacing ``y`` with the ``output_ddl`` columns without a shuffle.

    A block contains series with equal length and the same values in the ``alike`` columns. ``func``
    receives their values as a (day, series) matrix, plus their other columns. For each output
    column it returns an array whose last axis is the series, or None for nulls.
    """
    result_schema = StructType.fromDDL(output_ddl)
    passthrough = [
        field
        for field in packed.schema
        if field.name not in {"y", *result_schema.names}
    ]
    schema = StructType([*passthrough, *result_schema])
    passthrough_names = [field.name for field in passthrough]
    arrow_schema = to_arrow_schema(schema)
    new_fields = list(arrow_schema)[len(passthrough) :]

    def process_block(block: pa.RecordBatch) -> pa.RecordBatch:
        with np.errstate(all="ignore"):
            results = func(np.ascontiguousarray(to_matrix(block["y"]).T), block)
        columns = [block[name] for name in passthrough_names]
        columns += [
            _to_arrow_array(results[field.name], field, len(block))
            for field in new_fields
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = to_vector(batch["block_kind"].dictionary_encode().indices)
            for group_id in np.unique(group_ids):
                indices = np.flatnonzero(group_ids == group_id)
                num_blocks = (
                    1 + len(indices) * len(batch["y"][int(indices[0])]) // BLOCK_VALUES
                )
                for block_indices in np.array_split(
                    indices, min(num_blocks, len(indices))
                ):
                    yield process_block(batch.take(block_indices))

    group_key = F.concat_ws("|", F.size("y"), *alike)
    return packed.withColumn("block_kind", group_key).mapInArrow(
        process_batches, schema
    )
