"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.bpe import token_count
from tiercast.llm.frames import pack_record, unpack_record
from tiercast.llm.vocabulary import ID_TYPE
from tiercast.operators.skew import hash_bucket


def count_packing_groups(
    documents: DataFrame, group_bytes: int = 64 << 20, group_rows: int = 100_000
) -> int:
    """Return the number of independent packing groups needed for each to fit in one task.

    Each group leaves some partially filled sequences, which is negligible at the default sizes.
    """
    row_count, total_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return max(
        1,
        math.ceil(row_count / group_rows),
        math.ceil((total_bytes or 0) / group_bytes),
    )


def split_into_pieces(encoded: DataFrame, window: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document and split it into pieces of at most ``window`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``. A document that fits is not split; a longer
    one becomes full windows plus a remainder. ``start`` is the piece's token offset in the
    document. Null or empty ids produce a single piece containing only ``end_id``.
    """
    ids = F.concat(F.coalesce("ids", F.lit(b"")), _token_ids_literal([end_id]))
    documents = encoded.select(
        "doc_id", ids.alias("ids"), token_count(ids).alias("doc_tokens")
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(window))

    def slice_piece(start: Column) -> Column:
        first_byte = (start * ID_TYPE.itemsize + 1).cast("int")
        piece_tokens = F.substring("ids", first_byte, F.lit(window * ID_TYPE.itemsize))
        return F.struct(start.alias("start"), piece_tokens.alias("ids"))

    pieces = documents.select(
        "doc_id", "doc_tokens", F.inline(F.transform(starts, slice_piece))
    )
    length = token_count(F.col("ids")).alias("length")
    return pieces.select("doc_id", "start", length, "doc_tokens", "ids")


def pack_pieces(pieces: DataFrame, window: int, groups: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` by bin packing on ``length``.

    Pieces are hashed into ``groups`` buckets and sorted by descending length. A task streams
    through each group, assigning each piece to the best-fitting open sequence. The result is
    independent of input partitioning. Sequence ids are unique but not consecutive.

    Duplicate rows are packed separately. Output columns overwrite input columns of the same name.
    Both are null if the length is null or outside the range 1 to ``window``.
    """
    hashable_columns = [
        F.col("record")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    keyed = pieces.select(pack_record(), F.coalesce("length", F.lit(0)).alias("length"))
    keyed = keyed.withColumn("tie", F.xxhash64(*hashable_columns))
    sorted_pieces = (
        keyed.withColumn("group", hash_bucket(groups, "tie"))
        .repartition(2 * groups, "group")
        .sortWithinPartitions("group", F.desc("length"), "tie")
    )
    null_long = F.lit(None).cast("long")
    schema = sorted_pieces.select(
        "record", null_long.alias("sequence_id"), null_long.alias("offset")
    ).schema
    packed_pieces = sorted_pieces.mapInArrow(
        partial(_assign_sequences, window=window), schema
    )
    return unpack_record(packed_pieces, ["sequence_id", "offset"])


def assemble_sequences(packed_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces of each sequence and pad it to ``window`` tokens.

    Returns ``sequence_id, n_tokens, offsets, ids``. ``offsets`` holds the start of each piece, for
    masking attention across pieces.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, window * ID_TYPE.itemsize, _token_ids_literal([pad_id]))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free capacity in a max segment tree."""

    def __init__(self, window: int) -> None:
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset."""
        if self._largest[1] < length:
            sequence_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            capacity = self._tightest(length)
            sequence_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def _token_ids_literal(ids: list[int]) -> Column:
    return F.lit(np.array(ids, ID_TYPE).tobytes())


def _assign_sequences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    current_group = packer = None
    for batch in batches:
        sequence_ids = [None] * len(batch)
        offsets = [None] * len(batch)
        rows = zip(batch["group"].to_pylist(), batch["length"].to_pylist())
        for row_index, (group, length) in enumerate(rows):
            if group != current_group:
                current_group = group
                packer = BestFitPacker(window)
            if 1 <= length <= window:
                sequence_index, offsets[row_index] = packer.place(length)
                sequence_ids[row_index] = group << 32 | sequence_index
        columns = [
            batch["record"],
            pa.array(sequence_ids, pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        yield pa.record_batch(columns, names=["record", "sequence_id", "offset"])
