"""Pack documents into fixed-capacity training sequences with bulk-synchronous best-fit packing.

Each step sorts the pending pieces and the sequences' gaps (free space) together by descending size.
Conceptually, a scan in that order pushes each gap onto a stack, and each piece pops the top one:
the tightest fit not already taken by a larger piece. The stack is never materialised. Its height
is a running sum, so range partitions can be scanned in parallel, and each piece is matched to the
gap last pushed at its height. Pieces competing for the same gap have different heights, so rank
alone resolves the conflict.

Between steps, only counts by size are collected to the driver: at most ``2 * capacity`` rows.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import MIB
from airledger.llm import arrays
from airledger.llm.frames import limit_arrow_batch_bytes, stored
from airledger.llm.texts import select_id_and_text, chunk_text_batches
from airledger.llm.tokens import broadcast_encoder
from airledger.session import empty_dataframe, get_rows_per_task

# Minimum number of balanced ranges the sorted rows can be split into, even with skewed sizes.
_MIN_RANGES = 1000

# Arrow batch size limit for workers that also hold a tokenizer in memory.
_BATCH_BYTES = MIB


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into a new piece every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    ``length`` and binary ``ids``. Null text is treated as empty and yields only the end id. Every
    row is treated as a document, even if its id is null or duplicated.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            ids, bounds = get_encoder().encode(chunk["text"], end_id)
            first_piece_idx = arrays.lengths_to_bounds(-(-np.diff(bounds) // capacity))
            doc_idx = arrays.parent_indices(first_piece_idx)
            piece_idx = np.arange(len(doc_idx)) - first_piece_idx[doc_idx]
            piece_bounds = np.append(bounds[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": arrays.to_binary(ids, piece_bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are filled contiguously from offset 0, up to ``capacity``. The two output columns are
    overwritten if present, and all others are preserved. Duplicate rows are packed separately,
    and ties on length are broken by input order. Rows whose length is null, below 1 or above the
    capacity cannot be placed and get nulls. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    row = F.struct("*").alias("row")
    indexed_df = pieces.select(row, F.monotonically_increasing_id().alias("id"))
    with limit_arrow_batch_bytes(spark, _BATCH_BYTES):
        indexed_df = stored(indexed_df, "pieces")

    state_df = indexed_df.where(F.col("row.length").between(1, capacity))
    state_df = state_df.selectExpr("id", "int(row.length) AS size", "false AS is_gap")
    placement_dfs = [empty_dataframe(spark, "id long, sequence_id long, offset long")]
    num_sequences = 0
    while plan := _plan_step(state_df, capacity):
        new_gaps_df = spark.range(num_sequences, num_sequences + plan.new_sequences)
        new_gaps_df = new_gaps_df.withColumns(
            {"size": F.lit(capacity), "is_gap": F.lit(True)}
        )
        num_sequences += plan.new_sequences
        matched_df = _match_pieces_to_slots(
            _slots(state_df.unionByName(new_gaps_df), plan), plan
        )
        step_df = stored(_append_matched_pieces(matched_df, capacity), "packing")
        is_placed = F.col("sequence_id").isNotNull()
        placement_dfs.append(
            step_df.where(is_placed).select("id", "sequence_id", "offset")
        )
        state_df = step_df.where(~is_placed).select("id", "size", "is_gap")

    all_placements_df = functools.reduce(DataFrame.unionByName, placement_dfs)
    output_row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    output_row = output_row.withField("offset", F.col("offset"))
    return (
        indexed_df.join(all_placements_df, "id", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("of"))
    )
    return grouped_df.select(
        "sequence_id",
        F.aggregate("of.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("of.doc_id").alias("doc_ids"),
        F.col("of.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class _StepPlan:
    """Precomputed parameters for one packing step."""

    smallest: int
    largest: int
    new_sequences: int
    slots_per_gap: int
    # Number of salt buckets for each size, used to split its rows into ranges.
    stripes: list[int]


def _plan_step(state_df: DataFrame, capacity: int) -> _StepPlan | None:
    """Plan a step from piece and gap counts by size. Return None if no pieces are pending."""
    piece_counts, gap_counts = counts = np.zeros((2, capacity + 1), np.int64)
    histogram = state_df.groupBy(F.col("is_gap").cast("int"), "size").count().toArrow()
    is_gap, size, count = (column.to_numpy() for column in histogram.columns)
    counts[is_gap, size] = count
    if not piece_counts.any():
        return None
    smallest, largest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    new_sequences = _min_additional_sequences(piece_counts, gap_counts)
    gap_counts[capacity] += new_sequences

    # Split gaps only as far as needed to provide a slot for every piece.
    cumulative_slots = np.cumsum(_reverse_cumsum(gap_counts)[largest::largest])
    slots_per_gap = int(np.searchsorted(cumulative_slots, piece_counts.sum())) + 1
    sizes = np.arange(capacity + 1)
    extra_slots = np.clip(sizes // largest, 1, slots_per_gap) - 1
    row_counts = piece_counts + np.bincount(
        sizes - extra_slots * largest, gap_counts, capacity + 1
    )
    row_counts[largest] += extra_slots @ gap_counts
    rows_per_range = min(
        1 + row_counts.sum() // _MIN_RANGES, get_rows_per_task(state_df.sparkSession)
    )
    stripes = (1 + row_counts // rows_per_range).astype(int).tolist()
    return _StepPlan(smallest, largest, new_sequences, slots_per_gap, stripes)


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed for the pending pieces.

    Pieces of a given size or larger fit only in gaps of at least that size, so those gaps must
    accommodate both their total length and their count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    lower_bound = -(
        -_reverse_cumsum((piece_counts - gap_counts) * sizes).max() // capacity
    )
    cumulative_pieces = _reverse_cumsum(piece_counts)
    cumulative_gaps = _reverse_cumsum(gap_counts)
    for size in np.flatnonzero(piece_counts):
        excess_pieces = cumulative_pieces[size] - cumulative_gaps[size::size].sum()
        lower_bound = max(lower_bound, -(-excess_pieces // (capacity // size)))
    return max(int(lower_bound), 0)


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _slots(state_df: DataFrame, plan: _StepPlan) -> DataFrame:
    """Split gaps that fit the largest piece multiple times into slots, to fill them in one step."""
    max_slots = F.greatest(F.lit(1), F.floor(F.col("size") / plan.largest).cast("int"))
    extra_slots = F.least(max_slots, F.lit(plan.slots_per_gap)) - 1
    first_slot_size = F.col("size") - extra_slots * plan.largest
    eligible_df = state_df.where(F.col("size") >= plan.smallest)
    return eligible_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), extra_slots))
    ).select(
        "id",
        "is_gap",
        "slot",
        F.when(F.col("is_gap"), F.col("size")).alias("gap"),
        F.when(F.col("slot") == 0, first_slot_size)
        .otherwise(plan.largest)
        .alias("size"),
    )


def _match_pieces_to_slots(slots_df: DataFrame, plan: _StepPlan) -> DataFrame:
    """Assign each piece the ``sequence_id`` of its matched slot, or null if none is available."""
    stripes = F.split(F.lit(",".join(map(str, plan.stripes))), ",").cast("array<int>")
    salted_df = slots_df.withColumn(
        "stripe", F.pmod(F.xxhash64("id", "slot"), stripes[F.col("size")])
    )
    bucket_cols = ["size", "is_gap", "stripe"]
    sort_order = [F.desc(name) for name in bucket_cols]
    height_delta = F.when(F.col("is_gap"), 1).otherwise(-1)

    # There are two buckets per size plus two per range, so their offsets are safe to broadcast.
    preceding_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = salted_df.groupBy(bucket_cols).agg(F.sum(height_delta).alias("change"))
    offsets_df = offsets_df.select(
        *bucket_cols,
        F.zeroifnull(F.sum("change").over(preceding_window)).alias("carried"),
    )

    rank = F.row_number().over(Window.partitionBy(bucket_cols).orderBy("id", "slot"))
    ranked_df = salted_df.repartitionByRange(*sort_order).withColumn("rank", rank)
    local_height = F.when(F.col("is_gap"), F.col("rank")).otherwise(1 - F.col("rank"))
    heights_df = ranked_df.join(F.broadcast(offsets_df), bucket_cols).withColumn(
        "height", F.col("carried") + local_height
    )

    # At a given stack height, slots and pieces alternate, with at most one of each per size.
    previous_id = F.lag("id").over(Window.partitionBy("height").orderBy(*sort_order))
    return heights_df.withColumn("sequence_id", F.when(~F.col("is_gap"), previous_id))


def _append_matched_pieces(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Append the matched pieces to their sequences and subtract their sizes from the gaps."""
    # Give each unmatched piece its own negative group key, which cannot collide with a sequence id.
    piece_group_key = F.coalesce("sequence_id", -1 - F.col("id"))
    group_key = F.when(F.col("is_gap"), F.col("id")).otherwise(piece_group_key)
    keyed_df = matched_df.where("slot = 0").withColumn("group", group_key)

    group_window = Window.partitionBy("group").orderBy("is_gap", F.desc("size"), "id")
    preceding_size = F.zeroifnull(
        F.sum("size").over(group_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return keyed_df.withColumn(
        "left", F.max("gap").over(full_window) - preceding_size
    ).select(
        "id",
        "is_gap",
        "sequence_id",
        F.when(F.col("is_gap"), F.col("left"))
        .otherwise(F.col("size"))
        .cast("int")
        .alias("size"),
        (capacity - F.col("left")).alias("offset"),
    )
