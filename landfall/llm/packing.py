"""Bin packing of document pieces into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned from the length histogram
alone, which has at most one row per token of capacity. The plan lists the slots for each length,
and the n-th piece of a given length is assigned to the n-th slot for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.llm.configurations import Configuration, plan_bins
from landfall.llm.frames import temp_column_name
from landfall.llm.tokens import SEQUENCE_TOKENS
from landfall.operators.joins import join_by_key
from landfall.operators.rows import create_local_dataframe
from landfall.storage import materialize

# Target rows per salt group when ranking pieces of the same length. The group size increases if
# the total number of groups would otherwise exceed MAX_GROUPS.
GROUP_ROWS = 64
MAX_GROUPS = 2**18

SLOT_SCHEMA = (
    "length bigint, first_rank bigint, pieces bigint, first_sequence bigint, first_offset bigint, "
    "per_sequence bigint"
)


def pack_pieces(
    pieces_df: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    length_column: str = "length",
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Every row, including duplicates, gets its own slot, and sequences have no gaps. Slot assignment
    among pieces of equal length is arbitrary. Rows whose length is null or outside 1 to
    ``capacity`` get nulls. Other columns pass through unless they share an output column's name.
    """
    length_col, row_id_col, rank_col, slot_col = (temp_column_name() for _ in range(4))
    input_length = F.col(quoted(length_column)).cast("bigint")
    # Materialize so the row ids stay stable if downstream tasks are retried.
    indexed_df = materialize(
        pieces_df.withColumn(
            length_col, F.when(input_length.between(1, capacity), input_length)
        ).withColumn(row_id_col, F.monotonically_increasing_id())
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in indexed_df.groupBy(length_col).count().collect():
        length_counts[length or 0] = count
    ranked_df = _rank_within_length(
        indexed_df, length_counts, length_col, row_id_col, rank_col
    )

    length_counts[0] = 0
    slots_df = create_local_dataframe(
        pieces_df.sparkSession, SLOT_SCHEMA, _slot_runs(plan_bins(length_counts))
    )
    run = F.col(slot_col)
    index_in_run = F.col(rank_col) - run["first_rank"]
    # Safe to broadcast: solver steps per length are bounded, so the capacity bounds the plan size.
    joined_df = ranked_df.join(
        F.broadcast(slots_df.select(F.struct("*").alias(slot_col))),
        (F.col(length_col) == run["length"])
        & index_in_run.between(0, run["pieces"] - 1),
        "left",
    )
    output_columns = {
        "sequence_id": run["first_sequence"]
        + F.call_function("div", index_in_run, run["per_sequence"]),
        "offset": run["first_offset"]
        + index_in_run % run["per_sequence"] * run["length"],
    }
    return joined_df.withColumns(output_columns).drop(
        length_col, row_id_col, rank_col, slot_col
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``sequence_id, token_ids, lengths`` row per sequence."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("parts")
    sequences_df = (
        packed_df.filter(F.isnotnull("sequence_id")).groupBy("sequence_id").agg(parts)
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _rank_within_length(
    df: DataFrame,
    length_counts: np.ndarray,
    length_col: str,
    row_id_col: str,
    rank_col: str,
) -> DataFrame:
    """Assign zero-based ranks within each length, salting common lengths to avoid skew."""
    salt_counts = np.maximum(
        length_counts // max(GROUP_ROWS, length_counts.sum() // MAX_GROUPS), 1
    )
    salt_count_by_length = F.from_json(F.lit(str(salt_counts.tolist())), "array<int>")
    salt_col = temp_column_name()
    salted_df = df.withColumn(
        salt_col,
        F.pmod(
            F.xxhash64(row_id_col),
            salt_count_by_length[F.zeroifnull(length_col).cast("int")],
        ),
    )
    running_total = F.sum("count").over(
        Window.partitionBy(length_col).orderBy(salt_col)
    )
    group_sizes_df = salted_df.groupBy(length_col, salt_col).count()
    offsets_df = group_sizes_df.select(
        length_col, salt_col, (running_total - F.col("count")).alias(rank_col)
    )
    rank_in_group = (
        F.row_number().over(
            Window.partitionBy(length_col, salt_col).orderBy(row_id_col)
        )
        - 1
    )
    joined_df = join_by_key(
        salted_df, F.broadcast(offsets_df), [length_col, salt_col], "inner"
    )
    return joined_df.withColumn(rank_col, F.col(rank_col) + rank_in_group).drop(
        salt_col
    )


def _slot_runs(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row for each distinct length in each bin configuration."""
    sequence_id, next_ranks = 0, Counter()
    for configuration, num_bins in plan.items():
        offset = 0
        for length, pieces_per_bin in Counter(configuration).items():
            yield length, next_ranks[
                length
            ], num_bins * pieces_per_bin, sequence_id, offset, pieces_per_bin
            next_ranks[length] += num_bins * pieces_per_bin
            offset += length * pieces_per_bin
        sequence_id += num_bins
