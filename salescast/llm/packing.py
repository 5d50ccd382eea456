"""Best-fit packing of documents into training sequences of several allowed lengths.

Only documents above the maximum length are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
The pieces are hash-partitioned into pools of a fixed target size, and each pool is packed using best-fit decreasing.
If a piece fits no existing sequence, a new one is opened at the length with the lowest cost per token. Finally, each
sequence is resized to the cheapest length that holds its contents (Friesen and Langston, "Variable Sized Bin
Packing", 1986).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.columns import word_count, words
from salescast.llm.staging import stage

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PIECE_KEY = ("doc_id", "size", "copy", "start")
_PLACEMENT_SCHEMA = "sequence_id long, offset long, capacity long, filled long"


def training_cost(length: int) -> float:
    """Estimate the cost of one sequence in tokens: fixed overhead, a linear term and a quadratic attention term."""
    return 128 + length + length**2 / 32768


def pack_documents(
    docs: DataFrame,
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    cost_fn: Callable[[int], float] = training_cost,
    size: Column | None = None,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a training sequence.

    Returns one row per piece: ``doc_id, size, copy, start, length, sequence_id, offset, capacity, filled``.

    A piece covers ``length`` tokens from ``start`` in its document and is placed at ``offset`` in a sequence of
    ``capacity`` tokens, of which ``filled`` are used. ``size`` is the document's token count and defaults to its word
    count. Duplicate rows are all packed, with a zero-based ``copy`` index. A document with no tokens, or with a null
    text or size, gets one row of length 0 and no sequence. Ties are broken by id, so the output is deterministic.
    Empty input returns no rows.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError(
            "Sequence lengths must be positive, and at least one is needed"
        )
    costs = {length: cost_fn(length) for length in sorted(lengths)}
    pieces_df = stage(
        _split_documents(
            docs, word_count("text") if size is None else size, max(lengths)
        )
    )
    num_pools = max(1, math.ceil(pieces_df.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), *((name, "ascending") for name in _PIECE_KEY)]
        )
        bin_ids, offsets, capacities, bin_loads = (
            np.array(x) for x in best_fit(pool["length"].to_pylist(), costs)
        )
        placement = {
            "sequence_id": bin_ids * num_pools + pool["pool"].to_numpy(),
            "offset": offsets,
            "capacity": capacities[bin_ids],
            "filled": bin_loads[bin_ids],
        }
        return pa.table(
            {name: pool[name] for name in (*_PIECE_KEY, "length")} | placement
        )

    pooled_df = pieces_df.filter(F.col("length") > 0).withColumn(
        "pool", F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(num_pools))
    )
    packed_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, f"{pieces_df.schema.toNullable().toDDL()}, {_PLACEMENT_SCHEMA}"
    )
    return packed_df.unionByName(
        pieces_df.filter(F.col("length") == 0), allowMissingColumns=True
    )


def best_fit(
    item_sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack items in input order. Return each item's bin and offset, and each bin's capacity and load."""
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_size = sum(item_sizes)
    for item_size in item_sizes:
        best_idx = bisect_left(open_bins, (item_size, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            _, free_space = min(
                (cost / min(length, remaining_size), length)
                for length, cost in costs.items()
                if length >= item_size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += item_size
        remaining_size -= item_size
        if free_space > item_size:
            insort(open_bins, (free_space - item_size, bin_id))
    capacities = [
        min((length for length in costs if length >= load), key=costs.get)
        for load in bin_loads
    ]
    return bin_ids, offsets, capacities, bin_loads


def assemble_sequences(
    docs: DataFrame, placements_df: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build unpadded sequences with columns ``sequence_id, capacity, doc_ids, offsets, tokens``.

    ``tokens`` is the array whose size was used for packing, and defaults to the document's words.
    """
    tokens = words("text") if tokens is None else tokens
    tokenized_df = docs.select(F.col("doc_id").alias("of_doc"), tokens.alias("tokens"))
    content_df = tokenized_df.withColumn("of_size", F.size("tokens"))
    join_condition = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (
        F.col("size") == F.col("of_size")
    )
    pieces_df = placements_df.filter(F.col("length") > 0).join(
        content_df.dropDuplicates(["of_doc", "of_size"]), join_condition
    )
    token_slice = F.slice(
        "tokens", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", token_slice.alias("tokens")))
    )
    return pieces_df.groupBy("sequence_id", "capacity").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
        F.flatten(pieces["tokens"]).alias("tokens"),
    )


def _split_documents(docs: DataFrame, size: Column, max_length: int) -> DataFrame:
    grouped = docs.select(
        "doc_id", F.greatest(size.cast("long"), F.lit(0)).alias("size")
    ).groupBy("doc_id", "size")
    copies_df = grouped.count().withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_length)
    )
    length = F.least(F.col("size") - F.col("start"), F.lit(max_length))
    return copies_df.withColumn("start", F.explode(starts)).select(
        *_PIECE_KEY, length.alias("length")
    )
