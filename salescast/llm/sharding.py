"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using only DataFrame operations.

Linked documents start evenly distributed. Each round uses joins to find the shard each document is most strongly linked
to, and each shard accepts the highest-gain moves within its quota. Full shards swap equal numbers of documents instead.
Unlinked documents do not affect the cut weight, so they skip the rounds and fill the remaining capacity at the end.
Only per-shard totals are collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.columns import null_to_empty
from salescast.llm.staging import stage

ID_BYTES = 8
_SWAP_KEYS = ["shard", "target", "load"]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    balance: str = "rows",
    max_rounds: int = 10,
) -> DataFrame:
    """Assign documents to shards, returning one ``doc_id, size, text_crc32, shard, slot`` row per document.

    ``links`` holds undirected ``doc_id, neighbour, weight`` edges; by default, exact duplicates are linked. With
    ``balance="rows"`` shard row counts differ by at most one; with "bytes" shard sizes differ by a document or two.
    Balance takes priority, so a group too large for one shard is split. Iteration stops when no move has a gain, or
    after ``max_rounds``; the assignment is valid after every round. ``slot`` is a document's zero-based position
    within its shard, in shuffled order.

    ``size`` is the UTF-8 length plus 8 bytes for the id, with null text treated as empty. Rows are deduplicated by id,
    keeping the largest text. Rows with a null id cannot be referenced and are dropped, as are links to unknown
    documents. Ties are broken by hash and id, so the result is deterministic. Empty input returns no rows.
    """
    if num_shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError(
            "Sharding needs at least one shard, and a balance of 'rows' or 'bytes'"
        )
    doc_summaries = stage(_summarize_documents(docs))
    load = F.col("size") if balance == "bytes" else F.lit(1).cast("long")
    nodes = doc_summaries.select("doc_id", "size", "text_crc32", load.alias("load"))
    edges = stage(
        _symmetrize_links(
            _link_duplicates(doc_summaries)
            if links is None
            else _filter_valid_links(links, nodes)
        )
    )

    num_bands = math.isqrt(doc_summaries.count()) + 1
    linked_nodes = stage(nodes.join(edges.select("doc_id").distinct(), "doc_id"))
    assignments = stage(
        _partition_by_load(
            linked_nodes,
            _split_evenly(_total_load(linked_nodes), num_shards),
            num_bands,
        )
    )
    quotas = _split_evenly(_total_load(nodes), num_shards)
    free_capacity = _remaining_capacity(assignments, quotas)
    for round_number in range(max_rounds):
        proposals = stage(_propose_moves(assignments, edges, free_capacity))
        moves = _select_moves(
            proposals, free_capacity, _can_move_in_round(round_number), num_bands
        )
        if moves is None:
            break
        reassigned = assignments.join(moves, "doc_id", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        assignments = stage(reassigned.drop("target"))
        free_capacity = _remaining_capacity(assignments, quotas)

    unlinked_nodes = nodes.join(linked_nodes, "doc_id", "left_anti")
    all_assignments = stage(
        assignments.unionByName(
            _partition_by_load(
                unlinked_nodes, _redistribute_overflow(free_capacity), num_bands
            )
        )
    )
    numbered = _with_preceding_load(
        all_assignments.withColumn("load", F.lit(1)), num_bands, within=["shard"]
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot")
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``slot, doc_id, text`` to a new ``path``, partitioned by shard. Large shards span multiple tasks."""
    sharded_docs = assignments.select("shard", "slot", "doc_id").join(
        docs.select("doc_id", "text"), "doc_id"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _summarize_documents(docs: DataFrame) -> DataFrame:
    content = null_to_empty("text").cast("binary")
    summary = F.struct(
        (F.length(content).cast("long") + ID_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    row_summaries = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", summary.alias("facts")
    )
    return (
        row_summaries.groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )


def _link_duplicates(doc_summaries: DataFrame) -> DataFrame:
    """Link duplicates to the lowest id in their group. Smaller groups get higher weights, so they are split last."""
    groups = doc_summaries.groupBy("digest").agg(
        F.min("doc_id").alias("neighbour"), (1 / F.count("*")).alias("weight")
    )
    return doc_summaries.join(stage(groups.filter(F.col("weight") < 1)), "digest")


def _filter_valid_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    weighted_links = links.filter((weight > 0) & (weight < float("inf"))).select(
        "doc_id", "neighbour", weight.alias("weight")
    )
    neighbours = nodes.select(F.col("doc_id").alias("neighbour"))
    return weighted_links.join(nodes, "doc_id", "left_semi").join(
        neighbours, "neighbour", "left_semi"
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    forward = F.struct("doc_id", "neighbour", "weight")
    backward = F.struct(
        F.col("neighbour").alias("doc_id"), F.col("doc_id").alias("neighbour"), "weight"
    )
    return links.filter(F.col("doc_id") != F.col("neighbour")).select(
        F.inline(F.array(forward, backward))
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, free_capacity: Sequence[int]
) -> DataFrame:
    """Return documents whose move to a ``target`` shard would reduce the cut weight, with the reduction as ``gain``.

    A shard with capacity for the document (``fits``) is preferred over a full shard with a higher link weight.
    """
    neighbour_shards = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    shard_weights = (
        edges.join(neighbour_shards, "neighbour").groupBy("doc_id", "target")
        # Cast to single precision to mask rounding differences caused by summation order.
        .agg(
            F.sum("weight").cast("float").alias("pull"),
            F.min("neighbour").alias("first_neighbour"),
        )
    )
    is_current_shard = F.col("target") == F.col("shard")
    current_weight = F.sum(F.when(is_current_shard, F.col("pull")).otherwise(0))
    has_capacity = F.col("load") <= _long_array(free_capacity)[F.col("target")]
    candidate = F.struct(
        "pull",
        F.xxhash64("doc_id", "target").alias("lot"),
        "target",
        has_capacity.alias("fits"),
    )
    best_with_capacity = F.max(F.when(~is_current_shard & has_capacity, candidate))
    best_candidate = F.when(
        best_with_capacity["pull"] > current_weight, best_with_capacity
    ).otherwise(F.max(candidate))
    proposals = (
        shard_weights.join(assignments, "doc_id")
        .groupBy("doc_id", "load", "shard")
        .agg(
            best_candidate["target"].alias("target"),
            best_candidate["fits"].alias("fits"),
            (best_candidate["pull"] - current_weight).alias("gain"),
            F.min("first_neighbour").alias("first_neighbour"),
        )
    )
    return proposals.filter(F.col("gain") > 0)


def _can_move_in_round(round_number: int) -> Column:
    """Return a predicate for the documents eligible to move in this round.

    Neighbours that move simultaneously would just swap shards. To avoid this, the first round skips documents with
    the lowest id in their neighbourhood, and later rounds skip a pseudorandom third.
    """
    if round_number == 0:
        return F.col("doc_id") > F.col("first_neighbour")
    return F.pmod(F.xxhash64("doc_id", F.lit(-round_number)), F.lit(3)) > 0


def _select_moves(
    proposals: DataFrame,
    free_capacity: Sequence[int],
    is_eligible: Column,
    num_bands: int,
) -> DataFrame | None:
    """Return this round's accepted ``doc_id, target`` moves, or None if none is feasible regardless of eligibility."""
    move_candidates = proposals.filter("fits")
    swap_candidates = proposals.filter("NOT fits")
    accepted = []
    if not move_candidates.isEmpty():
        accepted.append(
            _accept_within_capacity(
                move_candidates.filter(is_eligible), free_capacity, num_bands
            )
        )
    if not swap_candidates.join(
        _reverse_move_loads(swap_candidates), _SWAP_KEYS
    ).isEmpty():
        accepted.append(_match_swaps(swap_candidates.filter(is_eligible), num_bands))
    return reduce(DataFrame.union, accepted) if accepted else None


def _accept_within_capacity(
    proposals: DataFrame, free_capacity: Sequence[int], num_bands: int
) -> DataFrame:
    """Return the proposed moves that fit within their target shard's remaining capacity."""
    queued = _queue_by_gain(proposals, ["target"], num_bands)
    return queued.filter(
        F.col("before") + F.col("load") <= _long_array(free_capacity)[F.col("target")]
    ).select("doc_id", "target")


def _match_swaps(proposals: DataFrame, num_bands: int) -> DataFrame:
    """Return the proposed moves matched by a reverse move of equal load, so that shard loads are unchanged."""
    matched = _queue_by_gain(proposals, _SWAP_KEYS, num_bands).join(
        stage(_reverse_move_loads(proposals)), _SWAP_KEYS
    )
    return matched.filter(F.col("before") < F.col("offered")).select("doc_id", "target")


def _reverse_move_loads(proposals: DataFrame) -> DataFrame:
    """For each swap key, sum the load proposed in the reverse direction as ``offered``."""
    return (
        proposals.groupBy("target", "shard", "load")
        .agg(F.sum("load"))
        .toDF(*_SWAP_KEYS, "offered")
    )


def _queue_by_gain(
    proposals: DataFrame, within: Sequence[str], num_bands: int
) -> DataFrame:
    """Add ``before``, the cumulative load of the preceding proposals in each group, by descending gain bucket."""
    bucketed = proposals.withColumn("gain_class", -F.floor(4 * F.log2("gain")))
    return _with_preceding_load(bucketed, num_bands, within, first_by=["gain_class"])


def _partition_by_load(
    nodes: DataFrame, quotas: Sequence[int], num_bands: int
) -> DataFrame:
    """Order nodes by hash and split them into contiguous ranges sized by each shard's load quota."""
    midpoint = F.col("before") + F.shiftright("load", 1)
    boundaries = _long_array(list(accumulate(quotas)))
    shard = F.least(
        F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint)),
        F.lit(len(quotas) - 1),
    )
    return _with_preceding_load(nodes, num_bands).select(
        *nodes.columns, shard.alias("shard")
    )


def _with_preceding_load(
    df: DataFrame,
    num_bands: int,
    within: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of load in each group, ordered by ``first_by`` and then by hash.

    The sum runs within each hash bucket (band) and then across bands. With ``num_bands`` set to the square root of
    the corpus size, neither window has many more rows than that: 100,000 for ten billion documents.
    """
    keys = [*within, *first_by, "band"]
    row_hash = F.xxhash64("doc_id", *within)
    banded = df.withColumn("band", F.pmod(row_hash, F.lit(num_bands)))
    band_totals = banded.groupBy(keys).agg(F.sum("load").alias("total"))
    band_offset = F.sum("total").over(
        Window.partitionBy(*within).orderBy(*first_by, "band")
    ) - F.col("total")
    row_offset = F.sum("load").over(
        Window.partitionBy(keys).orderBy(row_hash, "doc_id")
    ) - F.col("load")
    offsets = band_totals.select(*keys, band_offset.alias("before"))
    return banded.join(offsets, keys).withColumn("before", F.col("before") + row_offset)


def _remaining_capacity(assignments: DataFrame, quotas: Sequence[int]) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("load").collect())
    return [quota - loads.get(shard, 0) for shard, quota in enumerate(quotas)]


def _redistribute_overflow(free_capacity: Sequence[int]) -> list[int]:
    """Deduct any overflow caused by large documents from the other shards' free capacity, preserving the total."""
    available = [max(capacity, 0) for capacity in free_capacity]
    net_capacity = sum(free_capacity)
    gross_capacity = max(sum(available), 1)
    return [capacity * net_capacity // gross_capacity for capacity in available]


def _total_load(nodes: DataFrame) -> int:
    return nodes.agg(F.sum("load")).first()[0] or 0


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _long_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
