"""Exact Jaccard self-join of word n-gram sets using prefix trees, with connected components of the similarity graph.

1. Deduplicate identical sets, and prune sets with too many unique n-grams to reach the similarity threshold.
2. Sort the remaining sets by global n-gram frequency, rarest first. N-grams unique to a set only affect its size,
   so equal-sized sets that differ only in those, such as pages from one template, collapse into one *path*.
3. Apply prefix filtering: similar paths share an n-gram in their prefixes (Bayardo, Ma and Srikant, 2007). Each such
   n-gram is owned by the first path that has it, its *leader*, and a path is shuffled once to each of its few leaders.
4. In a skewed leader group (a *crowd* in column names), paths near the centroid are pairwise similar by the triangle
   inequality. They form a *clique*, whose links are counted without pairwise comparison. If link counts are not
   needed, all paths connected through one random block of the group are treated as a clique, even if sparsely linked.
5. Index each leader's paths in a prefix tree (``prefix_tree``). Skewed groups are split into blocks, with one task per
   block pair unless both are in the clique. A pair is counted once, at the leader that owns its first common n-gram.
6. Tasks return link counts and a spanning forest instead of materializing the pairs, and joins merge the forests.

N-grams are compared by 64-bit hash. For two sets of 10,000, the collision probability is about 1 in 10^11.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.batches import (
    as_lists,
    as_struct,
    map_texts,
    split_words,
    window_hashes,
)
from salescast.llm.bloom import BloomFilter
from salescast.llm.components import connected_components
from salescast.llm.prefix_tree import OrderedSets, similar_sets
from salescast.llm.staging import stage, stage_result

BLOCK_PATHS, BLOCK_TOKENS = 512, 2**19
_NO_CLIQUE = -1


def jaccard_components(
    docs: DataFrame,
    ngram: int = 5,
    percent: int = 80,
    block_paths: int = BLOCK_PATHS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, n_links`` for each input row.

    A document's shingles are its distinct ``ngram``-word windows, with A-Z lowercased; a shorter text is one shingle.
    Two documents are linked if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts the other directly linked rows, including duplicates.
    Null texts and texts without words have no shingles and no links. Rows with a null id are dropped, and empty
    input returns no rows. ``block_paths`` bounds the work per task and does not affect the result.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but comparisons are skipped within
    a large group of near-duplicates that is already known to be connected, so that group takes linear time.
    """
    if ngram < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The join needs n-grams of one word or more, and a similarity above 0 and up to 100 percent"
        )
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")

    def run_join() -> DataFrame:
        profiles = stage(_build_shingle_profiles(texts, ngram, percent))
        sets = stage(_deduplicate_sets(profiles, percent))
        ordered = stage(
            _sort_tokens_by_frequency(texts, sets.filter("may_link"), ngram, percent)
        )
        paths = stage(_build_token_paths(ordered))
        path_links = stage(
            _find_links(
                paths,
                _build_prefix_routes(paths, percent, block_paths),
                percent,
                count_links,
            )
        )
        set_components = _components_by_set(
            sets, ordered, _components_by_path(paths, path_links, percent)
        )
        result = profiles.join(set_components, "fingerprint", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
        )
        return result if count_links else result.drop("n_links")

    return stage_result(docs.sparkSession, run_join)


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its component, preserving all columns."""
    components = jaccard_components(docs, ngram, percent, count_links=False)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    key = F.xxhash64("doc_id")
    candidates, unmatched = BloomFilter.of_keys(duplicates, key).split(docs, key)
    return unmatched.union(
        candidates.join(
            duplicates, candidates["doc_id"] == duplicates["doc_id"], "left_anti"
        )
    )


def _shingle_set(ngram: int, share: float = 1.0) -> Column:
    """Return the shingle set's ``size``, ``fingerprint``, and ``tokens`` in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> pa.Array:
        words, text_indices = split_words(pc.ascii_lower(texts))
        hashes, is_complete = window_hashes(words, text_indices, ngram)
        mask = is_complete | (np.diff(text_indices, prepend=-1) > 0)
        hashes_by_text = np.split(
            hashes[mask], np.searchsorted(text_indices[mask], np.arange(1, len(texts)))
        )
        sets = [_sorted_distinct(text_hashes) for text_hashes in hashes_by_text]
        samples = [tokens[: tokens.searchsorted(max_hash, "right")] for tokens in sets]
        return as_struct(
            size=pa.array([len(tokens) for tokens in sets], pa.int64()),
            fingerprint=pa.array(
                [hashlib.sha256(tokens).digest()[:16] for tokens in sets], pa.binary()
            ),
            tokens=as_lists(
                np.concatenate(samples).view(np.int64),
                [len(tokens) for tokens in samples],
            ),
        )

    return map_texts(
        "text", shingle_batch, "size long, fingerprint binary, tokens array<long>"
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_shingle_profiles(texts: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Profile each document's shingle set, sampling slightly more tokens than the threshold allows to be unshared."""
    shingles = _shingle_set(ngram, share=0.05 + 1.5 * (100 - percent) / 100)
    return texts.select("doc_id", shingles.alias("set")).select(
        "doc_id", F.monotonically_increasing_id().alias("set_id"), "set.*"
    )


def _deduplicate_sets(profiles: DataFrame, percent: int) -> DataFrame:
    """Deduplicate non-empty sets. ``may_link`` is false if too many sampled tokens are unique to the set."""
    sets = (
        profiles.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(
            F.min("set_id").alias("set_id"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("tokens").alias("tokens"),
        )
    )
    token_stats = (
        _postings(sets)
        .groupBy("token")
        .agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
    )
    unique_counts = (
        token_stats.filter(F.col("sets") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    sets_with_counts = sets.drop("tokens").join(unique_counts, "set_id", "left")
    return sets_with_counts.withColumn(
        "may_link", max_overlap >= _min_overlap(percent)
    ).drop("private")


def _sort_tokens_by_frequency(
    texts: DataFrame, candidates: DataFrame, ngram: int, percent: int
) -> DataFrame:
    """Sort each candidate's shared ``tokens`` by ascending frequency, dropping candidates with too few to match."""
    key = F.xxhash64("doc_id")
    join_keys = ["doc_id", "fingerprint"]
    candidate_texts, _ = BloomFilter.of_keys(candidates, key).split(texts, key)
    sets = candidate_texts.select("doc_id", _shingle_set(ngram).alias("set")).select(
        "doc_id", "set.*"
    )
    postings = _postings(
        stage(
            sets.dropDuplicates(join_keys)
            .join(candidates, join_keys)
            .select("set_id", "tokens")
        )
    )

    frequencies = stage(postings.groupBy("token").count().filter(F.col("count") > 1))
    tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    shared = (
        postings.join(frequencies, "token")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(tokens.alias("tokens"))
    )
    path_key = F.struct(
        F.xxhash64("size", "tokens").alias("high"),
        F.xxhash64("tokens", "size").alias("low"),
    )
    eligible = shared.join(candidates, "set_id").filter(
        F.size("tokens") >= _min_overlap(percent)
    )
    return eligible.select(
        "set_id", "doc_id", "copies", "size", "tokens", path_key.alias("path_key")
    )


def _build_token_paths(ordered: DataFrame) -> DataFrame:
    paths = ordered.groupBy("path_key", "size").agg(
        F.min("set_id").alias("path_id"),
        F.min("doc_id").alias("doc_id"),
        F.sum("copies").alias("documents"),
        F.first("tokens").alias("tokens"),
    )
    return paths.withColumn("length", F.size("tokens").cast("long"))


def _build_prefix_routes(paths: DataFrame, percent: int, block_paths: int) -> DataFrame:
    """Map each path to its leaders, with the prefix tokens ``owned`` by each and its ``load`` for block sizing."""
    # Tokens unique to a set sort first in the global order, so they already account for part of the prefix.
    prefix = F.slice(
        "tokens", 1, (F.col("length") - _min_overlap(percent) + 1).cast("int")
    )
    load = F.least(
        F.greatest("length", F.lit(BLOCK_TOKENS // block_paths)), F.lit(BLOCK_TOKENS)
    )
    prefixes = paths.select(
        "path_id", load.alias("load"), F.explode(prefix).alias("token")
    )
    token_leaders = prefixes.groupBy("token").agg(
        F.min("path_id").alias("leader"), F.count("*").alias("paths")
    )
    routed = prefixes.join(
        stage(token_leaders.filter(F.col("paths") > 1).drop("paths")), "token"
    )
    return stage(
        routed.groupBy("leader", "path_id", "load").agg(
            F.collect_list("token").alias("owned")
        )
    )


def _find_links(
    paths: DataFrame, routes: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Return ``path_id, doc_id, root, links`` rows with partial link counts. A path is connected to all its roots."""
    loads = routes.groupBy("leader").agg(F.sum("load").alias("crowd_load"))
    skewed_leaders = stage(loads.filter(F.col("crowd_load") > BLOCK_TOKENS))
    skewed_routes = routes.join(skewed_leaders, "leader")
    find_cliques = _find_cliques if count_links else _connected_cores
    cliques = stage(find_cliques(skewed_routes, paths, percent))
    layouts = stage(_block_layouts(skewed_routes.join(cliques, "path_id", "left")))

    assignments = routes.join(layouts, "leader", "left").join(
        cliques, "path_id", "left"
    )
    block_links = _search_block_pairs(assignments, paths, percent)
    members = paths.join(cliques, "path_id")
    totals = stage(
        members.groupBy("clique").agg(
            F.min("doc_id").alias("root"), F.sum("documents").alias("total")
        )
    )
    clique_links = members.join(totals, "clique").withColumn(
        "links", F.col("total") - F.col("documents")
    )
    return block_links.unionByName(clique_links.select(block_links.columns))


def _find_cliques(crowded: DataFrame, paths: DataFrame, percent: int) -> DataFrame:
    """Find paths within half the maximum Jaccard distance of a skewed group's centroid (its majority tokens).

    Each path is assigned only to the ``clique`` of its largest qualifying group, to avoid double-counting links.
    """
    members = crowded.join(paths, "path_id")
    votes = (
        members.withColumn("token", F.explode("tokens"))
        .groupBy("leader", "crowd_load", "token")
        .sum("load")
    )
    majority = votes.filter(2 * F.col("sum(load)") > F.col("crowd_load"))
    centroids = stage(
        majority.groupBy("leader").agg(F.collect_list("token").alias("centre"))
    )
    overlap = F.size(F.array_intersect("tokens", "centre")).cast("long")
    is_close = (300 + percent) * overlap >= (100 + percent) * (
        F.col("size") + F.size("centre")
    )
    close_paths = members.join(centroids, "leader").filter(is_close)
    return close_paths.groupBy("path_id").agg(
        F.max_by("leader", F.struct("crowd_load", "leader")).alias("clique")
    )


def _connected_cores(crowded: DataFrame, paths: DataFrame, percent: int) -> DataFrame:
    """Assign a ``clique`` to paths connected through one randomly sampled block of their largest skewed group.

    Further links within such a core cannot change the components. The full search covers what the sample misses.
    """
    largest_groups = crowded.groupBy("path_id").agg(
        F.max(F.struct("crowd_load", "leader")).alias("crowd")
    )
    leader = F.col("crowd.leader")
    num_blocks = F.ceil(F.col("crowd.crowd_load") / BLOCK_TOKENS)
    is_sampled = F.pmod(F.xxhash64(leader, "path_id"), num_blocks) == 0
    assignments = largest_groups.select(
        "path_id",
        leader.alias("leader"),
        F.lit(None).cast("array<long>").alias("owned"),
        F.when(~is_sampled, leader).alias("clique"),
        leader.alias("inner_clique"),
        num_blocks.alias("inner_blocks"),
        F.lit(1).alias("outer_blocks"),
    )
    links = _search_block_pairs(
        assignments, paths.withColumn("doc_id", F.col("path_id")), percent
    )
    members = connected_components(links.select("path_id", "root")).toDF(
        "path_id", "clique"
    )
    return members.union(
        members.select(F.col("clique").alias("path_id"), "clique").distinct()
    )


def _block_layouts(crowded: DataFrame) -> DataFrame:
    """Return each skewed group's largest clique and the block counts for the paths inside and outside it."""
    clique_loads = crowded.groupBy("leader", "crowd_load", "clique").agg(
        F.sum("load").alias("load")
    )
    largest = F.max(F.when(F.col("clique").isNotNull(), F.struct("load", "clique")))
    inner_load = F.coalesce(largest["load"], F.lit(0))
    return clique_loads.groupBy("leader", "crowd_load").agg(
        largest["clique"].alias("inner_clique"),
        F.ceil(inner_load / BLOCK_TOKENS).alias("inner_blocks"),
        F.ceil((F.col("crowd_load") - inner_load) / BLOCK_TOKENS).alias("outer_blocks"),
    )


def _search_block_pairs(
    assignments: DataFrame, paths: DataFrame, percent: int
) -> DataFrame:
    """Search each block pair with a prefix tree. Non-skewed leaders have one block; null ``owned`` means all tokens."""
    is_inner = F.col("clique") == F.col("inner_clique")
    salt = F.xxhash64("path_id")
    inner = F.coalesce("inner_blocks", F.lit(0))
    outer = F.coalesce("outer_blocks", F.lit(1))
    replicated_paths = (
        assignments.withColumn(
            "block",
            F.when(is_inner, outer + F.pmod(salt, inner)).otherwise(
                F.pmod(salt, outer)
            ),
        )
        .withColumn("partners", F.when(is_inner, outer).otherwise(outer + inner))
        .filter(F.col("partners") > 0)
        .select("path_id", "leader", "owned", "clique", "block", "partners")
        .fillna({"clique": _NO_CLIQUE})
        .join(
            paths.select("path_id", "doc_id", "size", "documents", "tokens"), "path_id"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, percent)

    id_type = paths.schema["doc_id"].dataType.simpleString()
    schema = f"path_id long, doc_id {id_type}, root {id_type}, links long"
    return replicated_paths.groupBy("leader", "low", "high").applyInArrow(
        search, schema
    )


def _search_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Join one block pair, returning each linked path's local ``root`` and its link count outside its clique."""
    tokens = [row.values.to_numpy() for row in cell["tokens"]]
    sizes, doc_counts, doc_ids = (
        cell[name].to_numpy() for name in ("size", "documents", "doc_id")
    )
    blocks = cell["block"].to_numpy()
    cliques = cell["clique"].to_numpy()
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    links = np.zeros(len(cell), np.int64)
    roots = doc_ids.copy()

    if len(left) and len(right):
        indexed, probes = (
            OrderedSets([tokens[row] for row in side], sizes[side])
            for side in (left, right)
        )
        owned_tokens = (
            cell["tokens" if cell["owned"].null_count else "owned"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        for left_index, matches in similar_sets(indexed, probes, owned_tokens, percent):
            row, neighbours = (
                left[left_index],
                right[matches[matches > left_index] if low == high else matches],
            )
            if cliques[row] != _NO_CLIQUE:
                neighbours = neighbours[cliques[neighbours] != cliques[row]]
            links[row] += doc_counts[neighbours].sum()
            links[neighbours] += doc_counts[row]
            if (roots[neighbours] != roots[row]).any():
                roots_to_merge = np.append(roots[neighbours], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"path_id": cell["path_id"], "doc_id": doc_ids, "root": roots, "links": links}
    ).filter(links > 0)


def _components_by_path(
    paths: DataFrame, path_links: DataFrame, percent: int
) -> DataFrame:
    """Return each path's component, its link count to other paths, and whether its own sets are pairwise similar."""
    link_counts = path_links.groupBy("path_id").agg(F.sum("links").alias("outer_links"))
    components = connected_components(
        path_links.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    joined = paths.join(link_counts, "path_id", "left").join(
        components, "doc_id", "left"
    )
    return joined.select(
        "path_key",
        "documents",
        F.coalesce("outer_links", F.lit(0)).alias("outer_links"),
        F.coalesce("component", "doc_id").alias("component"),
        (
            100 * F.col("length") >= percent * (2 * F.col("size") - F.col("length"))
        ).alias("is_clique"),
    )


def _components_by_set(
    sets: DataFrame, ordered: DataFrame, path_components: DataFrame
) -> DataFrame:
    linked_paths = path_components.filter(
        F.col("is_clique") | (F.col("outer_links") > 0)
    )
    linked_sets = ordered.select("set_id", "path_key").join(linked_paths, "path_key")
    inner_links = (
        F.when(F.col("is_clique"), F.col("documents")).otherwise(F.col("copies")) - 1
    )
    return sets.join(linked_sets, "set_id", "left").select(
        "fingerprint",
        F.coalesce("component", "doc_id").alias("component"),
        (inner_links + F.coalesce("outer_links", F.lit(0))).alias("links"),
    )


def _postings(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", F.explode("tokens").alias("token"))


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of tokens a set must share with another to reach the similarity threshold."""
    return F.expr(f"(size * {percent} + 99) div 100")
