"""Near-duplicate document detection using MinHash LSH with tensored banding.

Documents with identical shingle sets are collapsed into one node. Nodes that share a bucket in any
table are candidates, and an edge is added only after comparing their full sets. The result matches
an all-pairs comparison within each bucket, without ever expanding a bucket into all its pairs:

1. Compare each node with the first node of each of its buckets. This connects a near-duplicate
   cluster of any size with a few comparisons per member.
2. If a bucket still spans multiple components, compare the nodes outside its largest component
   with the rest, in tiles of bounded size. An exact similarity bound prunes most pairs, and each
   node emits its top candidates, up to a limit (`allowance`).
3. Retry with a higher limit for nodes that have deferred candidates in a component they are not
   yet connected to, until no such nodes remain.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.llm.arrays import Ragged, group_offsets, concat_ranges
from platewatch.llm.frames import (
    SKEW_THRESHOLD,
    TEXT_KEY_COLUMNS,
    Batches,
    Columns,
    broadcast_if_small,
    split_batches_by_bytes,
    join_counted,
    map_batches,
    columns_to_numpy,
    text_bytes,
    text_key,
    rebatch_by_key,
)
from platewatch.llm.minhash import (
    Banding,
    is_similar,
    parity_bitmap,
    shingle_sets,
    similarity_bounds,
)
from platewatch.operators.graphs import connected_components
from platewatch.operators.skew import find_skewed_keys, fits_broadcast, salted_join
from platewatch.scratch import (
    drops_intermediates,
    materialize,
    materialize_narrow,
    get_narrow_file_count,
)

# Target number of nodes per block. A tile is a pair of blocks.
_BLOCK_NODES = 200

# Minimum fraction of a component in one bucket to treat it as a dense cluster rather than a chain.
_TIGHT_SHARE = 1 / 512

_FIRST_ALLOWANCE = 16
_CANDIDATE_LIMIT_GROWTH = 16

# Sentinel root for components in which all of a node's candidates were deferred.
_UNVISITED = -1

_PAIR_COLUMNS = ["node", "other"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Documents are connected if the Jaccard similarity of their word shingles is at least
    `min_percent`. `component_id` is the smallest id in the connected component, and the document
    with that id is kept. The false negative rate for a pair is `banding.miss_probability`.

    Text that is null or has no words has no shingles or edges. Every input row produces an output
    row, and duplicate rows get the same result. Documents with null ids can be connected, but
    `component_id` is null only if the group has no other id. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, min_percent, banding)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: Banding = Banding(),
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, preserving the input columns."""
    grouped = _assign_duplicate_groups(docs, shingle_words, min_percent, banding)
    key_counts = grouped.groupBy(*TEXT_KEY_COLUMNS, "leads").count()
    is_canonical = F.col("leads")
    duplicate_keys = materialize_narrow(
        key_counts.where(~is_canonical | (F.col("count") > 1)).drop("count")
    )

    rows = docs.select(*text_key(), F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), TEXT_KEY_COLUMNS, "left_anti"
    ).select("row")
    tied_keys = duplicate_keys.where(is_canonical)
    if not tied_keys.isEmpty():
        rank = F.row_number().over(
            Window.partitionBy(*TEXT_KEY_COLUMNS).orderBy(F.col("row").cast("string"))
        )
        ranked = rows.join(broadcast_if_small(tied_keys), TEXT_KEY_COLUMNS).withColumn(
            "rank", rank
        )
        deduplicated = deduplicated.union(
            ranked.where(F.col("rank") == 1).select("row")
        )
    return deduplicated.select("row.*")


@drops_intermediates
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, min_percent: int, banding: Banding
) -> DataFrame:
    """Return each row's key, `doc_id`, `n_shingles`, `component_id` and canonical flag `leads`."""
    texts = docs.select(F.col("doc_id").cast("long"), *text_key(), text_bytes())
    schema = "doc_id long, id long, check int, n_shingles long, digest binary, halves array<long>"
    signatures = materialize(
        map_batches(texts, schema, partial(_compute_signatures, shingle_words, banding))
    )

    has_shingles = F.col("n_shingles") > 0
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), *TEXT_KEY_COLUMNS)
    count = F.count("*").alias("count")
    nodes = materialize(
        signatures.where(has_shingles)
        .groupBy("digest")
        .agg(count, F.min(doc_key).alias("leader"), F.first("halves").alias("halves"))
        .repartition(get_narrow_file_count(docs.sparkSession))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _bucket_members(nodes)
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidates = materialize_narrow(
        candidates.select("node", "leader.id", "leader.check")
    )
    candidate_texts = (
        texts.join(broadcast_if_small(candidates), TEXT_KEY_COLUMNS)
        .select(*TEXT_KEY_COLUMNS, "node", "text")
        .distinct()
    )
    schema = "node long, size long, shingles binary, bitmap binary"
    sets = materialize(
        map_batches(
            candidate_texts, schema, partial(_compute_shingle_features, shingle_words)
        )
    )

    clustered = _with_roots(
        nodes.drop("halves"), _cluster_similar_nodes(members, sets, min_percent)
    )
    canonical_by_root = clustered.groupBy("root").agg(
        F.min("leader").alias("leader"), count
    )
    digest_lookup = clustered.select("root", "digest", F.col("count").alias("copies"))
    digest_lookup = join_counted(
        digest_lookup, materialize_narrow(canonical_by_root), "root"
    )
    digest_lookup = materialize_narrow(
        digest_lookup.select("digest", "leader", F.col("copies").alias("count"))
    )

    rows = signatures.select("doc_id", *TEXT_KEY_COLUMNS, "n_shingles", "digest")
    rows = join_counted(rows.where(has_shingles), digest_lookup, "digest").unionByName(
        rows.where(~has_shingles).withColumn("leader", doc_key),
        allowMissingColumns=True,
    )
    component_id = F.when(~F.col("leader.unnamed"), F.col("leader.id"))
    group_columns = {"component_id": component_id, "leads": F.col("leader") == doc_key}
    return rows.withColumns(group_columns).select(
        "doc_id", *TEXT_KEY_COLUMNS, "n_shingles", *group_columns
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` in each multi-node `bucket`, with its `count` and `first` node.

    A half-key unique to one node can't be part of a shared key, so most keys are never generated.
    Buckets with identical members are deduplicated, since near-duplicates collide in most tables.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = materialize_narrow(
        half_keys.groupBy("half").count().where(F.col("count") > 1)
    )
    aggregations = [
        F.collect_list(F.when(F.pmod("half", 2) == side, F.col("half"))).alias(name)
        for side, name in enumerate(["lefts", "rights"])
    ]
    half_keys_by_node = (
        join_counted(half_keys, shared_half_keys, "half")
        .groupBy("node")
        .agg(*aggregations)
    )
    keys = (
        materialize_narrow(half_keys_by_node)
        .select("node", F.explode("lefts").alias("left"), "rights")
        .select("node", "left", F.explode("rights").alias("right"))
        .select("node", F.xxhash64("left", "right").alias("key"))
    )
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("count"),
        F.min("node").alias("first"),
        F.xxhash64(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias("bucket"),
    )
    buckets = buckets.where(F.col("count") > 1).groupBy("bucket", "first", "count")
    buckets = materialize_narrow(buckets.agg(F.min("key").alias("key")))
    return materialize_narrow(join_counted(keys, buckets, "key").drop("key"))


def _cluster_similar_nodes(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return each connected `node` with the `root` of its component."""
    star_pairs = members.where(F.col("node") != F.col("first")).select("node", "first")
    roots = _find_components(
        _verify_candidate_pairs(star_pairs.toDF(*_PAIR_COLUMNS), sets, min_percent)
    )

    groups = _build_comparison_groups(members.where("count > 2"), roots)
    allowance = _FIRST_ALLOWANCE
    while not groups.isEmpty():
        candidates = materialize_narrow(
            _generate_candidate_pairs(groups, sets, min_percent, allowance)
        )
        edges = materialize_narrow(
            _verify_candidate_pairs(candidates.select(_PAIR_COLUMNS), sets, min_percent)
        )
        if not edges.isEmpty():
            roots = _find_components(
                edges.union(roots.where(F.col("node") != F.col("root")))
            )
        # Deferred candidates can be skipped once the node is connected to their component.
        pending = candidates.dropna(subset="held_back")
        resolved = pending.where(F.col("held_back") != _UNVISITED).join(
            edges, _PAIR_COLUMNS, "left_semi"
        )
        pending = materialize_narrow(
            pending.join(resolved, ["node", "held_back"], "left_anti")
        )
        if pending.isEmpty():
            break
        groups = _filter_pending_groups(groups, pending, roots)
        allowance = allowance * _CANDIDATE_LIMIT_GROWTH
    return roots


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.toDF("source", "target"), SKEW_THRESHOLD).toDF(
        "node", "root"
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct (`node`, `other`) pairs whose exact similarity meets `min_percent`."""

    def filter_similar_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            pair_sets = (
                Ragged.from_binary(batch[f"{end}_set"], np.uint64)
                for end in _PAIR_COLUMNS
            )
            is_match = [
                is_similar(left, right, min_percent) for left, right in zip(*pair_sets)
            ]
            yield batch.select(_PAIR_COLUMNS).filter(
                pa.array(is_match, pa.bool_())
            ).columns

    pairs = materialize_narrow(pairs.distinct())
    left_sets, right_sets = (
        sets.select("node", "shingles").toDF(end, f"{end}_set") for end in _PAIR_COLUMNS
    )
    if fits_broadcast(pairs):
        # Broadcast the pairs so that only the sets being compared are shuffled.
        joined = left_sets.join(F.broadcast(pairs), "node")
        right_sets = right_sets.join(F.broadcast(pairs), "other", "left_semi")
    else:
        joined = salted_join(
            pairs, left_sets, "node", find_skewed_keys(pairs, "node", SKEW_THRESHOLD)
        )
    joined = salted_join(
        joined, right_sets, "other", find_skewed_keys(pairs, "other", SKEW_THRESHOLD)
    )
    return map_batches(joined, "node long, other long", filter_similar_pairs)


def _build_comparison_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build comparison groups, keyed by `meeting`, for buckets that span multiple components.

    A bucket's core is its largest component. If a group has core nodes (flagged `inside`), the
    other nodes are compared with them; otherwise, they are compared with each other. A dense
    cluster is the core of a bucket in nearly every table, so those buckets share one group to
    shuffle the cluster only once.
    """
    clustered = _with_roots(members.select("bucket", "node"), roots)
    core_size = F.col("core.size")
    bucket_components = clustered.groupBy("bucket", "root").agg(
        F.count("*").alias("size")
    )
    buckets = bucket_components.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.sum("size").alias("nodes"),
        F.max(F.struct("size", "root")).alias("core"),
    )
    buckets = buckets.where(F.col("parts") > 1).withColumn("root", F.col("core.root"))
    component_sizes = materialize_narrow(roots.groupBy("root").count())
    is_dense = core_size >= _TIGHT_SHARE * F.col("count")
    core_group_id = F.when(is_dense, F.xxhash64("root")).otherwise(
        F.xxhash64("bucket", "root")
    )
    buckets = join_counted(buckets, component_sizes, "root", "left").select(
        "bucket",
        "parts",
        F.col("nodes").alias("count"),
        F.when(core_size > 1, F.struct("root", core_group_id.alias("meeting"))).alias(
            "core"
        ),
    )

    in_core = F.col("root").eqNullSafe(F.col("core.root"))
    needs_self_join = ~in_core & (F.col("core").isNull() | (F.col("parts") > 2))
    group_ids = F.array_compact(
        F.array("core.meeting", F.when(needs_self_join, F.col("bucket")))
    )
    return materialize_narrow(
        join_counted(clustered, materialize_narrow(buckets), "bucket")
        .select(
            F.explode(group_ids).alias("meeting"),
            "node",
            "root",
            in_core.alias("inside"),
        )
        .distinct()
    )


def _filter_pending_groups(
    groups: DataFrame, pending: DataFrame, roots: DataFrame
) -> DataFrame:
    """Keep the comparison groups that have pending nodes, using only those nodes as probes."""
    probes = pending.select("meeting", "node", F.lit(False).alias("inside"))
    group_sizes = materialize_narrow(
        groups.groupBy("meeting").count().join(probes, "meeting", "semi")
    )
    candidates = join_counted(groups, group_sizes, "meeting").select(
        "meeting", "node", F.lit(True)
    )
    return materialize_narrow(_with_roots(probes.union(candidates).distinct(), roots))


def _generate_candidate_pairs(
    groups: DataFrame, sets: DataFrame, min_percent: int, allowance: int
) -> DataFrame:
    """Generate candidate pairs that may connect two components.

    If `node` has deferred candidates, `held_back` holds their root and `meeting` their group id.
    Each group is split into blocks, non-core blocks first, and a tile is a pair of blocks.
    """
    in_core = F.col("inside")
    node_hash = F.hash("node")
    block = F.col("block")
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    block_counts = groups.groupBy("meeting").agg(
        F.count("*").alias("count"),
        F.ceil(F.count_if(~in_core) / _BLOCK_NODES).alias("outer"),
        F.ceil(F.count_if(in_core) / _BLOCK_NODES).alias("inner"),
    )
    assigned_block = F.when(
        in_core, num_outer + F.pmod(node_hash, num_inner)
    ).otherwise(F.pmod(node_hash, num_outer))
    paired_blocks = F.when(
        ~in_core & (num_inner > 0), F.sequence(num_outer, num_outer + num_inner - 1)
    )
    paired_blocks = paired_blocks.otherwise(F.sequence(F.lit(0), num_outer - 1))
    tile_id = F.xxhash64(
        "meeting", F.least(block, "partner"), F.greatest(block, "partner")
    )
    tiles = (
        join_counted(groups, materialize_narrow(block_counts), "meeting")
        .join(sets.select("node", "size", "bitmap"), "node")
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"tile": tile_id, "side": F.signum(block - F.col("partner")).cast("int")}
        )
        .select("tile", "side", "meeting", "node", "root", "size", "bitmap")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
    )
    schema = "node long, other long, held_back long, meeting long"
    return map_batches(
        tiles, schema, partial(_find_tile_candidates, min_percent, allowance)
    ).distinct()


def _compute_signatures(
    shingle_words: int, banding: Banding, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        sets = shingle_sets(Ragged.from_binary(batch["text"]), shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        key_columns = batch.select(["doc_id", *TEXT_KEY_COLUMNS]).columns
        yield *key_columns, sets.lengths, digests, banding.half_keys(sets).to_list()


def _compute_shingle_features(
    shingle_words: int, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        sets = shingle_sets(Ragged.from_binary(batch["text"]), shingle_words)
        yield batch["node"], sets.lengths, sets.to_binary(), list(
            map(parity_bitmap, sets)
        )


def _find_tile_candidates(
    min_percent: int, allowance: int, batches: Batches
) -> Iterator[Columns]:
    """Yield each tile's candidate pairs. Side -1 probes side 1; side 0 is a self-joined block."""
    for batch, tile_offsets in rebatch_by_key(batches, "tile", "bitmap"):
        bitmaps = list(Ragged.from_binary(batch["bitmap"], np.uint64))
        (sides, roots, sizes), tile_results = (
            columns_to_numpy(batch, "side", "root", "size"),
            [],
        )
        for start, stop in pairwise(tile_offsets.tolist()):
            tile_sides = sides[start:stop]
            tile_roots = roots[start:stop]
            num_probes = np.count_nonzero(tile_sides <= 0)
            bounds = similarity_bounds(
                bitmaps[start:stop], sizes[start:stop], num_probes
            )
            is_candidate = (100 * bounds >= min_percent - 1e-9) & (
                tile_roots[:num_probes, None] != tile_roots
            )
            probe_idx, candidate_idx = np.nonzero(
                np.triu(is_candidate & (tile_sides >= 0), 1)
            )
            pairs = (
                probe_idx + start,
                candidate_idx + start,
                bounds[probe_idx, candidate_idx],
            )
            tile_results.append(_select_top_candidates(*pairs, roots, allowance))

        probe_idx, candidate_idx, deferred_roots, is_done = (
            np.concatenate(parts) for parts in zip(*tile_results)
        )
        nodes, group_ids = columns_to_numpy(batch, "node", "meeting")
        deferred_columns = (
            pa.array(values, mask=is_done)
            for values in (deferred_roots, group_ids[probe_idx])
        )
        yield nodes[probe_idx], nodes[candidate_idx], *deferred_columns


def _select_top_candidates(
    probe_idx: np.ndarray,
    candidate_idx: np.ndarray,
    bounds: np.ndarray,
    roots: np.ndarray,
    allowance: int,
) -> Columns:
    """Select each probe's top `allowance` candidates, round-robin across components.

    Returns the probe and candidate row indices, the root to record if candidates were deferred,
    and a mask that is true where none were.
    """
    candidate_idx = candidate_idx[
        np.lexsort((-bounds, roots[candidate_idx], probe_idx))
    ]
    group_sizes = np.diff(group_offsets(probe_idx, roots[candidate_idx]))
    rank = concat_ranges(0, group_sizes)
    group_idx = np.repeat(np.arange(len(group_sizes)), group_sizes)
    selected = np.empty(len(probe_idx), bool)
    selected[np.lexsort((rank, probe_idx))] = (
        concat_ranges(0, np.bincount(probe_idx)) < allowance
    )

    has_unvisited = np.bincount(probe_idx, ~selected & (rank == 0))[probe_idx] > 0
    has_deferred = has_unvisited | (np.bincount(group_idx, ~selected)[group_idx] > 0)
    deferred_roots = np.where(has_unvisited, _UNVISITED, roots[candidate_idx])
    return (
        probe_idx[selected],
        candidate_idx[selected],
        deferred_roots[selected],
        ~has_deferred[selected],
    )
