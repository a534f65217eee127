"""Near-duplicate document clustering using locality-sensitive hashing (LSH) on banded DartMinHash signatures.

Identical texts map to one node. Two nodes are connected by an edge if they share an LSH bucket and their exact
similarity meets the threshold, and each connected component is a cluster (class). Finding the components takes only a
small subset of the edges, so clusters are merged in three steps instead of enumerating all pairs in a bucket:

1. Compare each text with the most frequent leader of its buckets. This resolves even a very large cluster of
   duplicates with one comparison per member.
2. In buckets that still contain multiple clusters, screen the nodes outside the largest cluster against all bucket
   members, in tiles of bounded size, using a similarity bound with no false negatives. Verify each of those nodes
   against its best candidate.
3. Repeat the screening on the merged clusters and verify every remaining candidate pair.

Texts and documents are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripweave.functions.columns import get_unused_column_name
from tripweave.llm.columns import make_text_udf, with_struct_fields
from tripweave.llm.components import (
    connected_components,
    relabel_nodes,
    find_forest_roots,
    checkpoint_and_count,
)
from tripweave.llm.shingle_sets import (
    TileMember,
    buckets,
    parity_bitmaps,
    iter_candidate_pairs,
    similarities,
)
from tripweave.operators.key_filter import split_by_keys
from tripweave.operators.lookups import Lookup
from tripweave.operators.skew import with_shuffle_hint, skew_join
from tripweave.session import checkpointed

# DartMinHash allocates several per-word arrays. Small slices let NumPy reuse their memory instead of mapping new pages.
SKETCH_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    With 25 bands of 5 rows, a pair with similarity 0.8 shares a bucket with probability 0.99995. `tile_size` is the
    approximate number of texts on each side of a screening tile and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tile_size: int = 512


def _row_key() -> Column:
    return xxhash64("doc_id", isnull("doc_id"), "text")


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the nodes that share a bucket with another node, with their `text`, bitmap and shared `buckets`.

    A node's `centrality` is the total size of its shared buckets.
    """
    nodes = sketches.groupBy("node").agg(
        F.min("row_key").alias("row_key"), first("buckets").alias("buckets")
    )
    entries = nodes.select("row_key", explode("buckets").alias("bucket"))
    shared_buckets = checkpointed(
        skew_join(
            entries,
            with_shuffle_hint(entries.groupBy("bucket").count().filter("count > 1")),
            ["bucket"],
        )
        .groupBy("row_key")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    candidate_docs, _ = split_by_keys(
        docs.select(_row_key().alias("row_key"), "text"), shared_buckets, ["row_key"]
    )
    texts = skew_join(candidate_docs, with_shuffle_hint(shared_buckets), ["row_key"])
    texts = (
        texts.dropDuplicates(["row_key"])
        .withColumn("node", xxhash64("text"))
        .drop("row_key")
    )
    bitmap_fn = partial(parity_bitmaps, width=settings.shingle_words)
    return checkpoint_and_count(
        with_struct_fields(
            texts,
            make_text_udf("weight bigint, bitmap binary", lambda: bitmap_fn)("text"),
        )
    )[0]


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each `node` with a `partner`, the most frequent leader of its buckets other than itself.

    A bucket's leader is the node with the highest centrality. The resulting graph is acyclic.
    """
    members = candidates.select(
        "node", "centrality", explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("leader")
    )
    votes = skew_join(members, with_shuffle_hint(leaders), ["bucket"]).filter(
        "node != leader.node"
    )
    vote_counts = votes.groupBy("node", "leader").count()
    return vote_counts.groupBy("node").agg(
        F.max(struct("count", "leader"))["leader"]["node"].alias("partner")
    )


def _assign_tiles(members: DataFrame, size: int) -> DataFrame:
    """Partition each bucket that contains multiple clusters into a grid of tiles.

    Nodes outside the largest cluster are hashed to rows as probes, and all members are hashed to columns as targets.
    """
    entries = members.select("node", "group", explode("buckets").alias("bucket"))
    largest = F.max(struct("count", "group"))
    total = F.sum("count")
    grids = (
        entries.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            largest["group"].alias("largest"),
            ceil((total - largest["count"]) / size).alias("rows"),
            ceil(total / size).alias("columns"),
        )
        .filter("rows > 0")
    )
    row, column = (
        pmod(xxhash64("node", lit(axis)), axis) for axis in ("rows", "columns")
    )
    n_columns = col("columns")
    not_in_largest = col("group") != col("largest")
    target_tiles = sequence(column, col("rows") * n_columns - 1, n_columns)
    probe_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    grid_entries = skew_join(entries, with_shuffle_hint(grids), ["bucket"])
    return (
        skew_join(
            grid_entries,
            with_shuffle_hint(members.select("node", "weight", "bitmap")),
            ["node"],
        )
        .withColumn(
            "tile",
            explode(
                when(not_in_largest, array_union(target_tiles, probe_tiles)).otherwise(
                    target_tiles
                )
            ),
        )
        .withColumns(
            {
                "is_outsider": not_in_largest,
                "is_probe": not_in_largest & (floor(col("tile") / n_columns) == row),
                "is_target": col("tile") % n_columns == column,
            }
        )
    )


def _screen_candidate_pairs(
    members: DataFrame, settings: NearDuplicateSettings, nearest_only: bool
) -> DataFrame:
    """Return (`node`, `partner`) pairs from different clusters that share a bucket and may meet the threshold."""

    def screen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, tile in groupby(rows, key=lambda row: row[:2]):
            if edges := list(
                iter_candidate_pairs(
                    [TileMember(*row[2:]) for row in tile],
                    settings.threshold,
                    nearest_only,
                )
            ):
                yield pa.record_batch(
                    list(map(pa.array, zip(*edges))), ["node", "partner", "bound"]
                )

    tiles = _assign_tiles(members, settings.tile_size).select(
        "bucket", "tile", *TileMember._fields
    )
    partitioned = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    pairs = partitioned.mapInArrow(
        screen_partition, "node bigint, partner bigint, bound double"
    )
    if nearest_only:
        return pairs.groupBy("node").agg(
            F.max(struct("bound", "partner"))["partner"].alias("partner")
        )
    return (
        pairs.select(least("node", "partner"), greatest("node", "partner"))
        .distinct()
        .toDF("node", "partner")
    )


def _links(
    pairs: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the pairs whose exact similarity meets the threshold."""
    for side in ("node", "partner"):
        pairs = skew_join(
            pairs,
            with_shuffle_hint(
                candidates.select("node", "text").toDF(side, f"{side}_text")
            ),
            [side],
        )
    similarity_udf = make_text_udf(
        "similarity double", lambda: partial(similarities, width=settings.shingle_words)
    )
    scored_pairs = with_struct_fields(
        pairs, similarity_udf("node_text", "partner_text")
    )
    return scored_pairs.filter(col("similarity") >= settings.threshold).select(
        "node", "partner"
    )


def _cluster_candidates(
    candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign each candidate `node` to a cluster (`group`) using the three steps in the module docstring."""
    members = candidates.drop("text", "centrality").withColumn("group", col("node"))
    roots = find_forest_roots(
        _links(_pair_with_bucket_leaders(candidates), candidates, settings)
    )
    members, _ = checkpoint_and_count(relabel_nodes(members, "group", roots))
    for nearest_only in (True, False):
        pairs, n_pairs = checkpoint_and_count(
            _screen_candidate_pairs(members, settings, nearest_only)
        )
        if not n_pairs:
            break
        roots = connected_components(
            _map_edges_to_groups(_links(pairs, candidates, settings), members)
        )
        members, _ = checkpoint_and_count(relabel_nodes(members, "group", roots))
    return members.select("node", "group")


def _map_edges_to_groups(edges: DataFrame, members: DataFrame) -> DataFrame:
    groups = members.select("node", "group")
    return relabel_nodes(relabel_nodes(edges, "node", groups), "partner", groups)


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near-duplicates and return each input row's `doc_id`, `class_id`, `class_size` and `is_representative`.

    `class_id` is the ID of the cluster's representative, the document with the smallest ID (nulls last). Ties between
    texts with the same ID are broken by the smallest `row_key`, a hash of the ID and text. Duplicate rows get
    identical results.

    Shingles are built over the full text, tokenized on whitespace with ASCII lowercasing. A text shorter than the
    shingle width is treated as a single shingle, so null, empty and blank texts form one cluster. Other columns are
    ignored, and empty input produces empty output.
    """
    lsh_params = {
        "width": settings.shingle_words,
        "bands": settings.bands,
        "band_rows": settings.band_rows,
    }
    sketch_udf = make_text_udf(
        "buckets array<bigint>",
        lambda: partial(buckets, **lsh_params),
        SKETCH_SLICE_BYTES,
    )
    keyed_docs = docs.select(
        "doc_id", "text", _row_key().alias("row_key"), xxhash64("text").alias("node")
    )
    sketches = checkpointed(
        with_struct_fields(keyed_docs, sketch_udf("text")).drop("text")
    )

    groups = _cluster_candidates(_find_candidates(docs, sketches, settings), settings)
    clustered = relabel_nodes(
        sketches.select("doc_id", "row_key", col("node").alias("group")),
        "group",
        groups,
    )
    representative = F.min(
        struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key")
    )
    clusters = clustered.groupBy("group").agg(
        representative.alias("first"), count("*").alias("class_size")
    )
    return skew_join(clustered, with_shuffle_hint(clusters), ["group"]).selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "row_key = first.row_key AS is_representative",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate `docs` to exactly one representative row per `near_duplicate_classes` cluster, with all columns."""
    key = get_unused_column_name(docs, "row_key")
    duplicates = (
        near_duplicate_classes(docs, settings)
        .filter("class_size > 1")
        .withColumnRenamed("row_key", key)
    )
    drop_keys = checkpointed(
        duplicates.groupBy(key, "is_representative")
        .count()
        .filter("count > 1 OR NOT is_representative")
    )
    keyed_docs = docs.withColumn(key, _row_key())
    deduped = Lookup(drop_keys.select(key), [key]).join_to(keyed_docs, "anti", key)
    restore_keys = drop_keys.filter("is_representative").select(key)
    if not restore_keys.isEmpty():
        deduped = deduped.unionByName(
            Lookup(restore_keys, [key])
            .join_to(keyed_docs, "semi", key)
            .dropDuplicates([key])
        )
    return deduped.drop(key)
