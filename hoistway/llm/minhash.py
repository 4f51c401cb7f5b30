"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

No step materializes document pairs:

1. Documents with identical shingle sets are collapsed into one, regardless of their number.
2. The remaining documents are hashed into buckets, one per signature band. Buckets with the same
   minimum id, their *leader*, are merged into one group, so each text is shuffled only a few times
   rather than once per band.
3. Each group is split into blocks of bounded size, with the leader replicated to every block. A
   task verifies a block on the full shingle sets and returns a spanning forest of its edges.
4. Edges across the blocks of an oversized group are found exactly with prefix filtering. Its
   documents are re-bucketed by their rarest shingles, at least one of which is shared by any pair
   that meets the threshold. Groups that are still oversized are compared block against block,
   skipping documents that are already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from hoistway.arrays import from_matrix
from hoistway.functions.names import column
from hoistway.llm.components import EDGE_SCHEMA, connected_components
from hoistway.llm.rows import content_hash, pack_row, unpack_row
from hoistway.llm.shingles import CirculantMinHash, merge_similar_roots, shingle_sets
from hoistway.llm.tasks import map_column, cache_per_worker, iter_slices, text_or_empty
from hoistway.operators.skew import detect_hot_keys
from hoistway.storage import checkpoint

_MASK_BITS = 64

# Assigns a member to a block. Including the leader varies the assignment across its groups.
_MEMBER_HASH_EXPR = "xxhash64(leader, id)"


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents by the Jaccard similarity of their `width`-word shingles.

    Two documents match if their similarity is at least `threshold`. Banding misses a pair of
    similarity s with probability (1 - s ** band_rows) ** bands. With the defaults that is 3e-6 at
    0.8 and 7e-9 at 0.85. A block holds about `block_documents` documents or `block_shingles`
    shingles, whichever is reached first; neither changes the result.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    block_documents: int = 1 << 10
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_classes(
    df: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, n_shingles, component_id and kept per input row.

    `component_id` is the minimum id in the document's connected component, and `kept` is true if
    that is its own id. Texts are compared in full, without truncation. A null, empty or blank text
    has no shingles and no matches. A row with a null id has no matches and is kept. Rows that share
    an id are treated as one document with the union of their matches. Other columns are ignored.
    """
    texts = df.select(
        column(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    sketches = checkpoint(_compute_sketches(texts, settings))
    valid_sketches = sketches.filter("id IS NOT NULL AND size > 0")
    unique_sketches = checkpoint(
        valid_sketches.groupBy("fingerprint", "size").agg(
            F.min("id").alias("id"), first("buckets").alias("buckets")
        )
    )
    canonical_ids = unique_sketches.select("fingerprint", col("id").alias("root"))
    exact_edges = valid_sketches.join(canonical_ids, "fingerprint").select("id", "root")

    postings = unique_sketches.select("id", "size", explode("buckets").alias("bucket"))
    members = _build_candidate_groups(postings, settings)
    candidates = checkpoint(
        texts.join(members.select("id").distinct(), "id", "semi").distinct()
    )
    roots = connected_components(
        exact_edges.union(_links(_blocks(members), candidates, settings))
    )

    oversized_member_ids = members.filter("n_blocks > 1").select("id").distinct()
    if not oversized_member_ids.isEmpty():
        texts_to_regroup = candidates.join(oversized_member_ids, "id", "semi")
        regrouped = _build_candidate_groups(
            _rarest_shingles(texts_to_regroup, settings), settings
        )
        edges = _links(_block_pairs(regrouped, roots), candidates, settings)
        roots = connected_components(roots.union(edges))

    return sketches.join(roots, "id", "left").select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("root", "id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    df: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` marks as kept, with all their columns.

    Rows are also deduplicated by id. All rows with a null id are retained.
    """
    clusters = near_duplicate_classes(df, settings, key, text).toDF(
        "id", "size", "root", "kept"
    )
    packed = pack_row(df, id=column(key).cast("bigint"), tie=content_hash(df))
    row_num = row_number().over(Window.partitionBy("id").orderBy("tie"))
    unique_by_id = (
        packed.filter("id IS NOT NULL").withColumn("copy", row_num).filter("copy = 1")
    )
    deduplicated = unique_by_id.join(clusters.filter("NOT kept"), "id", "anti")
    return unpack_row(deduplicated).unionByName(df.filter(column(key).isNull()))


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    build_minhash = partial(
        CirculantMinHash, bands=settings.bands, band_rows=settings.band_rows
    )
    get_minhash = cache_per_worker(texts.sparkSession, build_minhash, settings.seed)
    sketch_type = pa.struct(
        {
            "size": pa.int64(),
            "fingerprint": pa.binary(),
            "buckets": pa.list_(pa.int64()),
        }
    )

    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        sets = list(shingle_sets(batch, settings.width))
        sizes = [len(shingles) for shingles in sets]
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        buckets = from_matrix(get_minhash().band_keys(sets))
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, buckets], fields=list(sketch_type)
        )

    sketches = texts.select(
        "id", map_column(col("text"), sketch_batch, sketch_type).alias("sketch")
    )
    return sketches.select("id", "sketch.*")


def _build_candidate_groups(
    postings: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Group (id, size, bucket) postings into member rows: leader, id, mask, load and n_blocks.

    Two members that share a bucket share a bit of `mask`. `load` is the fraction of a block's
    capacity that a member uses. Aggregates are checkpointed before they are joined back, since
    adaptive query execution only splits a skewed key in a join of plain tables.
    """
    load = greatest(
        F.max("size") / settings.block_shingles, lit(1 / settings.block_documents)
    )
    members = checkpoint(
        _with_bucket_leaders(postings)
        .groupBy("leader", "id")
        .agg(
            expr(f"bit_or(shiftleft(1L, int(pmod(bucket, {_MASK_BITS})))) AS mask"),
            least(load, lit(0.5)).cast("decimal(12, 9)").alias("load"),
        )
    )
    block_counts = members.groupBy("leader").agg(
        expr("bigint(ceil(sum(load))) AS n_blocks")
    )
    oversized_groups = checkpoint(block_counts.filter("n_blocks > 1"))
    return members.join(oversized_groups, "leader", "left").fillna({"n_blocks": 1})


def _with_bucket_leaders(postings: DataFrame) -> DataFrame:
    """Return the postings of multi-member buckets with their `leader`, using a single shuffle.

    The few hot buckets that are too large for one task use an aggregate and broadcast join instead.
    """
    hot_keys = list(detect_hot_keys(postings, "bucket"))
    is_hot = col("bucket").isin(hot_keys)
    bucket_window = Window.partitionBy("bucket")
    leader = when(count("*").over(bucket_window) > 1, F.min("id").over(bucket_window))
    regular_postings = (
        postings.filter(~is_hot)
        .withColumn("leader", leader)
        .filter("leader IS NOT NULL")
    )
    if not hot_keys:
        return regular_postings
    hot_postings = postings.filter(is_hot)
    hot_leaders = hot_postings.groupBy("bucket").agg(F.min("id").alias("leader"))
    return regular_postings.unionByName(
        hot_postings.join(broadcast(hot_leaders), "bucket")
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, and replicate the leader to every block."""
    tiles_expr = f"if(id = leader, sequence(0L, n_blocks - 1), array(pmod({_MEMBER_HASH_EXPR}, n_blocks)))"
    return members.selectExpr(
        "leader", "id", "mask", "id AS root", f"{tiles_expr} AS tiles"
    )


def _rarest_shingles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return (id, size, bucket) postings for each text's rarest shingles (prefix filtering).

    The most frequent shingles are omitted, as they are too few to reach the threshold on their own.
    """

    def hash_shingles(batch: pa.Array) -> list:
        return [
            shingles.view("int64") for shingles in shingle_sets(batch, settings.width)
        ]

    sets = map_column(col("text"), hash_shingles, pa.list_(pa.int64()))
    shingled = checkpoint(
        texts.select("id", xxhash64("text").alias("version"), sets.alias("set"))
    )
    postings = shingled.selectExpr(
        "id", "version", "bigint(size(set)) AS size", "explode(set) AS bucket"
    )
    shingle_counts = checkpoint(postings.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy("id", "version").orderBy(
        desc("count"), "bucket"
    )
    frequency_rank = row_number().over(frequency_window).cast("bigint")
    threshold = settings.exact_threshold
    ranked = postings.join(shingle_counts, "bucket").withColumn("place", frequency_rank)
    rarest = ranked.filter(
        col("place") * threshold.denominator >= col("size") * threshold.numerator
    )
    return checkpoint(rarest.select("id", "size", "bucket"))


def _block_pairs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign members to tiles (pairs of blocks) for cross-block comparison.

    Each member outside its group's largest component shares a tile with every other member.
    """
    joined = members.join(roots, "id", "left")
    members_with_roots = checkpoint(joined.withColumn("root", coalesce("root", "id")))
    largest_components = (
        members_with_roots.groupBy("leader", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(F.max(struct("load", "root")).alias("main"), F.sum("load").alias("load"))
        .filter("load > main.load")
        .selectExpr(
            "leader",
            "main.root AS main",
            "bigint(ceil(load - main.load)) AS n_outer",
            "bigint(ceil(load - main.load) + ceil(main.load)) AS n_all",
        )
    )
    block_expr = f"if(root = main, n_outer + pmod({_MEMBER_HASH_EXPR}, n_all - n_outer), pmod({_MEMBER_HASH_EXPR}, n_outer))"
    other_blocks_expr = (
        "array_remove(sequence(0L, if(root = main, n_outer, n_all) - 1), block)"
    )
    tiles_expr = f"transform({other_blocks_expr}, other -> least(block, other) * n_all + greatest(block, other))"
    assigned = members_with_roots.join(
        checkpoint(largest_components), "leader"
    ).withColumn("block", expr(block_expr))
    return assigned.selectExpr("leader", "id", "mask", "root", f"{tiles_expr} AS tiles")


def _links(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return a spanning forest of the verified edges within each tile of each group."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        batches = iter_slices(tile["text"].combine_chunks())
        sets = [
            shingles
            for batch in batches
            for shingles in shingle_sets(batch, settings.width)
        ]
        roots = tile["root"].to_numpy()
        new_roots = merge_similar_roots(
            sets, tile["mask"].to_numpy(), roots, settings.exact_threshold
        )
        return pa.table(
            {"id": roots[new_roots != roots], "root": new_roots[new_roots != roots]}
        )

    tile_members = members.select(
        "leader", "id", "mask", "root", explode("tiles").alias("tile")
    )
    return (
        tile_members.join(texts, "id")
        .groupBy("leader", "tile")
        .applyInArrow(verify_tile, EDGE_SCHEMA)
    )
