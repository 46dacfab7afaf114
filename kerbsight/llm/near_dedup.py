"""Near-duplicate clustering with DartMinHash LSH banding and exact verification of every edge.

1. Each text is sketched once. Exact duplicates are linked to their first occurrence, and only that
   one is processed further.
2. Texts that match in a band share a bucket. Buckets with the same minimum id, their `leader`, are
   merged into one group, so a text is fetched once per group rather than per band or pair.
3. Each task compares one block of a group and returns only a spanning forest of its matches.
4. A multi-block group may end up in several clusters, with some of its pairs not yet compared.
   These are resolved exactly: see `_find_remaining_edges`.

No step enumerates a group's pairs, caps a bucket, or holds more than a few blocks in one task. Texts
are partitioned and joined by their hash, `version`, so this holds even if many rows share an id.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.llm.components import find_connected_components
from kerbsight.llm.dart_minhash import compute_band_keys, compute_signatures
from kerbsight.llm.groups import filter_by_ids, with_group_aggregates
from kerbsight.llm.shingles import (
    hash_shingle_occurrences,
    build_shingle_sets,
    similar_classes,
)
from kerbsight.llm.tasks import annotate, map_groups, materialize_steps, sanitize_text
from kerbsight.sources.scratch import materialize

# A large group's blocks form a tree with this many children per node.
_FAN_IN = 8

# Rounding tolerance for the filters, which must never reject a pair exactly at the threshold.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate matching and candidate generation.

    A pair at the threshold shares no band with probability (1 - threshold ^ band_size) ^ bands: 3
    in a million by default. `block_docs` and `block_shingles` are approximate per-block limits.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_docs: int = 512
    block_shingles: int = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's `doc_id`, its cluster (`class_id`) and whether it is `kept`.

    Texts are linked if the weighted Jaccard similarity of their shingle counts reaches the
    threshold. Words are split on whitespace and case is ignored. A cluster is a connected component
    identified by its smallest id, which is the document kept.

    A text with fewer than `shingle_words` words is one shingle. Blank texts match only identical
    texts, and null texts match nothing. Rows sharing an id are treated as one document with all of
    their edges. Rows with a null id are not clustered: they get a null `class_id` and are kept.
    """

    def assign_clusters() -> DataFrame:
        ids = docs.select(F.col("doc_id").cast("long"))
        components = _find_duplicate_components(
            docs.filter("doc_id IS NOT NULL AND text IS NOT NULL"), settings
        )
        return _with_class_id(ids, components).withColumn(
            "kept", F.expr("doc_id <=> class_id")
        )

    return materialize_steps(docs.sparkSession, "classes", assign_clusters)


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one unmodified row per cluster, choosing the smallest id and then the smallest text.

    All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, settings)
    repeated_ids = (
        clusters.filter("kept").groupBy("doc_id").agg(F.count("doc_id").alias("rows"))
    )
    repeated_ids = materialize(
        repeated_ids.filter("`rows` > 1").select("doc_id"), "repeated-ids"
    )
    dropped_ids = clusters.filter("NOT kept").select("doc_id")
    unique_docs = filter_by_ids(docs, dropped_ids.union(repeated_ids), keep=False)
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = F.min_by(F.struct("*"), sanitize_text()).alias("first")
    deduplicated = filter_by_ids(docs, repeated_ids).groupBy("doc_id").agg(first_row)
    return unique_docs.union(deduplicated.select("first.*"))


def _find_duplicate_components(
    docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return an edge from each duplicate to the smallest id in its cluster."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    first_occurrence = F.min(F.struct("doc_id", "number")).alias("first")
    sketches = with_group_aggregates(
        sketches, ["digest"], first_occurrence, spread_by="number"
    )
    exact_edges = sketches.select(
        F.col("doc_id").alias("node"), F.col("first.doc_id").alias("other")
    )

    members = _group_by_lsh_band(sketches.filter("number = first.number AND size > 0"))
    num_blocks = _num_blocks(F.count("*"), F.sum("size"), settings).alias("blocks")
    members = with_group_aggregates(
        members, ["leader"], num_blocks, spread_by="version"
    )
    members = materialize(members, "members")
    components = find_connected_components(
        exact_edges.union(
            _find_similarity_edges(_assign_tree_blocks(members), texts, settings)
        )
    )

    unresolved = with_group_aggregates(
        _with_class_id(members.filter("blocks > 1"), components),
        ["leader"],
        (F.min("class_id") < F.max("class_id")).alias("divided"),
        spread_by="version",
        refine=lambda groups: groups.filter("divided"),
    )
    unresolved = materialize(unresolved.select("doc_id").distinct(), "unsettled")
    if unresolved.isEmpty():
        return components
    remaining_edges = _find_remaining_edges(
        filter_by_ids(texts, unresolved), components, settings
    )
    return find_connected_components(components.union(remaining_edges))


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = build_shingle_sets(batch, settings.shingle_words)
        signatures = compute_signatures(
            shingle_sets, settings.bands * settings.band_size
        )
        band_keys = compute_band_keys(signatures, settings.bands)
        return [
            shingle_sets.totals(),
            pa.FixedSizeListArray.from_arrays(band_keys.ravel(), settings.bands),
        ]

    hashed = texts.withColumn("digest", F.unhex(F.md5("text")))
    schema = "size long, buckets array<long>"
    sketches = annotate(
        hashed, sketch_batch, schema, F.col("text"), slice_bytes=1 << 19
    )
    return sketches.drop("text").withColumn("number", F.monotonically_increasing_id())


def _group_by_lsh_band(sketches: DataFrame) -> DataFrame:
    """Return `leader`, `doc_id`, `version` and `size` for texts that share an LSH bucket."""
    candidates = with_group_aggregates(
        sketches.select(
            "doc_id", "version", "size", F.explode("buckets").alias("bucket")
        ),
        ["bucket"],
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last"),
        spread_by="version",
        refine=lambda buckets: buckets.filter("leader < last"),
    )
    return candidates.select("leader", "doc_id", "version", "size").distinct()


def _num_blocks(
    num_docs: Column, num_shingles: Column, settings: SimilaritySettings
) -> Column:
    required_blocks = F.greatest(
        num_docs / settings.block_docs, num_shingles / settings.block_shingles
    )
    return F.least(F.ceil(required_blocks), num_docs)


def _assign_tree_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks.

    Some members are also replicated to the parent block, so that clusters can merge across blocks.
    """
    block = F.pmod(F.xxhash64("leader", "version"), "blocks")
    is_replicated = (block > 0) & (F.xxhash64("version", "leader") % _FAN_IN == 0)
    parent = F.when(is_replicated, F.floor((block - 1) / _FAN_IN))
    tile = F.explode(F.array_compact(F.array(block, parent)))
    return members.select("leader", "doc_id", "version", tile.alias("tile"))


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compare the texts within each (`leader`, `tile`), emitting at most one edge per member."""

    def compare_tile(rows: pa.Table) -> pa.Table:
        # Sort for determinism, so that a retried task returns the same edges.
        rows = rows.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        ids = rows["doc_id"].to_numpy()
        root_ids = ids[
            similar_classes(rows["text"], settings.shingle_words, settings.threshold)
        ]
        return pa.table(
            {"node": ids[ids != root_ids], "other": root_ids[ids != root_ids]}
        )

    join_keys = ["doc_id", "version"]
    tile_texts = tiles.join(
        filter_by_ids(texts, tiles).dropDuplicates(join_keys), join_keys
    )
    return map_groups(
        tile_texts.groupBy("leader", "tile"), compare_tile, "node long, other long"
    )


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    clusters = components.select(
        F.col("node").alias("doc_id"), F.col("other").alias("class_id")
    )
    joined = df.join(clusters, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_remaining_edges(
    texts: DataFrame, components: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find the remaining edges that merge different clusters among `texts`.

    Comparing all pairs of blocks would be quadratic, especially for texts that share only
    boilerplate. Instead, texts are regrouped by their rarest shingles, and in each new group only
    the blocks outside the largest cluster are compared with the other blocks.
    """
    texts = materialize(_with_class_id(texts, components).distinct(), "unsettled-texts")
    members = materialize(_group_by_prefix(texts, settings), "prefix-members")
    size_aggs = (F.count("*").alias("docs"), F.sum("size").alias("shingles"))
    with_sizes = with_group_aggregates(
        members, ["leader", "class_id"], *size_aggs, spread_by="version"
    )
    largest_cluster = F.max(F.struct("docs", "shingles", "class_id")).alias("largest")
    with_totals = with_group_aggregates(
        with_sizes,
        ["leader"],
        largest_cluster,
        F.count("*").alias("all_docs"),
        F.sum("size").alias("all_shingles"),
        spread_by="version",
    )
    num_docs = F.col("largest.docs")
    num_shingles = F.col("largest.shingles")
    largest_blocks = _num_blocks(num_docs, num_shingles, settings)
    other_blocks = _num_blocks(
        F.col("all_docs") - num_docs, F.col("all_shingles") - num_shingles, settings
    )
    in_largest = F.col("class_id") == F.col("largest.class_id")
    text_hash = F.col("version")
    block = F.when(
        in_largest, other_blocks + F.pmod(text_hash, largest_blocks)
    ).otherwise(F.pmod(text_hash, other_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    block_pairs = with_totals.filter(other_blocks > 0).withColumns(
        {"own": block, "met": F.explode(paired_block_ids)}
    )
    tile = F.concat_ws(" ", F.least("own", "met"), F.greatest("own", "met")).alias(
        "tile"
    )
    tiles = block_pairs.filter("own != met").select("leader", "doc_id", "version", tile)
    return _find_similarity_edges(
        materialize(tiles, "tiles"), texts.drop("class_id"), settings
    )


def _group_by_prefix(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Build groups covering every similar cross-cluster pair (prefix filtering, Xiao et al.).

    With shingles ordered from rare to common, consider the first one that two similar texts share.
    Their overlap is bounded by the number of shingles `left` in either text from that point. That
    number must therefore reach the threshold fraction of the text, and be large enough to match the
    smallest text containing the shingle.
    """
    threshold = settings.threshold
    shingle_words = settings.shingle_words
    shingle_sets = annotate(
        texts,
        lambda batch: [hash_shingle_occurrences(batch, shingle_words)],
        "shingles array<long>",
        F.col("text"),
    )
    doc_shingles = materialize(shingle_sets.drop("text"), "shingles").select(
        "doc_id", "version", "class_id", F.size("shingles").alias("size"), "shingles"
    )
    shared_shingles = with_group_aggregates(
        doc_shingles.withColumn("shingle", F.explode("shingles")).drop("shingles"),
        ["shingle"],
        F.count("*").alias("texts"),
        spread_by="version",
        refine=lambda shingles: shingles.filter("texts > 1"),
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("texts"), "shingle"
    )
    max_overlap = F.col("left") + _EPSILON
    prefixes = shared_shingles.withColumn("left", F.row_number().over(frequency_window))
    prefixes = materialize(
        prefixes.filter(max_overlap >= threshold * F.col("size")), "prefixes"
    )
    buckets = with_group_aggregates(
        prefixes,
        ["shingle"],
        F.min("doc_id").alias("leader"),
        F.min("size").alias("smallest"),
        (F.min("class_id") < F.max("class_id")).alias("divided"),
        spread_by="version",
        refine=lambda shingles: shingles.filter("divided"),
    )
    can_reach_threshold = max_overlap * (1 + threshold) >= threshold * (
        F.col("size") + F.col("smallest")
    )
    members = buckets.filter(can_reach_threshold).select(
        "leader", "doc_id", "version", "class_id", "size"
    )
    return members.distinct()
