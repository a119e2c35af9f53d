"""Near-duplicate clustering using BagMinHash LSH banding and exact multiset overlap."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from riskloom.llm.components import connected_components, map_to_roots
from riskloom.llm.frames import (
    join_to_documents,
    repartition_by_keys,
    doc_id,
    join_lookup_table,
    map_batches,
    map_texts,
    store,
    text_or_empty,
)
from riskloom.llm.kernels import bags

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    A pair at the threshold shares no band with probability ``(1 - threshold ** band_slots) **
    n_bands``, three in a million by default. Each comparison block holds about ``block_weight``
    shingles and at most about ``block_documents`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_slots: int = 5
    block_weight: int = 250_000
    block_documents: int = 250

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and at most at 1")


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the smallest id in its connected component.

    Two documents are connected if the weighted Jaccard similarity of their word shingle counts is
    at least the threshold. Words are split on whitespace and compared case-insensitively.

    Documents with identical shingle multisets are deduplicated first. Each remaining document is
    compared with the lowest-id document it shares an LSH bucket with, which resolves duplicate
    groups of any size in linear time. Buckets that still contain multiple clusters are then
    resolved exactly, so no candidate pair is missed.

    A text shorter than one shingle only matches exact duplicates. Null, empty and blank texts form
    one cluster. Rows with the same id are treated as one document, and rows with a null id are
    dropped.
    """
    texts = docs.select(doc_id(), text_or_empty()).filter("doc_id IS NOT NULL")
    schema = "print_high long, print_low long, weight long, buckets array<long>"
    sketch_args = settings.shingle_words, settings.n_bands, settings.band_slots
    sketches = store(map_texts(texts, ["doc_id"], bags.sketch, schema, *sketch_args))
    exact_duplicates = _find_exact_duplicates(sketches)
    unique_sketches = join_to_documents(
        sketches, exact_duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    members = _find_bucket_collisions(unique_sketches)

    edges = _verify_candidate_pairs(
        texts, _build_leader_tiles(members, settings), settings
    )
    clusters = connected_components(edges.union(exact_duplicates))
    members = _filter_multi_cluster_buckets(_add_cluster_id(members, clusters))
    if not members.isEmpty():
        tiles = _tiles_between_classes(
            _select_candidates(texts, members, settings), settings
        )
        edges = _verify_candidate_pairs(texts, tiles, settings)
        clusters = connected_components(edges.union(clusters))
    return _add_cluster_id(sketches.select("doc_id").distinct(), clusters)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per cluster, choosing the smallest id. Rows with a null id are all kept."""
    rows_per_id = docs.groupBy("doc_id").count()
    clusters = cluster_near_duplicates(docs, settings).join(rows_per_id, "doc_id")
    duplicates = store(clusters.filter("doc_id != class_id OR count > 1"))
    unique_docs = join_to_documents(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).select(docs["*"])
    repeated_root_ids = duplicates.filter("doc_id = class_id").select("doc_id")
    if repeated_root_ids.isEmpty():
        return unique_docs
    repeated_root_docs = join_to_documents(
        docs, repeated_root_ids, ["doc_id"], "left_semi"
    ).select(docs["*"])
    return unique_docs.union(repeated_root_docs.dropDuplicates(["doc_id"]))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``original``, the smallest id with the same fingerprint."""
    groups = sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    originals = store(groups.filter("n > 1").drop("n"))
    duplicates = join_lookup_table(
        sketches.select("doc_id", *_FINGERPRINT_COLUMNS),
        originals,
        _FINGERPRINT_COLUMNS,
    )
    return store(duplicates.filter("doc_id != original").select("doc_id", "original"))


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with the bucket's smallest id as ``leader``."""
    members = sketches.select("doc_id", "weight", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    return store(
        join_lookup_table(members, store(buckets.filter("n > 1").drop("n")), ["bucket"])
    )


def _add_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return map_to_roots(df.withColumn("class_id", col("doc_id")), "class_id", clusters)


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple clusters, and recompute their ``leader``."""
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        (F.min("class_id") != F.max("class_id")).alias("is_mixed"),
    )
    mixed_buckets = store(buckets.filter("is_mixed").drop("is_mixed"))
    return store(join_lookup_table(members.drop("leader"), mixed_buckets, ["bucket"]))


def _select_candidates(
    texts: DataFrame, members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the documents left to compare, with their ``area``. Large areas are pruned first."""
    documents = _merge_overlapping_buckets(members)
    area_sizes = documents.groupBy("area").count()
    large_areas = store(
        area_sizes.filter(col("count") > settings.block_documents).select("area")
    )
    if large_areas.isEmpty():
        return documents
    large_area_docs = store(
        join_lookup_table(documents, large_areas, ["area"], "left_semi").select(
            "doc_id", "class_id"
        )
    )
    pruned_members = _filter_multi_cluster_buckets(
        _prune_by_overlap_bound(
            join_to_documents(texts, large_area_docs, ["doc_id"]), members, settings
        )
    )
    return join_lookup_table(documents, large_areas, ["area"], "left_anti").unionByName(
        _merge_overlapping_buckets(pruned_members)
    )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets into one ``area`` to avoid shuffling each text once per band."""
    documents = members.selectExpr(
        "doc_id", "class_id", "weight", "doc_id AS area"
    ).distinct()
    components = connected_components(members.select("doc_id", "leader"))
    return store(map_to_roots(documents, "area", components))


def _prune_by_overlap_bound(
    candidates: DataFrame, members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the candidates' bucket memberships, dropping those that cannot match another cluster.

    A text's overlap with another cluster is bounded by the weight of its shingles that occur in
    multiple clusters, and the other text's remaining weight only increases the union. This prunes
    the very large buckets of documents that share only boilerplate.
    """
    schema = "doc_id long, class_id long, shingle long, weight long"
    shingles = store(
        map_batches(candidates, bags.list_shingles, schema, settings.shingle_words)
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("class_id") != F.max("class_id")).alias("wide")
    )
    cross_cluster_shingles = store(shingle_flags.filter("wide").select("shingle"))
    shared_by_doc = join_lookup_table(
        shingles, cross_cluster_shingles, ["shingle"], "left_semi"
    ).groupBy("doc_id")

    threshold = settings.threshold - bags.ROUNDING_TOLERANCE
    members = members.join(shared_by_doc.agg(F.sum("weight").alias("shared")), "doc_id")
    members = store(members.filter(col("shared") >= threshold * col("weight")))
    min_unshared_weights = members.groupBy("bucket").agg(
        expr("min(weight - shared) AS least_own")
    )
    members = join_lookup_table(members, store(min_unshared_weights), ["bucket"])
    can_match = col("shared") >= threshold * (col("weight") + col("least_own"))
    return members.filter(can_match).drop("shared", "least_own")


def _build_leader_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign each document to a tile with the lowest-id document it shares a bucket with."""
    followers = (
        members.filter("doc_id != leader")
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"), F.max("weight").alias("weight"))
    )
    blocks, block_counts = _assign_blocks(store(followers), ["leader"], settings)
    leaders = block_counts.select(
        "leader", expr("explode(sequence(0L, n_blocks - 1)) AS block")
    )
    tile = xxhash64("leader", "block").alias("tile")
    return blocks.select(tile, "doc_id").union(leaders.select(tile, "leader"))


def _tiles_between_classes(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles that cover every cross-cluster pair of documents within an area.

    Blocks of an area's largest cluster (``core``) are not compared with each other.
    """
    largest_clusters = documents.groupBy("area", "class_id").count().groupBy("area")
    largest_clusters = store(
        largest_clusters.agg(
            F.max(struct("count", "class_id"))["class_id"].alias("core")
        )
    )
    documents = join_lookup_table(documents, largest_clusters, ["area"]).withColumn(
        "in_core", expr("class_id = core")
    )

    blocks, block_counts = _assign_blocks(documents, ["area", "in_core"], settings)
    area_block_counts = block_counts.groupBy("area").agg(
        expr("sum(IF(in_core, n_blocks, 0)) AS n_core"),
        F.sum("n_blocks").alias("n_all"),
    )
    return (
        join_lookup_table(blocks, store(area_block_counts), ["area"])
        .withColumn("block", expr("block + IF(in_core, 0, n_core)"))
        .withColumn(
            "other", expr("explode(sequence(IF(in_core, n_core, 0), n_all - 1))")
        )
        .selectExpr(
            "xxhash64(area, least(block, other), greatest(block, other)) AS tile",
            "doc_id",
        )
    )


def _assign_blocks(
    documents: DataFrame, keys: list[str], settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a ``block`` number within their group, and ``n_blocks`` per group."""
    block_fraction = greatest(
        col("weight") / settings.block_weight, lit(1 / settings.block_documents)
    )
    n_blocks = ceil(F.sum(least(block_fraction, lit(1.0))))
    block_counts = store(documents.groupBy(*keys).agg(n_blocks.alias("n_blocks")))
    block = pmod(xxhash64("doc_id"), "n_blocks")
    return (
        join_lookup_table(documents, block_counts, keys).withColumn("block", block),
        block_counts,
    )


def _verify_candidate_pairs(
    texts: DataFrame, tiles: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Repartition texts by tile and return edges whose exact similarity meets the threshold."""
    tiled_texts = repartition_by_keys(
        join_to_documents(texts, store(tiles), ["doc_id"]), "tile"
    )
    similarity_args = settings.shingle_words, settings.threshold
    return map_batches(
        tiled_texts, bags.link_similar, "node long, root long", *similarity_args
    )
