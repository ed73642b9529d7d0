"""Near-duplicate document clustering using MinHash locality-sensitive hashing (LSH).

Documents with identical shingle sets are linked up front, and only one representative is bucketed.
Candidates are then generated in two passes. The first compares each document with a single bucket
leader, which connects a cluster of close duplicates in linear time regardless of its size. The
second exhaustively searches buckets that still span several components, in bounded-size tiles, so
no candidate that could merge components is skipped. Both passes compare signatures first and fetch
text only for the candidates that pass.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import map_groups, apply_arrow_udf
from earshot.llm.columns import join_lookup, sanitize_text, with_struct_fields
from earshot.llm.minhash import ANY_BAND, MinHash, verify_signatures
from earshot.llm.stars import connected_components
from earshot.operators.joins import broadcast_if_small, lookup
from earshot.scratch import materialize, materialize_with_count

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature array<bigint>"
# Approximate number of documents per side of a tile; fewer if they exceed TYPICAL_SHINGLE_COUNT.
DOCUMENTS_PER_TILE = 500
TYPICAL_SHINGLE_COUNT = 1000


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (integer doc_id, text) row.

    ``component_id`` is the smallest ID in the document's connected component, and ``kept`` is true
    if that is its own ID. Every edge is confirmed on the full shingle sets of untruncated texts,
    and the similarity threshold is inclusive. Null texts and texts without words match nothing.
    Rows that share an ID are treated as one document with the edges of all its texts; each gets an
    output row. A row with a null ID matches nothing, has a null component and is kept. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sketches = _compute_sketches(texts, minhash)
    valid_sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    originals = valid_sketches.groupBy("fingerprint", "n_shingles", "signature")
    originals = materialize(originals.agg(F.min("doc_id").alias("doc_id")))
    original_ids = originals.select("fingerprint", F.col("doc_id").alias("other_id"))
    exact_edges = lookup(valid_sketches, original_ids, "fingerprint").select(
        "doc_id", "other_id"
    )

    members = materialize(_find_shared_buckets(originals))
    find_edges = partial(_verify_candidate_pairs, originals, texts, minhash)
    components = connected_components(
        exact_edges.union(find_edges(_build_leader_cells(members)))
    )
    tiles = _build_comparison_tiles(members, components, tile_documents)
    tile_edges, edge_count = materialize_with_count(find_edges(tiles))
    if edge_count:
        components = connected_components(components.union(tile_edges))
    labelled = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    If several rows share a kept ID, one with the lexicographically greatest text is retained. All
    rows with a null ID are retained.
    """
    labelled = find_near_duplicates(docs, minhash).filter(F.isnotnull("doc_id"))
    id_counts = labelled.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    doc_id = F.col("doc_id")
    unique_docs = join_lookup(
        docs, doc_id, broadcast_if_small(affected_ids.select("doc_id")), "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicates = join_lookup(
        docs, doc_id, broadcast_if_small(duplicate_ids), "left_semi"
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), sanitize_text()).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketches = with_struct_fields(
        texts, apply_arrow_udf(minhash.sketch, SKETCH_SCHEMA, F.col("text"))
    )
    return materialize(sketches.drop("text"))


def _find_shared_buckets(originals: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, band, bucket, leader) for LSH buckets with multiple documents."""
    bands = originals.select(
        "doc_id", "n_shingles", F.posexplode("signature").alias("band", "key")
    )
    members = bands.withColumn("bucket", F.xxhash64("band", "key")).drop("key")
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    shared_buckets = (
        members.groupBy("bucket").agg(*id_bounds).filter("leader < last").drop("last")
    )
    return lookup(members, shared_buckets, "bucket")


def _build_leader_cells(members: DataFrame) -> DataFrame:
    """Build one cell per document, pairing it with its most frequent bucket leader."""
    leader_counts = (
        members.filter("doc_id > leader").groupBy("doc_id", "leader").count()
    )
    top_leader = F.min_by("leader", F.struct(-F.col("count"), "leader"))
    pairs = leader_counts.groupBy(F.col("doc_id").alias("cell")).agg(
        top_leader.alias("leader")
    )
    return pairs.select(
        "cell", F.explode(F.array("cell", "leader")).alias("doc_id")
    ).withColumns(
        {
            "component_id": F.col("doc_id"),
            "band": F.lit(ANY_BAND),
            "is_probe": F.col("doc_id") == F.col("cell"),
        }
    )


def _build_comparison_tiles(
    members: DataFrame, components: DataFrame, tile_documents: int
) -> DataFrame:
    """Build cells that cover every pair of bucket members not already in the same component.

    Members outside a bucket's largest component are its probes. Probes and members are each
    hash-partitioned into blocks, and a tile pairs one probe block with one member block.
    """
    weight = F.greatest("n_shingles", F.lit(TYPICAL_SHINGLE_COUNT))
    members = _with_component_id(members, components)
    component_weights = members.groupBy("bucket", "component_id").agg(
        F.sum(weight).alias("weight")
    )
    capacity = tile_documents * TYPICAL_SHINGLE_COUNT
    buckets = component_weights.groupBy("bucket").agg(
        F.max_by("component_id", F.struct("weight", "component_id")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("probe_blocks"),
        F.ceil(F.sum("weight") / capacity).alias("member_blocks"),
    )
    candidates = lookup(members, buckets.filter("probe_blocks > 0"), "bucket")
    probe_flags = F.when(F.col("component_id") == F.col("largest"), F.lit([False]))
    tiles = candidates.withColumn(
        "is_probe", F.explode(probe_flags.otherwise(F.lit([False, True])))
    )

    def assign_blocks(count_col: str, hash_partition: Column) -> Column:
        hash_block = F.array(F.pmod(F.xxhash64("doc_id"), F.col(count_col)))
        return F.explode(
            F.when(hash_partition, hash_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    tiles = tiles.withColumn(
        "probe_block", assign_blocks("probe_blocks", F.col("is_probe"))
    )
    tiles = tiles.withColumn(
        "member_block", assign_blocks("member_blocks", ~F.col("is_probe"))
    )
    cell_id = F.xxhash64("bucket", "probe_block", "member_block").alias("cell")
    return tiles.select(cell_id, "doc_id", "component_id", "band", "is_probe")


def _verify_candidate_pairs(
    originals: DataFrame, texts: DataFrame, minhash: MinHash, cells: DataFrame
) -> DataFrame:
    """Return (doc_id, other_id) edges that connect the confirmed matches within each cell."""
    with_signatures = lookup(cells, originals.select("doc_id", "signature"), "doc_id")
    verify = partial(verify_signatures, minhash.least_agreement())
    signature_matches = map_groups(
        with_signatures, "cell", verify, "cell bigint, doc_id bigint"
    )
    candidates = lookup(
        texts, broadcast_if_small(signature_matches), "doc_id"
    ).distinct()
    return map_groups(
        candidates, "cell", minhash.confirm, "doc_id bigint, other_id bigint"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(df, components, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
