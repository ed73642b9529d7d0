"""Exact co-occurrence counts for the artists that share the most listeners with each artist.

A self-join on user would produce a row for every pair of artists in every history. Instead:

* Regular listeners are counted as a sparse matrix product. Each task pre-aggregates its listeners
  into packed stripes, and only pairs that can still reach the top k are emitted as rows.
* The few heavy listeners with huge histories, such as shared accounts, are never expanded. Each is
  one bit of a per-artist signature, and the popcount of two signatures' AND counts those shared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.ids import NAME_COLUMNS
from earshot.kernels.stripes import count_stripes, find_candidate_pairs
from earshot.operators.joins import (
    broadcast_if_small,
    with_match_flag,
    lookup,
    disable_broadcast,
)
from earshot.operators.matching import top_matches
from earshot.operators.ordering import add_row_numbers, top_per_group
from earshot.scratch import materialize_with_count
from earshot.session import task_count


@dataclass(frozen=True)
class PartitionSizes:
    """Sizes that control how the work is partitioned; they don't affect the result."""

    basket: int = 2_000
    signature_bits: int = 63
    listens_per_task: int = 2_000_000
    listens_per_band: int = 50_000_000


def find_co_listened_artists(
    plays: DataFrame,
    k: int,
    sizes: PartitionSizes = PartitionSizes(),
    only: DataFrame | None = None,
) -> DataFrame:
    """Return each artist's top ``k`` as (artist, place, other_artist, shared_listeners, overlap).

    ``overlap`` is the Jaccard similarity of the two audiences. Ties go to the lower name. If given,
    ``only`` restricts ``artist`` to the artists in that table; ``other_artist`` is unrestricted.
    """
    listens, num_listens = materialize_with_count(plays.select(NAME_COLUMNS).distinct())
    history_sizes = listens.groupBy("user_name").agg(F.count("*").alias("history"))
    long_histories = broadcast_if_small(
        history_sizes.filter(F.col("history") > sizes.basket)
    )
    heavy_users = long_histories.orderBy(F.desc("history"), "user_name").limit(
        sizes.signature_bits
    )
    heavy_rows = heavy_users.collect()
    heavy_names = F.lit([row.user_name for row in heavy_rows]).cast("array<string>")
    listens = listens.withColumn(
        "bit", F.array_position(heavy_names, F.col("user_name")).cast("int") - 1
    )

    audiences = listens.groupBy("artist").agg(
        F.count("*").alias("listeners"),
        F.bit_or(F.expr("if(bit < 0, 0L, shiftleft(1L, bit))")).alias("signature"),
    )
    if only is None:
        audiences = audiences.withColumn("wanted", F.lit(True))
    else:
        audiences = with_match_flag(
            audiences, only.select("artist").distinct(), "artist", "wanted"
        )
    artists = add_row_numbers(audiences, ["artist"], "artist_no")
    regular_listens = lookup(
        listens.filter(F.col("bit") < 0), artists, "artist", "left"
    )
    baskets = _build_baskets(regular_listens, long_histories, num_listens, sizes)
    pairs = _build_candidate_pairs(baskets, artists, num_listens, k, sizes)
    if heavy_rows:
        all_pairs = pairs.unionByName(
            _find_top_pairs_by_signature(artists, len(heavy_rows), k)
        )
        pairs = all_pairs.groupBy("artist_no", "other_no").agg(
            F.max("shared").alias("shared")
        )
    return _rank_pairs(pairs, artists, k)


def _build_baskets(
    listens: DataFrame,
    long_histories: DataFrame,
    num_listens: int,
    sizes: PartitionSizes,
) -> DataFrame:
    """Build rows of two bounded arrays, ``artists`` and ``others``, from the same user's history.

    A short history becomes one row. A long one is split into chunks, with a row per pair of chunks.
    """
    num_chunks = F.coalesce(F.ceil(F.col("history") / sizes.basket), F.lit(1))
    chunk_id = F.pmod(F.xxhash64("artist_no"), num_chunks).alias("piece")
    num_tasks = task_count(
        listens.sparkSession, num_listens, 20_000, sizes.listens_per_task
    )
    artist_no = F.col("artist_no").cast("int")
    baskets = (
        lookup(listens, long_histories, "user_name", "left")
        .select("user_name", "artist_no", "wanted", chunk_id, "history")
        .repartition(num_tasks, "user_name", "piece")
        .groupBy("user_name", "piece", "history")
        .agg(
            F.collect_list(F.when(F.col("wanted"), artist_no)).alias("artists"),
            F.collect_list(artist_no).alias("others"),
        )
    )
    non_empty = baskets.filter(F.size("artists") > 0)
    is_chunked = F.isnotnull("history")
    unchunked = non_empty.filter(~is_chunked).select("artists", "others")
    other_chunks = disable_broadcast(
        baskets.filter(is_chunked).select("user_name", "others")
    )
    chunk_pairs = lookup(
        non_empty.filter(is_chunked).select("user_name", "artists"),
        other_chunks,
        "user_name",
    )
    return unchunked.unionByName(
        chunk_pairs.drop("user_name").repartition("artists", "others")
    )


def _build_candidate_pairs(
    baskets: DataFrame,
    artists: DataFrame,
    num_listens: int,
    k: int,
    sizes: PartitionSizes,
) -> DataFrame:
    """Return (artist_no, other_no, shared) for possible top-k pairs, counting regular listeners.

    An artist's stripes hold at most one count per listen, so splitting them into bands bounds the
    data that a hot artist shuffles to any one task.
    """
    num_bands = max(1, math.ceil(num_listens / sizes.listens_per_band))
    band_width = artists.count() // num_bands + 1
    stripes = baskets.mapInArrow(
        lambda batches: count_stripes(batches, band_width),
        "artist_no bigint, band bigint, counts binary",
    )
    heavy_counts = artists.select(
        "artist_no", F.bit_count("signature").alias("uncounted")
    )
    num_tasks = task_count(
        baskets.sparkSession, num_listens, 20_000, sizes.listens_per_task
    )
    return (
        lookup(stripes, heavy_counts, "artist_no", "left")
        .repartition(num_tasks, "artist_no", "band")
        .sortWithinPartitions("artist_no", "band")
        .mapInArrow(
            lambda batches: find_candidate_pairs(batches, band_width, k),
            "artist_no bigint, other_no bigint, shared bigint",
        )
    )


def _find_top_pairs_by_signature(
    artists: DataFrame, num_bits: int, k: int
) -> DataFrame:
    """Return each artist's top pairs by heavy listeners alone, with ``shared`` set to 0.

    A pair with no regular listener in common can reach the top ``k`` only if it is among these.
    They depend only on the signature, and ties between equal signatures go to the lower name.
    """
    with_signature = artists.filter(F.col("signature") != 0)
    features = F.array(*(F.getbit("signature", F.lit(bit)) for bit in range(num_bits)))
    features = features.cast("array<float>").alias("features")
    target_artists = with_signature.filter("wanted")
    signatures = target_artists.select("signature").distinct()
    queries = signatures.select(F.col("signature").alias("query_id"), features)
    top_per_signature = top_per_group(with_signature, "signature", ["artist_no"], k + 1)
    candidates = top_per_signature.select(
        F.col("artist_no").alias("candidate_id"), features
    )
    matches = top_matches(queries, candidates, k + 1).selectExpr(
        "query_id AS signature", "candidate_id AS other_no"
    )
    pairs = lookup(target_artists, matches, "signature").filter(
        F.col("artist_no") != F.col("other_no")
    )
    return pairs.select("artist_no", "other_no", F.lit(0).alias("shared"))


def _rank_pairs(pairs: DataFrame, artists: DataFrame, k: int) -> DataFrame:
    """Join artist names, add heavy listeners to the counts and keep the top ``k`` per artist."""
    other_artists = artists.selectExpr(
        "artist_no AS other_no",
        "artist AS other_artist",
        "listeners AS other_listeners",
        "signature AS other_signature",
    )
    enriched = lookup(
        lookup(pairs, artists, "artist_no", "left"), other_artists, "other_no", "left"
    )
    shared_heavy_count = F.bit_count(
        F.col("signature").bitwiseAND(F.col("other_signature"))
    )
    pair_counts = enriched.withColumn("shared", F.col("shared") + shared_heavy_count)
    union_size = F.col("listeners") + F.col("other_listeners") - F.col("shared")
    return top_per_group(
        pair_counts, "artist_no", [F.desc("shared"), "other_no"], k
    ).select(
        "artist",
        "place",
        "other_artist",
        F.col("shared").alias("shared_listeners"),
        (F.col("shared") / union_size).alias("overlap"),
    )
