"""Alternating least squares (ALS) implemented with joins and aggregations.

The same equations are solved at every data size, and initial factors depend only on id and seed.
Up to rounding, the model is therefore independent of the cluster and of the ratings' partitioning.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.ids import ID_COLUMNS, OPPOSITE_ID_COLUMN
from earshot.model import FactorModel, Settings
from earshot.operators.half_step import solve_factors, materialize_factors
from earshot.operators.joins import (
    FIELD_BYTES,
    broadcast_if_within_limit,
    lookup,
    get_repeated_broadcast_limit,
)
from earshot.operators.rating_tiles import Tiles
from earshot.scratch import materialize, materialize_with_totals
from earshot.session import cached, run_concurrently, configured

# Tile size is already bounded, and checking the Arrow batch size per row costs more than the row.
UNLIMITED_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(
    2**31 - 1
)


class IterationResult(NamedTuple):
    """User and artist factors after one iteration, as returned by ``solve_factors``."""

    users: DataFrame
    artists: DataFrame

    def model(self, rank: int) -> FactorModel:
        """Build a model, casting the factors to the single precision used for storage."""
        features = F.col("features").cast("array<float>")
        return FactorModel(
            *(factors.select(key, features) for factors, key in zip(self, ID_COLUMNS)),
            rank,
        )


class RatingStats(NamedTuple):
    """Each side's per-id ``rating_count`` table and distinct id count, plus the total ratings."""

    tables: dict[str, DataFrame]
    counts: dict[str, int]
    ratings: int

    @classmethod
    def of(cls, triples: DataFrame) -> RatingStats:
        def count_ratings(key: str) -> tuple[DataFrame, dict[str, int]]:
            rating_counts = triples.groupBy(key).agg(F.count("*").alias("rating_count"))
            return materialize_with_totals(
                rating_counts, ids=F.count("*"), ratings=F.sum("rating_count")
            )

        results = run_concurrently(
            triples.sparkSession, *(partial(count_ratings, key) for key in ID_COLUMNS)
        )
        tables, totals = (dict(zip(ID_COLUMNS, values)) for values in zip(*results))
        id_counts = {key: totals[key]["ids"] for key in ID_COLUMNS}
        return cls(tables, id_counts, totals["user_id"]["ratings"])


@dataclass(frozen=True)
class PartitionedRatings(ABC):
    """Ratings partitioned for ALS training.

    If ``confidence`` is set, ratings are implicit feedback: a rated pair has a target of 1, and its
    weight exceeds that of unrated pairs by ``confidence`` times the rating.
    """

    ids: RatingStats
    confidence: float | None

    @property
    def user_ids(self) -> DataFrame:
        return self.ids.tables["user_id"].select("user_id")

    def fit(self, settings: Settings) -> FactorModel:
        """Run all iterations from randomly initialized factors and return the model."""
        initial_factors = _init_random_vectors(self.user_ids, settings)
        return (
            deque(self.iterate(settings, initial_factors), maxlen=1)
            .pop()
            .model(settings.rank)
        )

    def iterate(
        self, settings: Settings, user_factors: DataFrame
    ) -> Iterator[IterationResult]:
        """Refit artists and then users, starting from ``user_factors``, and yield each iteration.

        Each result is materialized, so losing an executor reruns only its own tasks. With no
        ratings, a single empty iteration is yielded.
        """
        for _ in range(settings.iterations if self.ids.ratings else 1):
            artist_factors = self._half_step("artist_id", user_factors, settings)
            user_factors = self._half_step("user_id", artist_factors, settings)
            yield IterationResult(user_factors, artist_factors)

    @abstractmethod
    def _half_step(
        self, key: str, fixed_factors: DataFrame, settings: Settings
    ) -> DataFrame:
        """Solve and materialize one side's factors, given those of all rated ids on the other."""

    def _background(self, fixed_factors: DataFrame, rank: int) -> np.ndarray | float:
        return (
            0.0
            if self.confidence is None
            else _compute_gram_matrix(fixed_factors, rank)
        )


@dataclass(frozen=True)
class RatingPairs(PartitionedRatings):
    """Least-squares terms per (user, artist) pair, stored once per side and clustered by its id.

    Clustering lets partial aggregation reduce nearly every id to a single row of sums.
    """

    by_key: dict[str, DataFrame]

    @classmethod
    def of(
        cls,
        triples: DataFrame,
        confidence: float | None = None,
        stats: RatingStats | None = None,
    ) -> RatingPairs:
        """Aggregate (user_id, artist_id, rating) rows by pair and materialize the result."""
        count, rating_sum = F.count("*"), F.sum("rating")
        weight, target = count.cast("double"), rating_sum
        if confidence is not None:
            weight = confidence * rating_sum
            target = count + confidence * rating_sum
        sum_of_squares = F.sum(F.col("rating") * F.col("rating"))
        terms = {
            "count": count,
            "squares": sum_of_squares,
            "weight": weight,
            "target": target,
        }
        pairs = triples.groupBy(ID_COLUMNS).agg(
            *(term.alias(name) for name, term in terms.items())
        )

        def cluster_by(key: str) -> DataFrame:
            # Unlike repartitioning, rebalancing can split a skewed key across multiple files.
            return materialize(pairs.hint("rebalance", key).sortWithinPartitions(key))

        tables = run_concurrently(
            triples.sparkSession, *(partial(cluster_by, key) for key in ID_COLUMNS)
        )
        return cls(
            stats or RatingStats.of(triples), confidence, dict(zip(ID_COLUMNS, tables))
        )

    def refit(
        self, key: str, fixed_factors: DataFrame, settings: Settings
    ) -> DataFrame:
        """Run ``solve_factors`` for one side, given the factors of all rated ids on the other."""
        join_key = OPPOSITE_ID_COLUMN[key]
        rank = settings.rank
        vectors = fixed_factors.select(join_key, F.col("features").alias("partner"))
        vectors = broadcast_if_within_limit(
            vectors, _estimate_vector_bytes(self.ids.counts[join_key], rank)
        )
        terms = lookup(self.by_key[key], vectors, join_key)
        gram_matrix = self._background(fixed_factors, rank)
        return solve_factors(terms, [key], rank, settings.regularization, gram_matrix)

    def _half_step(
        self, key: str, fixed_factors: DataFrame, settings: Settings
    ) -> DataFrame:
        return materialize_factors(self.refit(key, fixed_factors, settings))


@dataclass(frozen=True)
class RatingTiles(PartitionedRatings):
    """Ratings split into ``Tiles`` per side, with the opposite side's factors shuffled to them."""

    by_key: dict[str, Tiles]

    def _half_step(
        self, key: str, fixed_factors: DataFrame, settings: Settings
    ) -> DataFrame:
        gram_matrix = self._background(fixed_factors, settings.rank)
        return self.by_key[key].refit(
            fixed_factors, settings, self.confidence, gram_matrix
        )


@contextmanager
def arranged(
    triples: DataFrame, rank: int, confidence: float | None = None
) -> Iterator[PartitionedRatings]:
    """Partition ratings for models of up to ``rank``. Fitted factors remain valid after exit.

    Small factor tables are broadcast at every step; larger ones are shuffled to cached tiles.
    """
    spark = triples.sparkSession
    stats = RatingStats.of(triples)
    if _estimate_vector_bytes(sum(stats.counts.values()), rank) <= max(
        get_repeated_broadcast_limit(spark), 0
    ):
        yield RatingPairs.of(triples, confidence, stats)
        return
    with configured(spark, *UNLIMITED_BATCH_BYTES_CONF):
        tile_builders = (
            partial(Tiles.of, triples, key, stats.tables, stats.ratings)
            for key in ID_COLUMNS
        )
        user_tiles, artist_tiles = run_concurrently(spark, *tile_builders)
        with cached(user_tiles.rows), cached(artist_tiles.rows):
            # Spark only uses a cached DataFrame's partitioning once the cache is populated.
            run_concurrently(spark, user_tiles.rows.count, artist_tiles.rows.count)
            yield RatingTiles(
                stats, confidence, dict(zip(ID_COLUMNS, (user_tiles, artist_tiles)))
            )


def _estimate_vector_bytes(count: int, rank: int) -> int:
    return count * (3 * FIELD_BYTES + 8 * rank)


def _init_random_vectors(users: DataFrame, settings: Settings) -> DataFrame:
    """Initialize factors in [0, 1) by hashing id and seed, so task retries are deterministic."""
    hashes = (
        F.xxhash64("user_id", F.lit(settings.seed), F.lit(i))
        for i in range(settings.rank)
    )
    return users.withColumn(
        "features", F.array(*(F.pmod(value, 2**20) / 2**20 for value in hashes))
    )


def _compute_gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix of one side's factor vectors."""
    sum_exprs = (
        f"sum(features[{a}] * features[{b}])" for a, b in product(range(rank), repeat=2)
    )
    return np.array(vectors.selectExpr(*sum_exprs).first(), float).reshape(rank, rank)
