"""The matrix factorization model and its training settings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for alternating least squares (ALS)."""

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularization) <= 0:
            raise ValueError(
                f"rank, iterations and regularization must be positive: {self}"
            )


# The production settings, and the three candidates for model comparison in evaluation order.
PRODUCTION_SETTINGS = Settings()
CANDIDATE_SETTINGS = (
    Settings(rank=10, regularization=0.01),
    Settings(rank=10, regularization=0.1),
    Settings(rank=5, regularization=0.1),
)


@dataclass(frozen=True)
class FactorModel:
    """One factor vector per user and per artist; a pair's score is their dot product.

    ``users`` has the columns (user_id, features) and ``artists`` has (artist_id, features).
    Every vector has length ``rank``.
    """

    users: DataFrame
    artists: DataFrame
    rank: int = PRODUCTION_SETTINGS.rank

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of ``user`` and ``artist`` vectors, cached after the first access."""
        return {"user": 0, "artist": 0} | dict(
            self.vectors().groupBy("side").count().collect()
        )

    def vectors(self) -> DataFrame:
        """Return the union of user and artist factors as (side, id, features)."""
        users, artists = (
            factors.select(
                F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), "features"
            )
            for side, factors in (("user", self.users), ("artist", self.artists))
        )
        return users.unionByName(artists)
