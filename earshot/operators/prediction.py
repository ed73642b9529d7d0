"""Model predictions for given user-artist pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import dot
from earshot.model import FactorModel
from earshot.operators.joins import (
    FIELD_BYTES,
    broadcast_if_within_limit,
    lookup,
    disable_broadcast,
    get_repeated_broadcast_limit,
)
from earshot.scratch import materialize
from earshot.session import run_concurrently


def predict(model: FactorModel, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Add ``prediction`` to rows with a ``user_id`` and an ``artist_id``.

    Rows with an id missing from the model are dropped, or get a null prediction if
    ``keep_unknown`` is set.
    """
    prediction = score(model).alias("prediction")
    return with_vectors(model, df, keep_unknown).select(*df.columns, prediction)


def predict_with_models(models: Sequence[FactorModel], df: DataFrame) -> DataFrame:
    """Return each row once per model, with a 1-based ``model`` index and nullable ``prediction``.

    All models must contain the same ids. Their vectors are concatenated, so the input is joined
    once regardless of the number of models.
    """
    users, artists = run_concurrently(
        df.sparkSession,
        lambda: _concat_vectors([model.users for model in models], "user_id"),
        lambda: _concat_vectors([model.artists for model in models], "artist_id"),
    )
    ranks = [model.rank for model in models]
    slices = zip(ranks, accumulate(ranks, initial=0))
    scores = F.array(
        *(dot("user_vector", "artist_vector", rank, offset) for rank, offset in slices)
    )
    return (
        with_vectors(FactorModel(users, artists, sum(ranks)), df, keep_unknown=True)
        .select(*df.columns, F.posexplode(scores).alias("model", "prediction"))
        .withColumn("model", F.col("model") + 1)
    )


def with_vectors(
    model: FactorModel, df: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add ``user_vector`` and ``artist_vector``, broadcasting factor tables that are small enough.

    Users are joined first, while the rows are narrow and cheap to shuffle, so their broadcast
    threshold is lower.
    """
    row_bytes = 3 * FIELD_BYTES + 4 * model.rank
    for side, factors in (("user", model.users), ("artist", model.artists)):
        vectors = factors.select(
            f"{side}_id", F.col("features").alias(f"{side}_vector")
        )
        size_bytes = row_bytes * model.sizes[side]
        if side == "user" and size_bytes > get_repeated_broadcast_limit(
            df.sparkSession
        ):
            vectors = disable_broadcast(vectors)
        else:
            vectors = broadcast_if_within_limit(vectors, size_bytes)
        df = lookup(df, vectors, f"{side}_id", "left" if keep_unknown else "inner")
    return df


def get_known_ids(model: FactorModel, side: str) -> DataFrame:
    """Return the model's ``user`` or ``artist`` ids, with a broadcast hint if small enough."""
    factors = model.users if side == "user" else model.artists
    return broadcast_if_within_limit(
        factors.select(f"{side}_id"), FIELD_BYTES * model.sizes[side]
    )


def score(model: FactorModel) -> Column:
    """Return the dot product for a ``with_vectors`` row, or null if a vector is missing."""
    return dot("user_vector", "artist_vector", model.rank)


def _concat_vectors(factor_tables: list[DataFrame], join_key: str) -> DataFrame:
    joined = factor_tables[0]
    for factors in factor_tables[1:]:
        joined = joined.join(factors.withColumnRenamed("features", "more"), join_key)
        joined = joined.select(join_key, F.concat("features", "more").alias("features"))
    return materialize(joined)
