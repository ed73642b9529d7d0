"""Artist audience and play count statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.ordering import add_row_numbers
from earshot.operators.ratings import add_ratings

# 2**12 registers per HLL sketch give a standard error of 1.6%; small audiences are counted exactly.
SKETCH_PRECISION = 12
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def build_artist_chart(plays: DataFrame) -> DataFrame:
    """Return each artist's listeners, total_plays, mean_rating and popularity rank (``place``)."""
    totals = (
        add_ratings(plays)
        .groupBy("artist")
        .agg(
            F.count_distinct("user_name").alias("listeners"),
            F.sum("plays").alias("total_plays"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return add_row_numbers(
        totals, [F.desc("listeners"), F.desc("total_plays"), "artist"], "place"
    )


def compute_user_totals(plays: DataFrame) -> DataFrame:
    """Return row_count, artist_count, total_plays and max_plays for each user."""
    return plays.groupBy("user_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("artist").alias("artist_count"),
        F.sum("plays").alias("total_plays"),
        F.max("plays").alias("max_plays"),
    )


def estimate_listeners(
    plays: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return exact ``plays`` and estimated ``listeners`` per artist, shuffling only sketches."""
    # Hash the name because the sketch ignores empty strings, which are valid user names.
    sketch = F.hll_sketch_agg(F.xxhash64("user_name"), precision)
    return plays.groupBy("artist").agg(
        F.sum("plays").alias("plays"), F.hll_sketch_estimate(sketch).alias("listeners")
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return (group_col, measure, percentile, value_count, estimate), ignoring null values."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize(measure: str) -> Column:
        values = F.col(measure).cast("double")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(values).alias("value_count"),
            F.percentile_approx(values, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )

    return (
        df.groupBy(group_col)
        .agg(F.array(*map(summarize, measures)).alias("summaries"))
        .select(group_col, F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "position"))
        .select(group_col, "measure", "percentile", "value_count", "estimate")
    )
