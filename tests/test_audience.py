"""Test co-listening, connected components, spelling variants and sketches against brute force."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from earshot.operators.co_listening import PartitionSizes, find_co_listened_artists
from earshot.operators.components import listening_components
from earshot.plans import audience, ratings
from tests import brute_force
from tests.brute_force import Play
from tests.support import assert_rows, plays_table


def listeners_by_artist(plays):
    listeners = defaultdict(set)
    for play in plays:
        listeners[play.artist].add(play.user_name)
    return listeners


def expected_co_listened_artists(plays, k):
    listeners, rows = listeners_by_artist(plays), []
    for artist, users in listeners.items():
        overlaps = [
            (-len(users & listeners[other]), other)
            for other in listeners
            if other != artist
        ]
        for rank, (neg_count, other) in enumerate(sorted(overlaps)[:k], start=1):
            if neg_count:
                rows.append(
                    (
                        artist,
                        rank,
                        other,
                        -neg_count,
                        -neg_count / len(users | listeners[other]),
                    )
                )
    return rows


def expected_components(plays):
    components = []
    for users in listeners_by_artist(plays).values():
        connected = [component for component in components if component[0] & users]
        components = [component for component in components if not component[0] & users]
        components.append(
            (users.union(*(c[0] for c in connected)), 1 + sum(c[1] for c in connected))
        )
    return [
        (user, min(users), len(users), artist_count)
        for users, artist_count in components
        for user in users
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        PartitionSizes(basket=6),
        PartitionSizes(
            basket=6, signature_bits=2, listens_per_task=150, listens_per_band=200
        ),
    ],
    ids=["signatures", "long histories in pieces"],
)
def test_co_listening_is_exact_regardless_of_partitioning(spark, configure, sizes):
    rng = random.Random(5)
    artists = [f"artist {i}" for i in range(120)]
    plays = [
        Play(f"guest {n}", artist)
        for n in range(4)
        for artist in rng.sample(artists, 70)
    ]
    for user in range(100):
        plays += [
            Play(f"user {user}", a)
            for a in rng.choices(artists[:80], k=rng.randint(1, 9))
        ]
    plays += [Play("hermit", "unshared"), *plays[:50]]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    plays_df = plays_table(spark, plays)
    expected = expected_co_listened_artists(plays, 4)
    assert_rows(find_co_listened_artists(plays_df, 4, sizes), expected)
    artist_subset = {play.artist for play in plays[::40]}
    filtered_df = find_co_listened_artists(
        plays_df, 4, sizes, only=plays_df.filter(plays_df["artist"].isin(artist_subset))
    )
    assert_rows(filtered_df, [row for row in expected if row[0] in artist_subset])


def test_components_match_brute_force(spark, data_dir):
    expected = expected_components(brute_force.base(data_dir))
    assert_rows(audience.listening_components(spark, data_dir), expected)


def test_long_chains_are_contracted_in_parallel_passes(spark):
    plays = [
        Play(f"{chain} user {i}", f"{chain} artist {i + offset}")
        for chain, length in [("long", 300), ("short", 3)]
        for i in range(length)
        for offset in (0, 1)
    ]
    plays += [Play("same name", "alone"), Play("other", "same name")]
    components_df = listening_components(plays_table(spark, plays), links_per_task=20)
    assert_rows(components_df, expected_components(plays))


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_listener_estimates_are_within_tolerance_and_play_totals_are_exact(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    plays = brute_force.base(input_dir) + brute_force.delta(input_dir)
    requests = brute_force.requests(input_dir)
    plays += [Play(r.user_name, r.artist) for r in requests if r.artist is not None]
    listeners = listeners_by_artist(plays)
    totals = Counter()
    for play in plays:
        totals[play.artist] += play.plays
    rows = audience.approx_artist_listeners(spark, input_dir).collect()
    assert sorted((row.artist, row.plays) for row in rows) == sorted(totals.items())
    counts = [(row.listeners, len(listeners[row.artist])) for row in rows]
    assert all(
        abs(estimate - exact) <= max(3, 0.2 * exact) for estimate, exact in counts
    )
    within_tolerance = [
        abs(estimate - exact) <= max(1, 0.05 * exact) for estimate, exact in counts
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_quantile_estimates_are_within_rank_error_bound(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    values = {}
    for split in ("training", "validation", "test"):
        plays = brute_force.base(input_dir, split)
        values[split, "plays"] = sorted(play.plays for play in plays)
        values[split, "rating"] = sorted(
            rating for *_, rating in brute_force.rating_triples(plays)
        )
    rows = sorted(ratings.approx_rating_quantiles(spark, input_dir).collect())
    assert len({row[:3] for row in rows}) == len(rows) == 7 * len(values)
    assert rows == sorted(rows, key=lambda row: (row.folder, row.measure, row.estimate))
    for row in rows:
        sorted_values = values[row.folder, row.measure]
        target_rank = len(sorted_values) * row.percentile / 100
        tolerance = len(sorted_values) / 1000 + 1
        assert row.value_count == len(sorted_values) and row.estimate in sorted_values
        assert bisect_left(sorted_values, row.estimate) <= target_rank + tolerance
        assert bisect_right(sorted_values, row.estimate) >= target_rank - tolerance
