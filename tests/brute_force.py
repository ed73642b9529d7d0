"""Brute-force Python reference implementations for validating the Spark results."""

from collections import Counter, defaultdict, namedtuple

import numpy as np
import pyarrow.parquet as pq

Play = namedtuple("Play", "user_name artist plays folder", defaults=[1, None])
Request = namedtuple("Request", "received_at request_no user_name artist")


def trim(text):
    return text.strip("".join(map(chr, range(33))))


def name_id(name):
    hash_code = 0
    for code_unit in np.frombuffer(name.encode("utf-16-le"), "<u2").tolist():
        hash_code = (hash_code * 31 + code_unit) % 2**32
    return hash_code - 2**32 * (hash_code >= 2**31)


def split_fields(line, separator):
    parts = line.split(separator)
    while parts and not parts[-1]:
        parts.pop()
    return parts


def parse_int(text):
    digits = text[1:] if text[:1] in ("+", "-") else text
    if digits.isascii() and digits.isdigit() and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def base(data_dir, folder=None):
    return [
        Play(trim(row["user_name"]), trim(row["artist"]), row["plays"], row["folder"])
        for row in table(data_dir, "play_counts")
        if None not in (row["user_name"], row["artist"], row["plays"])
        and folder in (None, row["folder"])
    ]


def delta(data_dir):
    lines = (
        split_fields(row["line"], ":##:") for row in table(data_dir, "delta_lines")
    )
    return [Play(trim(parts[0]), trim(parts[2])) for parts in lines if len(parts) >= 3]


def export(data_dir):
    """Return the valid plays in the raw export, keyed by line number."""
    lines = {
        row["line_no"]: row["line"].split("\t") for row in table(data_dir, "play_lines")
    }
    return {
        line_no: Play(trim(parts[0]), trim(parts[2]), parse_int(trim(parts[3])))
        for line_no, parts in lines.items()
        if len(parts) >= 4 and parse_int(trim(parts[3])) is not None
    }


def requests(data_dir):
    """Return the requests sorted by arrival time; ``artist`` is None for malformed lines."""
    records = []
    for row in table(data_dir, "request_lines"):
        parts = [trim(part) for part in split_fields(row["line"], "::")]
        user = parts[0] if parts else ""
        artist = parts[3] if len(parts) >= 4 else None
        records.append(Request(row["received_at"], row["request_no"], user, artist))
    return sorted(records)


def vectors(data_dir, side):
    rows = table(data_dir, f"{side}_factors")
    return {row[f"{side}_id"]: np.array(row["features"]) for row in rows}


def sum_plays(plays):
    totals = Counter()
    for play in plays:
        totals[play.user_name, play.artist] += play.plays
    return [Play(*pair, total) for pair, total in totals.items()]


def rating_triples(plays):
    """Return (user id, artist id, rating) per play, skipping users whose maximum play count is 0."""
    max_plays = {}
    for play in plays:
        max_plays[play.user_name] = max(
            play.plays, max_plays.get(play.user_name, play.plays)
        )
    return [
        (
            name_id(play.user_name),
            name_id(play.artist),
            play.plays * 10 / max_plays[play.user_name],
        )
        for play in plays
        if max_plays[play.user_name]
    ]


def user_histories(plays):
    histories = defaultdict(set)
    for play in plays:
        histories[name_id(play.user_name)].add(name_id(play.artist))
    return histories


def max_name_by_id(names):
    return {name_id(name): name for name in sorted(set(names))}


def variance(ratings):
    return np.var([rating for *_, rating in ratings])


def squared_errors(ratings, user_factors, artist_factors):
    return [
        (rating - user_factors[user] @ artist_factors[artist]) ** 2
        for user, artist, rating in ratings
        if user in user_factors and artist in artist_factors
    ]


def transpose_ratings(ratings):
    return [(artist, user, rating) for user, artist, rating in ratings]


def solve_ridge(ratings, fixed_factors, regularization=0.01):
    """Return ridge-fitted factors and usable rating counts by id, from (id, fixed id, rating) triples."""
    samples_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            samples_by_id[entity_id].append((fixed_factors[fixed_id], rating))
    fitted_factors = {}
    for entity_id, samples in samples_by_id.items():
        features, targets = (np.array(column) for column in zip(*samples))
        gram = features.T @ features + regularization * len(samples) * np.eye(
            features.shape[1]
        )
        fitted_factors[entity_id] = np.linalg.solve(gram, features.T @ targets)
    return fitted_factors, {
        entity_id: len(samples) for entity_id, samples in samples_by_id.items()
    }


def top_k_matches(query, candidates, k=10, excluded_ids=()):
    """Return the top ``k`` (id, score) pairs by dot product, breaking ties by lowest id."""
    scored = [
        (-sum((query * vector).tolist()), key) for key, vector in candidates.items()
    ]
    return [(key, -score) for score, key in sorted(scored) if key not in excluded_ids][
        :k
    ]
