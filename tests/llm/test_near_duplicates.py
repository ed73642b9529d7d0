"""Tests for near-duplicate detection against an all-pairs reference implementation."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.llm import near_duplicates, queries
from earshot.llm.minhash import MinHash
from earshot.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from earshot.llm.stars import connected_components
from earshot.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    random_text,
    texts_table,
)
from tests.support import NO_BROADCASTS, assert_rows, simulate_executor_loss


def all_pairs_groups(texts):
    with duckdb.connect() as conn:
        conn.register(
            "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
        )
        return conn.sql(
            queries.load_reference_sql(queries.near_duplicate_groups)
        ).fetchall()


def mutate_words(text, rng, count):
    words = text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] += str(rng.random())
    return " ".join(words)


def test_report_matches_all_pairs_reference_after_executor_loss(
    spark, texts, corpus_of
):
    words = random_text(1, 104).split()
    at_threshold, below_threshold = (
        " ".join(part) for part in (words[:79], words[26:])
    )
    normalisation_cases = ["One  two\nTHREE", "one two three", "one two", "É é", "é é"]
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        *normalisation_cases,
        *EDGE_CASE_TEXTS,
        None,
        "",
        *texts,
    ]
    texts.append(f"{LONG_TEXT} and more")
    expected = sorted(all_pairs_groups(texts))
    assert [row[2] for row in expected[:8]] == [0, 0, 2, 3, 3, 5, 6, 7]
    report = queries.near_duplicate_groups(spark, corpus_of(texts))
    simulate_executor_loss(spark)
    assert_rows(report, expected)


def test_small_tiles_preserve_sparsely_connected_groups(spark, configure):
    configure(NO_BROADCASTS)
    rng = random.Random(2)
    original = random_text(2, 150)
    texts = [mutate_words(original, rng, rng.randint(2, 7)) for _ in range(60)]
    for _ in range(40):
        texts.append(mutate_words(rng.choice(texts[-10:]), rng, 3))
    texts += texts[5:6] * 50
    expected = all_pairs_groups(texts)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 60
    assert_rows(
        find_near_duplicates(texts_table(spark, texts), tile_documents=12), expected
    )


def test_deduplicates_repeated_ids_and_keeps_all_null_id_rows(spark):
    text_a = random_text(3, 30)
    text_b = random_text(4, 30)
    expected = [
        (1, max(text_a, text_b), "a"),
        (4, "alone", None),
        *[(None, text_a, "c")] * 2,
    ]
    rows = [
        *expected,
        (1, min(text_a, text_b), "b"),
        (2, text_a, "d"),
        (3, text_b, "e"),
        expected[1],
    ]
    assert_rows(
        drop_near_duplicates(
            create_small_df(spark, rows, f"{TEXTS_SCHEMA}, kept string")
        ),
        expected,
    )


@pytest.mark.parametrize(("strays", "tiles"), [(0, 0), (1, 60)])
def test_skewed_bucket_is_tiled_only_for_unconnected_documents(spark, strays, tiles):
    members = spark.range(6_000).selectExpr(
        "id doc_id", "9 n_shingles", "0 band", "7L bucket"
    )
    components = spark.range(1, 6_000 - strays).selectExpr(
        "id doc_id", "0L component_id"
    )
    sizes = (
        near_duplicates._build_comparison_tiles(members, components, 100)
        .groupBy("cell")
        .count()
        .collect()
    )
    assert len(sizes) == tiles
    assert all(size < 150 for _, size in sizes)


def test_signature_agreement_approximates_jaccard_similarity():
    minhash, agreements = MinHash(), []
    for seed in range(100):
        words = random_text(seed, 104).split()
        sketch = minhash.sketch(pa.array([" ".join(words), " ".join(words[:79])]))
        signature_a, signature_b = np.array(sketch["signature"].to_pylist())
        assert (signature_a == signature_b).any()
        agreements.append(
            (signature_a.view(np.uint16) == signature_b.view(np.uint16)).sum()
        )
    assert np.mean(agreements) == pytest.approx(96, abs=2)
    assert min(agreements) >= minhash.least_agreement() > 64


def test_finds_connected_components_of_permuted_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(-50, 150), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2_000, node) for node in range(1_000, 2_001)),
    ]
    components = connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint")
    )
    sizes = components.groupBy("component_id").agg(
        F.count("*"), F.count_distinct("doc_id")
    )
    assert_rows(sizes, [(-50, 199, 199), (1_000, 1_000, 1_000)])
