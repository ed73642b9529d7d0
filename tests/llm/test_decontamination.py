"""Tests for benchmark decontamination: edit distance, recall on injected passages and edge cases."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import queries
from earshot.llm.cgk import SearchConfig, choose_embeddings, find_closest_passage
from earshot.llm.decontamination import find_leaks
from earshot.sources.tables import create_small_df
from tests import brute_force
from tests.llm.support import LONG_TEXT, collect_by_doc_id, random_text, texts_table
from tests.support import executed_plan

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def items_table(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def distances(item, window, free_start):
    """Return the edit distance from ``item`` to each prefix of ``window``.

    With ``free_start``, use the closest substring ending at each position instead of the prefix.
    """
    row = [0 if free_start else j for j in range(len(window) + 1)]
    for i, item_symbol in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, window_symbol in enumerate(window):
            row.append(
                min(
                    prev_row[j] + (item_symbol != window_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def apply_random_edits(item, rng, n_edits):
    words = item.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["", "changed", f"added {words[index]}"])
    return " ".join(words)


@settings(max_examples=200, deadline=None, database=None)
@given(item=SYMBOLS, window=SYMBOLS)
def test_find_closest_passage_returns_exact_distance_and_span(item, window):
    edits, start, end = find_closest_passage(item, window)
    assert edits == min(distances(item, window, True))
    assert edits == distances(item, window[start:end], False)[-1]


def test_report_finds_all_verbatim_leaks_without_false_positives(
    spark, medium_dir, texts
):
    items = brute_force.table(medium_dir, "benchmark")
    rows = collect_by_doc_id(
        queries.benchmark_leaks(spark, medium_dir), "contaminated", "leaks"
    )
    for text, (contaminated, leaks) in zip(texts, rows, strict=True):
        expected_ids = {item["item_id"] for item in items if item["text"] in text}
        assert {
            leak.item_id for leak in leaks
        } == expected_ids and contaminated == bool(expected_ids)


def test_meets_target_recall_at_max_edits_and_verifies_all_matches(spark):
    rng = random.Random(0)
    items = [random_text(seed, rng.randint(8, 90)) for seed in range(300)]
    passages = [
        apply_random_edits(item, rng, SearchConfig().max_edits(len(item.split())))
        for item in items
    ]
    passages += [
        apply_random_edits(item, rng, len(item.split()) // 2) for item in items[:50]
    ]
    texts = [
        f"{random_text(n + 500, 9)} {passage} {random_text(n + 999, 9)}"
        for n, passage in enumerate(passages)
    ]
    docs = texts_table(spark, texts + items)
    benchmark = items_table(spark, list(enumerate(items)))
    leaks_by_doc = collect_by_doc_id(find_leaks(docs, benchmark), "leaks")
    assert sum(map(bool, leaks_by_doc[:300])) >= 0.9 * 300
    assert all(leaks_by_doc[len(texts) :])
    for text, leaks in zip(texts, leaks_by_doc):
        for leak in leaks:
            item = items[leak.item_id].split()
            assert (
                leak.edits
                == distances(item, text[leak.start : leak.end].split(), False)[-1]
            )
            assert leak.edits <= len(item) // 5


def test_short_items_require_exact_word_match(spark):
    items = ["quux", "red fox", "one two three", "north by north west", "?!"]
    contaminated_texts = [f"so {item.upper()}, then" for item in items[:4]]
    clean_texts = [
        "quuxes",
        "a red",
        "fox red",
        "one two four three",
        "north by south west",
        "?!",
        "",
    ]
    docs = texts_table(spark, contaminated_texts + clean_texts).coalesce(1)
    leaks_by_doc = collect_by_doc_id(
        find_leaks(docs, items_table(spark, list(enumerate(items)))), "leaks"
    )
    assert leaks_by_doc == [[(n, 3, 3 + len(items[n]), 0)] for n in range(4)] + [
        []
    ] * len(clean_texts)


def test_higher_recall_requires_more_embeddings():
    low, high = (
        len(choose_embeddings(32, SearchConfig(recall=recall)))
        for recall in (0.5, 0.99)
    )
    assert len(choose_embeddings(32, SearchConfig(edit_percent=0))) == 1 < low < high


def test_edge_case_leaks_are_independent_of_block_size(spark):
    question = "Which planet is closest to the sun?"
    chinese = "太阳系中哪颗行星离太阳最近"
    items = [(1, question), (1, question), (2, question), (None, chinese)]
    items += [(3, None), (4, "the sun")]
    reformatted = "🎸 WHICH planet, is closest\nto the SUN"
    texts = [
        reformatted,
        f"问题{chinese}呢",
        f"{LONG_TEXT} {question} {question}",
        None,
        "",
        "the sun",
    ]
    texts += ["Which planet is closest", "to the sun?"]
    docs = texts_table(spark, texts).coalesce(1)
    start = len(LONG_TEXT) + 1
    item_offsets = (1, 0), (2, 0), (4, 27)
    repeated_leaks = [
        (item_id, pos + offset, pos + 34, 0)
        for pos in (start, start + 36)
        for item_id, offset in item_offsets
    ]
    expected = [
        [(1, 2, 37, 0), (2, 2, 37, 0), (4, 30, 37, 0)],
        [(None, 2, 15, 0)],
        repeated_leaks,
        [],
        [],
    ]
    expected += [[(4, 0, 7, 0)], [], [(4, 3, 10, 0)]]
    single_block_result = find_leaks(docs, items_table(spark, items))
    assert collect_by_doc_id(single_block_result, "leaks") == expected
    assert "Exchange" not in executed_plan(single_block_result)
    assert (
        collect_by_doc_id(
            find_leaks(docs, items_table(spark, items), block_bytes=45), "leaks"
        )
        == expected
    )
