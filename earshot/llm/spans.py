"""Find, summarize and replace text spans. Offsets are in code points; ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.llm.batches import to_string_list


def find_matching_texts(texts: pa.Array, pattern: str) -> Iterable[tuple[int, str]]:
    """Return (row index, text) for texts matching ``pattern``, using native, linear-time RE2."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    )
    return zip(
        row_indices.tolist(), to_string_list(texts.take(row_indices)), strict=True
    )


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace each (start, end) span. Overlapping spans merge and use the first one's string."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda span: (span[0], -span[1])
    ):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def summarize_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build report columns from a sorted array of (kind, start, end).

    Returns a count for each of ``base_kinds``, the SHA-256 of the serialized spans of those kinds,
    and all spans serialized. Spans are serialized as comma-separated ``kind:start:end`` entries.
    """

    def make_kind_filter(*kinds: str) -> Callable[[Column], Column]:
        return lambda span: span["kind"].isin(*kinds)

    def serialize(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    counts = (
        F.size(F.filter(spans, make_kind_filter(kind))).cast("bigint")
        for kind in base_kinds
    )
    return [
        *(
            count.alias(f"n_{kind}")
            for kind, count in zip(base_kinds, counts, strict=True)
        ),
        F.sha2(serialize(F.filter(spans, make_kind_filter(*base_kinds))), 256).alias(
            "base_sha256"
        ),
        serialize(spans).alias("spans"),
    ]
