"""Exact token counts for documents of any size.

Long texts are split into overlapping chunks, which are tokenized independently with offsets. Tokens
near a chunk's edges may be wrong, so adjacent chunks are merged at a stable token boundary: one
that both have in their overlap and that does not depend on context. If an overlap has none, the
text is retried with larger overlaps, until in the worst case it is a single chunk.
"""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import map_slices, apply_arrow_udf, to_string_list
from earshot.llm.chunk_encoder import ENCODED_CHUNK_SCHEMA, ChunkEncoder
from earshot.llm.columns import (
    join_lookup,
    hash_content,
    sanitize_text,
    with_struct_fields,
)
from earshot.operators.joins import broadcast_if_within_limit, lookup
from earshot.scratch import materialize, materialize_with_totals

# Sizes in characters. Each chunk is extended by OVERLAP on both sides.
CHUNK, OVERLAP = 2**15, 64
OVERLAP_GROWTH_FACTOR = 8
# Size of one content hash and its token count in a broadcast table.
ENTRY_BYTES = 80


def count_tokens(
    docs: DataFrame, encoder: ChunkEncoder, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """Add ``n_tokens``, equal to the count from encoding each text without chunking.

    Any existing column of that name is replaced. Null or empty texts have 0 tokens. All stable
    boundaries in an overlap give the same count. Identical long texts are encoded once, duplicate
    rows are preserved, other columns may be null, and empty input returns an empty result.
    """
    if overlap < max(1, encoder.longest_special) or chunk < 2 * overlap:
        raise ValueError(
            "an overlap must hold any special token, and a chunk two overlaps"
        )
    text = sanitize_text()
    is_long = F.length(text) > chunk
    content_hash = hash_content(text)
    long_texts = docs.filter(is_long).select(
        content_hash.alias("address"), text.alias("text")
    )
    long_text_counts = _count_long_text_tokens(long_texts, encoder, chunk, overlap)
    joined = join_lookup(docs, F.when(is_long, content_hash), long_text_counts)
    short_text_count = apply_arrow_udf(
        encoder.count, "bigint", F.when(is_long, "").otherwise(text)
    )
    return joined.withColumn("n_tokens", F.coalesce("n_tokens", short_text_count))


def _count_long_text_tokens(
    texts: DataFrame, encoder: ChunkEncoder, chunk: int, overlap: int
) -> DataFrame:
    """Return (address, n_tokens) for each distinct (address, text) row."""
    results, pending, size_bytes = [], texts, 0
    while True:
        counts, totals = materialize_with_totals(
            _merge_chunk_counts(
                _encode(pending, encoder, max(chunk, 2 * overlap), overlap)
            ),
            done=F.count("n_tokens"),
            failed=F.count_if(F.isnull("n_tokens")),
        )
        results.append(counts.dropna())
        size_bytes += totals["done"] * ENTRY_BYTES
        if not totals["failed"]:
            return broadcast_if_within_limit(
                reduce(DataFrame.union, results), size_bytes
            )
        failed = counts.filter(F.isnull("n_tokens")).select("address")
        failed = broadcast_if_within_limit(failed, totals["failed"] * ENTRY_BYTES)
        pending = lookup(texts, failed, "address", "left_semi")
        overlap = overlap * OVERLAP_GROWTH_FACTOR


def _encode(
    texts: DataFrame, encoder: ChunkEncoder, chunk: int, overlap: int
) -> DataFrame:
    """Encode chunks as (address, number, tokens, head, tail). Deduplication rebalances them too."""
    schema = "address binary, number int, start int, text string"
    chunks = map_slices(
        texts, partial(_split_into_chunks, chunk, overlap), schema
    ).distinct()
    tail_start = (F.col("number").cast("bigint") + 1) * chunk - overlap
    encode_batch = partial(encoder.encode_chunks, overlap)
    encoded = apply_arrow_udf(
        encode_batch, ENCODED_CHUNK_SCHEMA, F.col("text"), F.col("start"), tail_start
    )
    return materialize(with_struct_fields(chunks, encoded).drop("start", "text"))


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return (address, n_tokens), with a null count if adjacent chunks share no stable boundary."""
    previous_tails = chunks.select(
        "address", (F.col("number") + 1).alias("number"), "tail"
    )
    joined = chunks.drop("tail").join(previous_tails, ["address", "number"], "left")
    overlap_counts = F.map_values(
        F.map_zip_with("head", "tail", lambda _, head, tail: head + tail)
    )
    net_tokens = F.col("tokens") - F.when(F.col("number") == 0, 0).otherwise(
        F.array_min(overlap_counts)
    )
    total = F.when(F.count(net_tokens) == F.count("*"), F.sum(net_tokens))
    return joined.groupBy("address").agg(total.alias("n_tokens"))


def _split_into_chunks(chunk: int, overlap: int, batch: pa.RecordBatch) -> dict:
    rows = []
    for content_hash, text in zip(
        to_string_list(batch["address"]), to_string_list(batch["text"]), strict=True
    ):
        for chunk_index, boundary in enumerate(
            [0, *range(chunk, len(text) - overlap, chunk)]
        ):
            start = max(0, boundary - overlap)
            rows.append(
                (
                    content_hash,
                    chunk_index,
                    start,
                    text[start : boundary + chunk + overlap],
                )
            )
    return dict(
        zip(
            ("address", "number", "start", "text"), zip(*rows, strict=True), strict=True
        )
    )
