"""Test corpus builders and reference implementations. All texts are synthetic."""

import hashlib
import random
import re
import string
from functools import cache

import pyarrow as pa
from pyspark.sql import functions as F

from earshot.sources.tables import create_small_df
from tests.odd_tables import write_rows

TEXTS_SCHEMA = "doc_id bigint, text string"
COLUMNS = {
    "documents": [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ],
    "labels": [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())],
    "benchmark": [("item_id", pa.int64()), ("text", pa.string())],
    "pages": [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())],
}


@cache
def vocabulary():
    rng = random.Random(0)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(3_000)
    ]


def random_text(seed, count):
    """Generate a text of ``count`` random words from the synthetic vocabulary."""
    return " ".join(random.Random(seed).choices(vocabulary(), k=count))


# Exceeds the slice, chunk and block size of every operator.
LONG_TEXT = random_text("long", 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "twice the same",
    "twice the same",
    "It's 12,345 o'clock\u00a0now!!  \n\n\tThey'LL   go \u2003 on\x1c\x85 ",
    "İstanbul STRASSE ǅ e\u0301 Привет, мир. 你好，世界 🎸🎸 ٣٤ Ⅷ\x00end",
    "a<|endoftext|> b <|endoftext|><|endoftext",
    LONG_TEXT,
]
# Names the operators use for their output and intermediate columns.
CLASHING_COLUMNS = """
    address aside best blob_id bucket cell component_id count decoded entities evidence fingerprint
    hits holder host kept lang_pred leaks n_shingles n_tokens n_words path pattern place result
    revealing_terms row row_key rule rules sanitised score secrets signature spans table_key term
    terms token token_ids toxic trusted verdict word words
""".split()


def with_clashing_columns(docs):
    """Add each column in ``CLASHING_COLUMNS``, with its own name as the value."""
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def texts_table(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)


def collect_by_doc_id(df, *columns):
    """Collect ``columns`` sorted by ``doc_id``: scalars for a single column, otherwise tuples."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def write_corpus(folder, **tables):
    """Write all corpus tables; any not provided are written empty."""
    for name, columns in COLUMNS.items():
        write_rows(folder / f"{name}.parquet", columns, tables.get(name, []))
    return str(folder)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def span_report(spans, kinds):
    """Return the count per kind and the checksum of the (kind, start, end) spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return *counts, sha256(",".join(":".join(map(str, span)) for span in sorted_spans))
