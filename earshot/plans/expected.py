"""Brute-force reference implementations of the queries, in DuckDB SQL.

A query's reference SQL is the ``.sql`` file of the same name in its package. Statements may use the
CTEs in ``terms.sql`` and the two macros below.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

SQL_MACROS = {
    "trimmed": r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')",
    "name_id": """((list_reduce(
        list_prepend(0::BIGINT, [unicode(c)::BIGINT FOR c IN regexp_extract_all({0}, '(?s).')]),
        lambda hash, code: (
            CASE WHEN code < 65536 THEN hash * 31 + code
            ELSE (hash * 31 + 55296 + (code - 65536) // 1024) * 31 + 56320 + code % 1024 END
        ) % 4294967296
    ) + 2147483648) % 4294967296 - 2147483648)""",
}


def expected_sql(query: Callable) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent.

    The result is a single SELECT over views named after the source tables.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return expand_sql(sql_file.read_text()) if sql_file.is_file() else None


def expand_sql(statement: str) -> str:
    """Make a statement self-contained by prepending the ``terms.sql`` CTEs and expanding macros."""
    shared_ctes = (resources.files(__package__) / "terms.sql").read_text()
    sql = f"{shared_ctes}SELECT * FROM (\n{statement})"
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.\[\]]+)\)"
    return re.sub(
        macro_pattern, lambda match: SQL_MACROS[match[1]].format(match[2]), sql
    )
