"""Incremental secret scanning, backed by a ledger of completed scans.

Each file version is a blob identified by its content hash. The ledger records which rule versions
have been applied to each blob and their findings. Only missing (blob, rule version) pairs are
scanned, so copied, moved or reverted files are skipped, and changing a rule reruns only that rule.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.files import HadoopPath
from earshot.kernels.arrays import unnest
from earshot.llm.batches import apply_arrow_udf, to_string_list
from earshot.llm.columns import (
    join_lookup,
    hash_content,
    get_unused_column_name,
    sanitize_text,
)
from earshot.llm.spans import replace_spans, find_matching_texts
from earshot.operators.joins import broadcast_if_within_limit, lookup
from earshot.scratch import materialize_with_totals
from earshot.sources.tables import read_parquet

FINDINGS_SCHEMA = "array<struct<rule_version: string, start: int, end: int>>"
LEDGER_SCHEMA = (
    f"blob_id binary, rule_versions array<string>, findings {FINDINGS_SCHEMA}"
)
REDACTION_MARKER = "[REDACTED]"
# Upper bound on the size of one blob id or finding in a broadcast table.
ENTRY_BYTES = 192


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose regex must be valid in both RE2 and Python.

    Matches are leftmost and non-overlapping. A match whose ``value`` group is shorter than
    ``min_value`` is discarded, and the search resumes after it.
    """

    kind: str
    pattern: str
    min_value: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule that changes whenever any of its fields does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        if self.min_value:
            matches = (
                match for match in matches if len(match["value"]) >= self.min_value
            )
        return [match.span() for match in matches]


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_value=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[^-]*(?:-[^-]+)*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})+)",
    ),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[A-Za-z0-9._%+-]+:[A-Za-z0-9._%+!$&*=~-]{4,}@"),
    SecretRule(
        "github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class Ledger:
    """A Parquet directory with one row per scan of a blob.

    The ledger is append-only and each row is self-contained, so it stays valid if a scan is
    interrupted or runs twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.folder = HadoopPath(spark, path)
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Read all (blob_id, rule_versions, findings) rows, including those from earlier rules."""
        paths = [self.folder.path] if self.folder.exists() else []
        return read_parquet(self.folder.spark, LEDGER_SCHEMA, paths)

    def update(self, file_versions: DataFrame, key_columns: Sequence[str]) -> int:
        """Scan each blob with its pending rules and return the number of blobs scanned.

        ``key_columns`` identify a row, such as path and commit, and are used to pick one row per
        blob. Texts are not shuffled as long as the blob list that selects them can be broadcast.
        """
        blobs = file_versions.select(
            hash_content(sanitize_text()).alias("blob_id"),
            F.xxhash64(*key_columns).alias("holder"),
            sanitize_text().alias("text"),
        )
        plan = self._plan(blobs)
        plan, counts = materialize_with_totals(
            plan, due=F.count_if("due"), odd=F.count_if("odd")
        )
        if counts["due"]:
            findings = apply_arrow_udf(
                partial(_scan_texts, self.rules),
                FINDINGS_SCHEMA,
                F.col("text"),
                F.col("rules"),
            )
            rule_versions = F.transform("rules", lambda index: self._versions()[index])
            entries = self._elected(blobs, plan, counts).select(
                "blob_id",
                rule_versions.alias("rule_versions"),
                findings.alias("findings"),
            )
            entries.distinct().write.mode("append").parquet(self.folder.path)
        return counts["due"]

    def findings(self) -> DataFrame:
        """Return (blob_id, secrets) for blobs with findings under the current rules."""
        all_findings = self.entries().select("blob_id", F.inline("findings"))
        rule_index = (
            F.array_position(self._versions(), F.col("rule_version")).cast("int") - 1
        )
        current_findings = all_findings.withColumn("rule", rule_index).filter(
            "rule >= 0"
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        secrets = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
            lambda s: F.struct(
                kinds[s["rule"]].alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
            ),
        )
        secrets_by_blob, totals = materialize_with_totals(
            current_findings.groupBy("blob_id").agg(secrets.alias("secrets")),
            entries=F.sum(F.size("secrets") + 1),
        )
        return broadcast_if_within_limit(
            secrets_by_blob, totals["entries"] * ENTRY_BYTES
        )

    def _plan(self, blobs: DataFrame) -> DataFrame:
        """Return each blob's representative row (``elected``) and pending rule indices (``rules``).

        ``due`` flags blobs with pending rules; ``odd`` flags already scanned or duplicated blobs.
        """
        blob_stats = blobs.groupBy("blob_id").agg(
            F.min("holder").alias("elected"), F.count("*").alias("copies")
        )
        applied_versions = F.flatten(F.collect_set("rule_versions")).alias("seen")
        history = blob_stats.join(
            self.entries().groupBy("blob_id").agg(applied_versions), "blob_id", "left"
        )
        pending_rules = F.filter(
            self._numbers(),
            lambda index: F.isnull("seen")
            | ~F.array_contains("seen", self._versions()[index]),
        )
        is_scanned_or_duplicate = (F.isnotnull("seen") | (F.col("copies") > 1)).alias(
            "odd"
        )
        plan = history.select(
            "blob_id", "elected", pending_rules.alias("rules"), is_scanned_or_duplicate
        )
        return plan.withColumn("due", F.size("rules") > 0)

    def _elected(
        self, blobs: DataFrame, plan: DataFrame, counts: dict[str, int]
    ) -> DataFrame:
        """Select the rows to scan and their ``rules`` by joining the smaller subset of the plan.

        In an incremental scan that is the ``due`` blobs. In an initial scan it is the ``odd``
        blobs, and all others are scanned with every rule.
        """
        flag_column = min(counts, key=counts.get)
        size_bytes = counts[flag_column] * (ENTRY_BYTES + 4 * len(self.rules))
        plan_subset = broadcast_if_within_limit(plan.filter(flag_column), size_bytes)
        joined = lookup(
            blobs, plan_subset, "blob_id", "inner" if flag_column == "due" else "left"
        )
        rows_to_scan = joined.filter("elected IS NULL OR (due AND holder = elected)")
        return rows_to_scan.withColumn("rules", F.coalesce("rules", self._numbers()))

    def _numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(len(self.rules) - 1))

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])


def find_secrets(
    file_versions: DataFrame,
    ledger: Ledger,
    key_columns: Sequence[str] = ("doc_id",),
    output_column: str = "secrets",
) -> DataFrame:
    """Update the ledger and add the findings for each row's text as ``output_column``.

    The column is an array of (kind, start, end), sorted by start and then by rule order. It
    replaces any existing column of that name. Texts are scanned in full; null or empty texts have
    no findings. Identical texts get identical findings, whether their ``key_columns`` are distinct,
    duplicated or null. Empty input returns an empty result and leaves the ledger unchanged.
    """
    ledger.update(file_versions, key_columns)
    findings = ledger.findings().withColumnRenamed("secrets", output_column)
    joined = join_lookup(file_versions, hash_content(sanitize_text()), findings)
    return joined.withColumn(output_column, F.coalesce(output_column, F.array()))


def redact_secrets(
    docs: DataFrame, ledger: Ledger, key_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace each finding with ``REDACTION_MARKER``, leaving other texts and nulls unchanged."""
    temp_column = get_unused_column_name(docs, "secrets")
    text_to_redact = F.when(F.size(temp_column) > 0, sanitize_text())
    redacted = F.coalesce(
        apply_arrow_udf(_redact_texts, "string", text_to_redact, F.col(temp_column)),
        "text",
    )
    return (
        find_secrets(docs, ledger, key_columns, temp_column)
        .withColumn("text", redacted)
        .drop(temp_column)
    )


def _scan_texts(
    rules: Sequence[SecretRule], texts: pa.Array, due: pa.Array
) -> list[list[tuple]]:
    findings = [[] for _ in range(len(texts))]
    row_indices, rule_indices = unnest(due)
    for rule_index, rule in enumerate(rules):
        pending_rows, version = row_indices[rule_indices == rule_index], rule.version
        for position, text in find_matching_texts(
            texts.take(pending_rows), rule.pattern
        ):
            findings[pending_rows[position]] += [
                (version, *span) for span in rule.spans(text)
            ]
    return findings


def _redact_texts(texts: pa.Array, findings: pa.Array) -> list[str | None]:
    return [
        text
        and replace_spans(
            text, ((span["start"], span["end"], REDACTION_MARKER) for span in spans)
        )
        for text, spans in zip(to_string_list(texts), findings.to_pylist(), strict=True)
    ]
