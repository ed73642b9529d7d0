"""Prepare training, validation and test splits from a raw play export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.files import HadoopPath
from earshot.operators.splits import FOLDERS, WEIGHTS, draw_folder
from earshot.sources import lines
from earshot.sources.outputs import publish, staging
from earshot.sources.quarantine import Quarantine
from earshot.sources.text_files import BYTE_ORDER_MARK, read_lines

MANIFEST_SCHEMA = "line_no bigint, prepared_line string, folder string"
REJECTED_SCHEMA = "line_no bigint, reason string, line string"


def prepare_splits(
    spark: SparkSession,
    export_path: str,
    training_path: str,
    validation_path: str,
    test_path: str,
    quarantine_path: str,
    weights: Sequence[float] = WEIGHTS,
    seed: int = 0,
    manifest_path: str | None = None,
) -> None:
    """Format valid export lines and randomly split them into training, validation and test sets.

    Each split is written as plain text, overwriting any previous output. Malformed lines are
    quarantined. An optional manifest maps each line number to its split. All records are parsed and
    written in a single pass, without a shuffle.
    """
    paths = dict(
        zip(FOLDERS, (training_path, validation_path, test_path)),
        manifest=manifest_path,
    )
    targets = {name: HadoopPath(spark, path) for name, path in paths.items() if path}
    assigned_df = lines.parse_plays(read_lines(spark, export_path)).withColumns(
        {
            "folder": draw_folder("line_no", weights, seed),
            "prepared_line": lines.format_prepared_line(),
        }
    )
    line = F.col("prepared_line")
    # Readers strip a BOM at the start of a file. Protect it with a leading space, which they trim.
    line = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit(" "), line)
    ).otherwise(line)
    valid_records = [_build_output_record(F.col("folder"), line)]
    if manifest_path:
        valid_records.append(
            _build_json_record("manifest", "line_no", "prepared_line", "folder")
        )
    rejected_record = _build_json_record("rejected", "line_no", "reason", "line")
    records = F.when(F.isnull("reason"), F.array(*valid_records)).otherwise(
        F.array(rejected_record)
    )

    with staging(*targets.values()) as staging_dir:
        assigned_df.select(F.inline(records)).write.partitionBy("output").text(
            staging_dir.path
        )
        rejected_dir = staging_dir / "output=rejected"
        rejected_dir.create_folder()
        malformed_df = lines.malformed_rows(
            spark.read.schema(REJECTED_SCHEMA).json(rejected_dir.path), "play_lines"
        )
        Quarantine(spark, quarantine_path).report(malformed_df)
        for name, target in targets.items():
            publish(staging_dir / f"output={name}", target)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the (line_no, prepared_line, folder) manifest written by ``prepare_splits``."""
    return spark.read.schema(MANIFEST_SCHEMA).json(str(path))


def _build_output_record(partition: Column, text: Column) -> Column:
    return F.struct(partition.alias("output"), text.alias("text"))


def _build_json_record(partition: str, *fields: str) -> Column:
    return _build_output_record(F.lit(partition), F.to_json(F.struct(*fields)))
