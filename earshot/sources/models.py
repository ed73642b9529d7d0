"""Persistence for factor models and their artist dictionaries."""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.files import HadoopPath
from earshot.functions.ids import ID_COLUMNS
from earshot.model import PRODUCTION_SETTINGS, FactorModel
from earshot.session import run_concurrently
from earshot.sources.keyed import AppendOnlyTable
from earshot.sources.outputs import publish, staging
from earshot.sources.tables import Tables
from earshot.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

DICTIONARY_SCHEMA = "artist_id bigint, artist string"

# Where Spark ML's ALSModel and MLlib's MatrixFactorizationModel save user and item vectors.
ML_LAYOUT = ("userFactors", "itemFactors")
MLLIB_LAYOUT = ("data/user", "data/product")
MLLIB_CLASS = "org.apache.spark.mllib.recommendation.MatrixFactorizationModel"


class ModelFolder:
    """Versioned model storage. A new model replaces the old one only once it is fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.dictionary = AppendOnlyTable(
            spark, f"{path}/artist_dictionary", DICTIONARY_SCHEMA
        )

    def exists(self) -> bool:
        return "rank" in self.folder.notes

    def load(self) -> FactorModel:
        if not self.exists():
            raise FileNotFoundError(f"no complete model at {self.folder.root.path}")
        model = Tables(self.spark, self.folder.snapshot).model()
        return FactorModel(model.users, model.artists, self.folder.notes["rank"])

    def save(self, model: FactorModel, trained_on: str | None = None) -> FactorModel:
        """Replace the saved model and read it back. ``trained_on`` identifies the base snapshot."""

        def write_factors(path: str) -> None:
            tables = Tables(self.spark, path)
            run_concurrently(
                self.spark,
                lambda: model.users.write.parquet(tables.path("user_factors")),
                lambda: model.artists.write.parquet(tables.path("artist_factors")),
            )

        self.folder.replace(write_factors, rank=model.rank, trained_on=trained_on)
        return self.load()

    def version(self) -> str:
        """Return the saved model's version identifier: the absolute URI of its snapshot."""
        return HadoopPath(self.spark, self.folder.snapshot).uri()

    def trained_on(self) -> str | None:
        return self.folder.notes.get("trained_on")

    def save_dictionary(self, artists_df: DataFrame) -> DataFrame:
        """Replace the artist dictionary and read it back."""
        self.dictionary.folder.replace(
            artists_df.select("artist_id", "artist").write.parquet
        )
        return self.dictionary.read()

    def adopt(self, tables: Tables, rank: int = PRODUCTION_SETTINGS.rank) -> None:
        """Register the factor tables in ``tables`` as the saved model, without copying them."""
        self.folder.adopt(tables.folder, rank=rank, trained_on=None)


def write_spark_model(model: FactorModel, path: str) -> int:
    """Export the model in MLlib's MatrixFactorizationModel format, replacing any previous export.

    MLlib ids are 32-bit. Vectors with larger ids are skipped; their count is logged and returned.
    """
    spark = model.users.sparkSession

    def write_factors(factors_df: DataFrame, id_col: str, folder: HadoopPath) -> int:
        features = F.col("features").cast("array<double>")
        export_df = factors_df.select(
            F.col(id_col).try_cast("int").alias("id"), features
        )
        export_df.filter(F.isnotnull("id")).write.parquet(folder.path)
        return export_df.filter(F.isnull("id")).count()

    target = HadoopPath(spark, path)
    with staging(target) as staging_dir:
        sides = zip(
            (model.users, model.artists),
            ID_COLUMNS,
            (staging_dir / name for name in MLLIB_LAYOUT),
        )
        skipped = sum(
            run_concurrently(spark, *(partial(write_factors, *side) for side in sides))
        )
        metadata = {"class": MLLIB_CLASS, "version": "1.0", "rank": model.rank}
        (staging_dir / "metadata/part-00000").create_text(f"{json.dumps(metadata)}\n")
        publish(staging_dir, target)
    if skipped:
        logger.warning(
            "left %d vectors out of %s: their ids exceed 32 bits", skipped, path
        )
    return skipped


def read_spark_model(spark: SparkSession, path: str) -> FactorModel:
    """Read a factor model saved by Spark ML or MLlib."""
    for layout in (ML_LAYOUT, MLLIB_LAYOUT):
        factor_dirs = [HadoopPath(spark, path) / name for name in layout]
        if all((factor_dir / "_SUCCESS").exists() for factor_dir in factor_dirs):
            user_factors_df, artist_factors_df = (
                spark.read.parquet(factor_dir.path).select(
                    F.col("id").cast("bigint").alias(id_col),
                    F.col("features").cast("array<float>"),
                )
                for factor_dir, id_col in zip(factor_dirs, ID_COLUMNS)
            )
            metadata_df = spark.read.schema("rank int").json(f"{path}/metadata")
            return FactorModel(
                user_factors_df, artist_factors_df, metadata_df.first()["rank"]
            )
    raise FileNotFoundError(f"no complete Spark factor model at {path}")
