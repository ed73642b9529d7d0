"""Test multi-file base datasets and outputs that must be written directly to their target paths."""

import gzip

import pytest
from pyspark.mllib.recommendation import MatrixFactorizationModel

from earshot.jobs.load import summarize_base
from earshot.jobs.prepare import prepare_splits
from earshot.model import FactorModel
from earshot.sources.models import read_spark_model, write_spark_model
from earshot.sources.quarantine import Quarantine
from tests.support import assert_rows, plays_table, vector_table, write_text

PLAYS = [("u1", "Muse", 3), ("u2", "Björk", 4), ("u3", "Muse", 5)]


@pytest.fixture
def nested(tmp_path):
    """Create a directory tree with three single-record text files, plus hidden files to ignore."""
    root = tmp_path / "nested"
    write_text(root / "a" / "deep" / "part[1]", "u1\t\tMuse\t3")
    write_text(root / "b" / "part-0", "u2\t\tBjörk\t4")
    (root / "b" / "part-1.gz").write_bytes(gzip.compress(b"u3\t\tMuse\t5\n"))
    for hidden_path in ("b/_SUCCESS", "b/.draft", "_temporary/part-0"):
        write_text(root / hidden_path, "hidden\t\tMuse\t1")
    return root


def test_reads_mixed_text_and_parquet_paths_and_quarantines_invalid_rows(
    spark, nested, tmp_path
):
    plays_table(spark, [("u1", "Muse", -1), ("u1", None, 1)]).write.parquet(
        str(tmp_path / "t")
    )
    totals_df = summarize_base(spark, f"{nested}/a,{tmp_path}/t", tmp_path / "bad")
    assert_rows(totals_df, [("u1", 2, 1, 2, 3)])
    assert Quarantine(spark, tmp_path / "bad").read().count() == 1


def test_model_export_overwrites_previous_and_is_mllib_compatible(spark, tmp_path):
    def build_model(user_vectors):
        artists_df = vector_table(spark, "artist_id", {-7: [3.0, 0.5]})
        return FactorModel(vector_table(spark, "user_id", user_vectors), artists_df, 2)

    path = str(tmp_path / "export")
    assert write_spark_model(build_model({5: [1.0, 1.0]}), path) == 0
    assert (
        write_spark_model(build_model({-7: [1.0, 2.0], 2**31: [0.0, 0.0]}), path) == 1
    )
    assert (
        MatrixFactorizationModel.load(spark.sparkContext, path).predict(-7, -7) == 4.0
    )
    loaded_model = read_spark_model(spark, path)
    assert loaded_model.rank == 2
    assert_rows(
        loaded_model.vectors(), [("user", -7, [1.0, 2.0]), ("artist", -7, [3.0, 0.5])]
    )
