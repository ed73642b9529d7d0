"""Versioned folders and the tables stored in them."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.recommendation import ALS

from earshot.model import FactorModel
from earshot.scratch import materialize, scratch_path, scratch_step
from earshot.session import run_concurrently
from earshot.sources.keyed import AppendOnlyTable
from earshot.sources.models import ModelFolder, read_spark_model
from earshot.sources.tables import create_small_df
from earshot.sources.versions import Batch, VersionedFolder
from tests.support import assert_rows, collect_rows, vector_table, write_text


def make_text_writer(text):
    return lambda path: write_text(Path(path) / "part", text)


def failing(path):
    write_text(Path(path) / "part", "half")
    raise OSError("lost")


def read_contents(spark, folder):
    paths = VersionedFolder(spark, folder).paths()
    return [(Path(urlparse(path).path) / "part").read_text().strip() for path in paths]


def test_partially_written_version_is_not_visible(spark, tmp_path):
    VersionedFolder(spark, tmp_path).replace(make_text_writer("first"))
    with pytest.raises(OSError):
        VersionedFolder(spark, tmp_path).replace(failing)
    assert read_contents(spark, tmp_path) == ["first"]
    VersionedFolder(spark, tmp_path).append(make_text_writer("more"))
    assert read_contents(spark, tmp_path) == ["first", "more"]


def test_batch_append_is_idempotent_per_stream(spark, tmp_path):
    for text, batch in [
        ("a0", ("a", 0)),
        ("a1", ("a", 1)),
        ("again", ("a", 1)),
        ("b0", ("b", 0)),
    ]:
        VersionedFolder(spark, tmp_path).append(make_text_writer(text), Batch(*batch))
    assert read_contents(spark, tmp_path) == ["a0", "a1", "b0"]


def test_cleanup_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    write_text(tmp_path / "part", "given")
    assert read_contents(spark, tmp_path) == ["given"]
    VersionedFolder(spark, tmp_path).replace(make_text_writer("earlier run"))
    folder = VersionedFolder(spark, tmp_path)
    for text in ("oldest", "previous", "current"):
        folder.replace(make_text_writer(text))
    remaining = {path.read_text().strip() for path in tmp_path.rglob("part")}
    assert remaining == {"given", "earlier run", "previous", "current"}
    assert read_contents(spark, tmp_path) == ["current"]
    superseded = [
        (Path(path) / "part").read_text().strip() for path in folder.superseded()
    ]
    assert superseded == ["earlier run", "previous"]


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = VersionedFolder(spark, tmp_path)
    second_writer = VersionedFolder(spark, tmp_path)
    first_writer.append(make_text_writer("one"))
    with pytest.raises(FileExistsError):
        second_writer.append(make_text_writer("other"))
    assert read_contents(spark, tmp_path) == ["one"]


def test_scratch_tables_use_shared_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in uri for uri in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, configure, monkeypatch):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": ""})
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: "")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(spark, "table")


def test_scratch_step_deletes_only_its_own_tables(spark):
    def check_files_exist(files):
        return [Path(urlparse(uri).path).exists() for uri in files]

    def write_scratch_file():
        return materialize(spark.range(3, numPartitions=1)).inputFiles()[0]

    existing_file = write_scratch_file()
    with scratch_step(spark):
        step_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert check_files_exist(step_files) == [True, True]
    assert check_files_exist([existing_file, *step_files, write_scratch_file()]) == [
        True,
        False,
        False,
        True,
    ]


def test_compaction_limits_file_count_without_rewriting_large_part(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path, "id bigint")
    table.max_increments = 4
    table.append(spark.range(-20_000, 0))
    large_part = table.folder.paths()[0]
    for batch_id in range(12):
        table.append(spark.range(batch_id, batch_id + 1), Batch("stream", batch_id))
        table.append(spark.range(99), Batch("stream", batch_id))
        assert collect_rows(table.read_last()) == [(batch_id,)]
    reopened = AppendOnlyTable(spark, tmp_path, "id bigint")
    assert sorted(row.id for row in reopened.read().collect()) == list(
        range(-20_000, 12)
    )
    assert reopened.folder.paths()[0] == large_part
    assert len(list(tmp_path.glob("v*"))) == len(list(tmp_path.glob("_commits/v*"))) < 8


def test_compaction_skips_all_parts_above_size_threshold(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path, "id bigint")
    large_parts = set()
    next_id = 0
    table.max_increments, table.settled_bytes = 3, 10_000
    for num_rows in [5_000] * 4 + [1] * 6:
        table.append(spark.range(next_id, next_id + num_rows, numPartitions=1))
        next_id += num_rows
        if num_rows > 1:
            large_parts.add(table.folder.paths()[-1])
    reopened = AppendOnlyTable(spark, tmp_path, "id bigint")
    assert sorted(row.id for row in reopened.read().collect()) == list(range(next_id))
    assert large_parts < set(reopened.folder.paths())
    assert len(reopened.folder.paths()) < len(large_parts) + 3


def test_adopt_uses_current_version_of_source_folder(spark, tmp_path):
    for text in ("old", "new"):
        VersionedFolder(spark, tmp_path / "source").replace(make_text_writer(text))
    VersionedFolder(spark, tmp_path / "copy").adopt(tmp_path / "source")
    assert read_contents(spark, tmp_path / "copy") == ["new"]
    VersionedFolder(spark, tmp_path / "source").append(make_text_writer("more"))
    with pytest.raises(ValueError, match="several parts"):
        VersionedFolder(spark, tmp_path / "copy").adopt(tmp_path / "source")


def test_failed_save_preserves_previous_model(spark, tmp_path):
    users_df = vector_table(spark, "user_id", {1: [1.0, 2.0]})
    artists_df = vector_table(spark, "artist_id", {-2: [3.0, 4.0]})
    broken_model = FactorModel(
        users_df, artists_df.selectExpr("artist_id div 0 AS artist_id", "features"), 2
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        ModelFolder(spark, tmp_path).save(broken_model)
    assert not ModelFolder(spark, tmp_path).exists()
    ModelFolder(spark, tmp_path).save(FactorModel(users_df, artists_df, 2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        ModelFolder(spark, tmp_path).save(broken_model)
    loaded_model = ModelFolder(spark, tmp_path).load()
    assert loaded_model.rank == 2
    assert_rows(
        loaded_model.vectors(), [("user", 1, [1.0, 2.0]), ("artist", -2, [3.0, 4.0])]
    )


def test_reads_spark_ml_als_model(spark, tmp_path):
    ratings_df = create_small_df(
        spark, [(1, 7, 4.0), (2, 7, 1.0)], "user int, item int, rating double"
    )
    als_model = ALS(rank=3, maxIter=1, numUserBlocks=1, numItemBlocks=1).fit(ratings_df)
    als_model.save(str(tmp_path / "als"))
    model = read_spark_model(spark, str(tmp_path / "als"))
    assert model.rank == 3
    assert_rows(model.users, als_model.userFactors.collect())
    assert_rows(model.artists, als_model.itemFactors.collect())
