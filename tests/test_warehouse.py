import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import rows, settings, write_tables
from waxledger.operators.frames import create_literal_df
from waxledger.runtime.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    free_materialized,
    scratch_scope,
    materialize_and_cleanup,
    get_scratch_root,
)
from waxledger.runtime.settings import MissingSettingsError
from waxledger.schema import ARTISTS, GENRES, STORED_TABLES
from waxledger.sources.warehouse import (
    MAX_FOLDERS_CONF_KEY,
    ConcurrentCommitError,
    Warehouse,
    TableWrite,
    open_tables,
)


@pytest.fixture
def artists(spark):
    return lambda *records: create_literal_df(spark, records, ARTISTS.ddl)


@pytest.fixture
def stored(spark, warehouse, artists) -> Warehouse:
    initial_write = TableWrite.replace(ARTISTS, artists((1, "a"), (2, "b")))
    return Warehouse.open(spark, warehouse).commit([initial_write])


def test_create_adds_missing_tables_and_preserves_rows(spark, stored):
    created = stored.create()
    assert rows(created.artists) == [(1, "a"), (2, "b")]
    for table in STORED_TABLES:
        assert created.read(table).dtypes == [
            (field.name, field.type) for field in table.fields
        ]
    assert Warehouse.open(spark, stored.location).create().version == created.version


def test_create_preserves_existing_unversioned_tables(spark, artists, tmp_path):
    location = write_tables(tmp_path, artists=[(1, "plain")], genres=[("Pop",)])
    created = Warehouse.open(spark, location).create([ARTISTS])
    created.commit([TableWrite.append(ARTISTS, artists((2, "added")))])
    tables = open_tables(spark, location)
    assert rows(tables.artists) == [(1, "plain"), (2, "added")]
    assert rows(tables.read(GENRES)) == [("Pop",)]


def test_reading_unknown_table_raises(stored):
    with pytest.raises(LookupError, match="genres"):
        stored.read(GENRES)


@pytest.mark.parametrize("most_folders", [2, 32])
def test_patches_apply_in_order_with_or_without_compaction(
    spark, stored, artists, most_folders
):
    writes = [
        TableWrite.patch(
            ARTISTS, artists((1, None), (3, "c")), withdrawn=artists((2, "b"))
        ),
        TableWrite.append(ARTISTS, artists((2, "back"))),
        TableWrite.patch(ARTISTS, artists((4, "d")), withdrawn=artists((3, "c"))),
    ]
    with settings(spark, {MAX_FOLDERS_CONF_KEY: str(most_folders)}):
        for write in writes:
            stored = stored.commit([write])
    assert rows(stored.artists) == [(1, None), (2, "back"), (4, "d")]
    layout = stored.layout(ARTISTS)
    assert len(layout.parts) + len(layout.patches) <= most_folders
    first_version = Warehouse.open(spark, stored.location, 1)
    assert rows(stored.added_since(first_version, ARTISTS)) == [(4, "d")]


def test_commit_is_atomic_when_one_table_write_fails(spark, stored, artists):
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made to fail')) AS genre_name"
    )
    with pytest.raises(Exception, match="made to fail"):
        stored.commit(
            [
                TableWrite.replace(ARTISTS, artists((9, "z"))),
                TableWrite.replace(GENRES, failing_df),
            ]
        )
    assert rows(Warehouse.open(spark, stored.location).artists) == [(1, "a"), (2, "b")]
    assert stored.abandoned_folders() == []
    orphaned_dirs = stored.abandoned_folders(older_than=timedelta(0))
    assert [Path(path).parent.name for path in orphaned_dirs] == ["artists", "genres"]


def test_concurrent_commits_conflict_only_on_same_table(spark, stored, artists):
    stored.commit([TableWrite.append(ARTISTS, artists((3, "c")))])
    with pytest.raises(ConcurrentCommitError):
        stored.commit([TableWrite.append(ARTISTS, artists((3, "other")))])
    latest = stored.commit(
        [TableWrite.replace(GENRES, create_literal_df(spark, [("Pop",)], GENRES.ddl))]
    )
    assert (latest.artists.count(), rows(latest.read(GENRES))) == (3, [("Pop",)])


def test_copy_without_superseded_directories_is_complete(
    spark, stored, artists, tmp_path
):
    stored.baseline("some_stream")
    for name in ("old", "new"):
        latest = Warehouse.open(spark, stored.location)
        latest = latest.commit([TableWrite.replace(ARTISTS, artists((1, name)))])
    (superseded_dir,) = latest.superseded_folders()

    ignore_superseded = shutil.ignore_patterns(Path(superseded_dir).name)
    shutil.copytree(tmp_path / "warehouse", tmp_path / "copy", ignore=ignore_superseded)
    copy = Warehouse.open(spark, tmp_path / "copy")
    assert all("/copy/" in path for path in copy.artists.inputFiles())
    assert rows(copy.artists) == [(1, "new")]
    assert rows(copy.baseline("some_stream").artists) == [(1, "a"), (2, "b")]


def test_scratch_scope_removes_only_its_own_directories(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_cleanup_frees_intermediate_results_and_preserves_external_tables(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    initial_paths = set(checkpoint_dir.iterdir())
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    result_df = materialize_and_cleanup(
        spark, lambda: materialize(materialize(external_df).distinct())
    )
    assert (result_df.count(), len(set(checkpoint_dir.iterdir()) - initial_paths)) == (
        3,
        1,
    )
    free_materialized(result_df, external_df)
    assert (external_df.count(), set(checkpoint_dir.iterdir())) == (3, initial_paths)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingsError, match=CHECKPOINT_DIR_CONF):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
