"""Check each job's shuffles and scans by inspecting the physical plans of all its writes."""

from pathlib import Path

import pytest

from tests.support import (
    LOADED_AT,
    feed,
    item,
    write_landing_file,
    page,
    get_physical_plan,
    rows,
    settings,
    iter_plan_nodes,
    written_plans,
)
from waxledger.operators import merge
from waxledger.operators.frames import create_literal_df
from waxledger.plans import flat_refresh, merging, refresh
from waxledger.runtime.scratch import get_scratch_root
from waxledger.schema import FLAT_COLLECTION, STORED_TABLES
from waxledger.sources.warehouse import Warehouse, TableWrite
from waxledger.streaming import feed as feed_streams
from waxledger.streaming import tables

FILLER_EXPRESSIONS = {
    "bigint": "xxhash64(id)",
    "int": "1",
    "string": "sha(string(id))",
    "timestamp_ntz": "TIMESTAMP_NTZ '2025-05-01'",
}

SMALL_BATCH_JOBS = {
    "merge": lambda *args: merging.run_merge(*args, LOADED_AT),
    "folded merge": lambda *args: merging.run_merge(*args, LOADED_AT, fold_keys=True),
    "refresh": lambda *args: refresh.run_refresh(*args, LOADED_AT),
    "new releases": lambda *args: feed_streams.start_new_releases(
        *args
    ).awaitTermination(),
    "genre counts": lambda *args: feed_streams.start_genre_counts(
        *args
    ).awaitTermination(),
}


def get_scan_paths(node) -> str:
    is_scan = node.nodeName().startswith("Scan parquet")
    return node.relation().location().rootPaths().mkString(" ") if is_scan else ""


def shuffles_full_table(node, folder, under_shuffle=False) -> bool:
    """Return whether a scan of ``folder`` feeds a shuffle with no join in between to filter it."""
    if node.nodeName() == "Exchange" or "Join" in node.nodeName():
        under_shuffle = node.nodeName() == "Exchange"
    children = (node.children().apply(n) for n in range(node.children().size()))
    return (under_shuffle and folder in get_scan_paths(node)) or any(
        shuffles_full_table(child, folder, under_shuffle) for child in children
    )


@pytest.fixture(scope="module")
def large_tables(spark, tmp_path_factory):
    def build_table_write(table):
        columns = (
            f"{FILLER_EXPRESSIONS[field.type]} AS {field.name}"
            for field in table.fields
        )
        return TableWrite.replace(
            table, spark.range(60_000, numPartitions=2).selectExpr(*columns)
        )

    empty_warehouse = Warehouse.open(spark, tmp_path_factory.mktemp("large"))
    return empty_warehouse.commit(map(build_table_write, STORED_TABLES))


@pytest.mark.parametrize("job", SMALL_BATCH_JOBS)
def test_small_batch_does_not_shuffle_stored_tables(
    spark, large_tables, landing, warehouse, monkeypatch, job
):
    Warehouse.open(spark, warehouse).create(like=large_tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        if job == "genre counts":
            SMALL_BATCH_JOBS[job](spark, landing, warehouse)
        write_landing_file(
            landing,
            feed(1, [item(1, 1, artists=[{"id": 7}], genres=["Pop"], styles=["Bop"])]),
        )
        with written_plans(monkeypatch) as plans:
            SMALL_BATCH_JOBS[job](spark, landing, warehouse)
        plans.append(get_physical_plan(Warehouse.open(spark, warehouse).releases))
    assert any(
        large_tables.location in get_scan_paths(node)
        for node in iter_plan_nodes(plans[-1])
    )
    assert not [
        plan.toString()
        for plan in plans
        if shuffles_full_table(plan, large_tables.location)
    ]


def test_patches_too_large_to_broadcast_are_compacted(spark, large_tables, warehouse):
    snapshot = Warehouse.open(spark, warehouse).create(like=large_tables)
    table = STORED_TABLES[0]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        patched = snapshot.commit(
            [TableWrite.patch(table, snapshot.read(table).limit(5_000))]
        )
    assert (patched.layout(table).patches, patched.read(table).count()) == ([], 60_000)


def test_flat_refresh_without_broadcasts_avoids_full_shuffle_of_wide_tables(
    spark, large_tables, landing, warehouse, monkeypatch
):
    Warehouse.open(spark, warehouse).create(like=large_tables)
    write_landing_file(landing, feed(1, [item(1, 1, title="New")]))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), written_plans(monkeypatch) as plans:
        result = flat_refresh.run_flat_refresh(spark, landing, warehouse, LOADED_AT)
    assert rows(result.changes) == [
        (1, "added", 1, "New", None, None, None, None, None)
    ]
    shuffles = [
        node
        for plan in plans
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "Exchange"
    ]
    (flat_path,) = (
        Warehouse.open(spark, warehouse, result.refresh_id)
        .layout(FLAT_COLLECTION)
        .parts
    )
    wide_columns_by_path = {
        f"{large_tables.location}/collection_items/": {"notes"},
        f"{large_tables.location}/releases/": {"cover_url"},
        flat_path: {"collection_instance_id", "artists"},
    }
    assert not [
        folder
        for folder, columns in wide_columns_by_path.items()
        for node in shuffles
        if all(name in node.schema().catalogString() for name in columns)
        and shuffles_full_table(node, folder)
    ]


def test_large_merges_and_patch_compaction_clean_up_scratch_directories(
    spark, large_tables, landing, warehouse
):
    snapshot = Warehouse.open(spark, warehouse).create(like=large_tables)
    table = STORED_TABLES[0]
    write_landing_file(landing, feed(1, [item(1, 1)]))
    scratch_root = Path(get_scratch_root(spark))
    dirs_before = set(scratch_root.glob("waxledger-*"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        snapshot.commit([TableWrite.patch(table, snapshot.read(table).limit(5))])
        merging.run_merge(spark, landing, warehouse, LOADED_AT)
    assert (
        scratch_root.is_dir() and set(scratch_root.glob("waxledger-*")) == dirs_before
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_large_upsert_is_exact_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(merge, "_MOST_WORDS", words)
    unchanged_rows = [(n, "b", "old") for n in (*range(300), 7, None)] + [
        (1, None, "old")
    ]
    replaced_rows = [(n, "a", "old") for n in (*range(100), 7)]
    new_rows = [(n, "a", "new") for n in range(200)] + [(None, "b", "new")]
    ddl = "id bigint, role string, value string"
    stored_df, incoming_df = (
        create_literal_df(spark, data, ddl)
        for data in (unchanged_rows + replaced_rows, new_rows)
    )
    merged_df = merge.upsert(stored_df, incoming_df, ["id", "role"])
    assert rows(merged_df) == rows(
        create_literal_df(spark, unchanged_rows + new_rows, ddl)
    )


def test_stream_scans_item_log_only_when_page_is_replaced(
    spark, landing, warehouse, monkeypatch
):
    def ingest_and_count_log_scans(*attempts) -> int:
        write_landing_file(landing, attempts)
        with written_plans(monkeypatch) as plans:
            tables.start_refresh(spark, landing, warehouse).awaitTermination()
        log_dir = f"/{tables.STREAMED_ITEMS.name}/"
        return sum(
            log_dir in get_scan_paths(node)
            for plan in plans
            for node in iter_plan_nodes(plan)
        )

    ingest_and_count_log_scans(page(9, 1, [item(1, 1, rating=5)], attempt=2))
    assert ingest_and_count_log_scans(page(4, 1, [item(1, 1, rating=2)])) == 0
    assert ingest_and_count_log_scans(page(9, 1)) == 1
    assert rows(Warehouse.open(spark, warehouse).collection_items, "rating") == [(2,)]
