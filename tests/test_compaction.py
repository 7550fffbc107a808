"""Tests for table compaction, both in the Spark application that wrote the tables and in later ones."""

import uuid
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from fleetgauge.plans import retention
from fleetgauge.sources.partitions import NULL_PARTITION, PartitionListing
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable, MergeTable
from fleetgauge.streaming.archive import SAMPLE_HISTORY, archive_session_samples
from tests.rows import at, session
from tests.support import assert_matches_sql, assert_rows
from tests.test_tables import SECONDS_PER_DAY, SCHEMA, list_part_files, create_df, stop

TEST_TABLE = AppendTable("things", SCHEMA, ["id"])


def reopened(store):
    return Store.open(store.spark, f"later_{uuid.uuid4().hex}", store.location)


def get_input_files(table, store):
    rows = table.stored(store).select("_metadata.file_path").distinct().collect()
    return {Path(urlparse(uri).path) for (uri,) in rows}


def test_partition_names_and_commit_markers_determine_live_partitions():
    live = [
        "2024-01-01_g000002",
        "2024-01-01_g000002_by_bb",
        "2024-01-02",
        "2024-01-02_g000001_after_12",
        NULL_PARTITION,
    ]
    superseded = [
        "2024-01-01",
        "2024-01-01_g000001",
        "2024-01-01_g000001_by_aa",
        "2024-01-02_g000002_by_ee",
    ]
    uncommitted = "2024-01-02_g000003_by_cc"
    partitions = PartitionListing(
        sorted([*live, *superseded, uncommitted]), ["g000001_by_aa", "g000002_by_bb"]
    )
    assert (partitions.live, partitions.superseded, partitions.suffix) == (
        live,
        superseded,
        "_g000002",
    )


def test_late_rows_recompact_only_their_date_partition(spark, landing, store):
    def reconcile():
        return retention.reconcile_sample_history(
            spark, landing.folder, store, now, grace_days=1
        )

    now = at(2 * SECONDS_PER_DAY)
    columns = "is_closed rows_appended rows_stored samples first_at last_at"
    duplicated_rows = [
        session(1, time) for time in (-SECONDS_PER_DAY, 0, SECONDS_PER_DAY)
    ] * 2
    archive_session_samples(spark, landing.land(session_samples=duplicated_rows), store)
    retention.compact_sample_history(reopened(store), now, grace_days=1)
    archive_session_samples(
        spark, landing.land(session_samples=[session(1), session(2, 60)]), store
    )
    unchanged_days = [
        (True, 2, 1, 1, at(-SECONDS_PER_DAY), at(-SECONDS_PER_DAY)),
        (False, 2, 2, 1, at(SECONDS_PER_DAY), at(SECONDS_PER_DAY)),
    ]
    assert_rows(reconcile(), columns, [*unchanged_days, (True, 4, 3, 2, at(0), at(60))])
    assert_rows(
        retention.compact_store(reopened(store), now, 1),
        "table_name day",
        [("session_history", at(0).date())],
    )
    assert_rows(reconcile(), columns, [*unchanged_days, (True, 4, 2, 2, at(0), at(60))])
    expected_sql = "SELECT DISTINCT session_id, sampled_at FROM session_samples"
    assert assert_matches_sql(
        SAMPLE_HISTORY.read(store).select("session_id", "sampled_at").distinct(),
        landing,
        expected_sql,
    )


def test_compaction_is_atomic_for_readers_even_when_interrupted(
    spark, store, monkeypatch
):
    TEST_TABLE.create(store)
    TEST_TABLE.append(
        store, create_df(spark, (1, 0, "a"), (1, 0, "a"), (2, SECONDS_PER_DAY, "b"))
    )
    TEST_TABLE.append(store, spark.createDataFrame([(3, None, "undated")], SCHEMA))
    pre_compaction_df = TEST_TABLE.read(store)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(AppendTable, "_commit", stop)
        TEST_TABLE.compact(store)
    for reader_store in (store, reopened(store)):
        assert_rows(TEST_TABLE.read(reader_store), "id", [1, 1, 2, 3])
    assert TEST_TABLE.obsolete_folders(store) == {}

    TEST_TABLE.compact(reopened(store))
    assert_rows(pre_compaction_df, "id", [1, 1, 2, 3])
    assert_rows(TEST_TABLE.read(store), "id", [1, 2, 3])
    live_folders = {path.parent for path in get_input_files(TEST_TABLE, store)}
    obsolete_folders = {path.parent for path in list_part_files(store)} - live_folders
    assert set(TEST_TABLE.obsolete_folders(store)) == {
        f"file:{folder}" for folder in obsolete_folders
    }


def test_concurrent_append_aborts_compaction_without_data_loss(
    spark, store, monkeypatch
):
    def write_then_append(table, *args):
        monkeypatch.undo()
        table._write(*args)
        table.append(store, create_df(spark, (2, 0, "meanwhile")))

    TEST_TABLE.create(store)
    TEST_TABLE.append(store, create_df(spark, (1, 0, "before")))
    monkeypatch.setattr(AppendTable, "_write", write_then_append)
    with pytest.raises(RuntimeError, match="given up"):
        TEST_TABLE.compact(store)
    assert_rows(TEST_TABLE.read(store), "id", [1, 2])


def test_purge_does_not_restore_superseded_rows(spark, store):
    TEST_TABLE.create(store)
    for rows in ([(2, 60, "")] * 2, [(1, 0, "")]):
        TEST_TABLE.append(store, create_df(spark, *rows))
        TEST_TABLE.compact(store)
    TEST_TABLE.purge(store, at(0))
    TEST_TABLE.append(store, create_df(spark, (3, 90, "")))
    assert_rows(TEST_TABLE.read(reopened(store)), "id", [2, 3])


def test_row_moved_across_partitions_stays_deleted_after_compaction(spark, store):
    table = MergeTable("things", SCHEMA, ["id"])
    table.create(store)
    for source_rows in ([(1, SECONDS_PER_DAY, "first")], [(1, 0, "moved")], []):
        table.merge(store, create_df(spark, *source_rows), table.read(store))
    table.compact(reopened(store), before=at(SECONDS_PER_DAY).date())
    assert (table.read(store).count(), table.stored(store).count()) == (0, 2)
    table.compact(reopened(store))
    assert table.stored(reopened(store)).isEmpty()
    assert table.compact(store) == []
