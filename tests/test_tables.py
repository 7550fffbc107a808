"""Tests for table storage and retention."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fleetgauge.plans import retention
from fleetgauge.sources import workspace
from fleetgauge.sources.regions import days_filter
from fleetgauge.sources.store import Store, table_identifier
from fleetgauge.sources.tables import AppendTable, MergeTable
from fleetgauge.streaming.connections import collect_connections
from fleetgauge.streaming.recorder import BLOCKING_HISTORY, backfill_blocking_history
from tests.rows import at, session, transaction
from tests.support import assert_rows, local_path

SECONDS_PER_DAY = 86_400
SCHEMA = "id int, sampled_at timestamp_ntz, value string"


def create_df(spark, *rows):
    return spark.createDataFrame(
        [(row_id, at(seconds), value) for row_id, seconds, value in rows], SCHEMA
    )


def stop(*_):
    raise RuntimeError("stopped")


def test_merge_writes_only_changes_and_compaction_preserves_rows(
    spark, store, monkeypatch
):
    table = MergeTable("things", SCHEMA, ["id"])
    table.create(store)
    table.merge(
        store,
        create_df(
            spark, (1, 0, "same"), (2, 0, "old"), (3, 0, "gone"), (None, 0, None)
        ),
        table.read(store),
    )
    source_df = create_df(
        spark,
        (1, 0, "same"),
        (2, SECONDS_PER_DAY, "new"),
        (4, 0, "added"),
        (None, 0, None),
    )
    for _ in range(2):
        table.merge(store, source_df, table.read(store))
    assert table.stored(store).count() == 7

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(AppendTable, "_commit", stop)
        table.compact(store)
    for _ in range(2):
        assert_rows(table.read(store), "id sampled_at value", source_df.collect())
        table.compact(store)
    assert_rows(table.stored(store), "id sampled_at value", source_df.collect())


def test_add_new_is_idempotent(spark, store):
    table = AppendTable("things", SCHEMA, ["id"])
    table.create(store)
    for _ in range(2):
        table.add_new(
            store,
            create_df(spark, (1, 0, "a"), (1, 0, "a"), (None, 0, "b")),
            table.read(store, days_filter([at(0).date()])),
        )
    assert_rows(table.read(store), "value", ["a", "b"])


def test_interrupted_purge_resumes_without_data_loss(spark, store, monkeypatch):
    table = AppendTable("things", SCHEMA, ["id"])
    table.create(store)
    table.append(
        store,
        create_df(
            spark,
            (1, -SECONDS_PER_DAY, ""),
            (2, 0, ""),
            (3, 1e-6, ""),
            (4, 60, ""),
            (5, SECONDS_PER_DAY, ""),
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(AppendTable, "_drop", stop)
        table.purge(store, at(0))
    table.purge(store, at(0))
    assert_rows(table.read(store), "id", [3, 4, 5])
    table.purge(store, at(30))
    assert_rows(spark.read.parquet(str(local_path(store, "things"))), "id", [4, 5])


def test_purge_blocking_history(spark, landing, store):
    idle_sessions = [
        session(1, seconds, open_trans=[transaction(1), transaction(2)])
        for seconds in (-SECONDS_PER_DAY, 0, 1, SECONDS_PER_DAY)
    ]
    landing_dir = landing.land(
        session_samples=[*idle_sessions, {**idle_sessions[0], "server_name": "retired"}]
    )
    backfill_blocking_history(spark, landing_dir, store)
    columns = "server_name rows_before rows_deleted rows_kept oldest_kept"
    now = at(0) + timedelta(days=30)
    expected = [("alpha", 8, 4, 4, at(1)), ("retired", 2, 2, 0, None)]
    assert_rows(retention.purge_blocking_history(store, now), columns, expected)
    assert_rows(
        retention.purge_blocking_history(store, now),
        columns,
        [("alpha", 4, 0, 4, at(1))],
    )
    assert BLOCKING_HISTORY.stored(store).count() == 4


def test_purge_store(spark, landing, store):
    with pytest.raises(ValueError, match="No streaming job"):
        retention.purge_store(store, at(0))
    collect_connections(
        spark,
        landing.land(session_samples=[session(1, -3 * SECONDS_PER_DAY), session(1, 0)]),
        store,
    )
    counts_df = retention.purge_store(store, at(0), retention_days=2)
    assert_rows(
        counts_df, "table_name rows_deleted rows_kept", [("connection_history", 1, 1)]
    )


def test_job_resumes_when_tables_are_missing_from_catalog(spark, landing, store):
    collect_connections(
        spark,
        landing.land(session_samples=[session(1, -SECONDS_PER_DAY), session(2)]),
        store,
    )
    reopened_store = Store.open(spark, "reopened", store.location)
    history_df = collect_connections(
        spark, landing.land(session_samples=[session(2), session(3)]), reopened_store
    )
    assert_rows(history_df, "session_id", [1, 2, 3])


def list_part_files(store):
    return set(Path(urlparse(store.location).path).rglob("part-*"))


def test_reopened_store_resumes_purge_without_deleting_preexisting_files(
    spark, landing, store, monkeypatch
):
    idle_sessions = [
        session(1, seconds, open_trans=[transaction(1)])
        for seconds in (-SECONDS_PER_DAY, 0, 1, SECONDS_PER_DAY)
    ]
    backfill_blocking_history(spark, landing.land(session_samples=idle_sessions), store)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(AppendTable, "_drop", stop)
        retention.purge_blocking_history(store, at(30 * SECONDS_PER_DAY))
    files_before = list_part_files(store)
    reopened_store = Store.open(spark, "purged_later", store.location)
    assert_rows(
        retention.purge_blocking_history(reopened_store, at(30 * SECONDS_PER_DAY)),
        "rows_kept oldest_kept",
        [(2, at(1))],
    )
    counts_df = retention.purge_store(
        Store.open(spark, "purged_again", store.location), at(30 * SECONDS_PER_DAY + 1)
    )
    assert_rows(
        counts_df.where("table_name = 'blocking_history'"),
        "rows_deleted rows_kept",
        [(1, 1)],
    )
    assert_rows(BLOCKING_HISTORY.read(store), "sampled_at", [at(SECONDS_PER_DAY)])
    assert list_part_files(store) == files_before
    obsolete_partitions = {
        tuple(row.folder.split("/")[-2:])
        for row in retention.obsolete_folders(reopened_store).collect()
    }
    assert obsolete_partitions == {
        (name, "period=2024-01-09")
        for name in ("blocking_history", "record_blocked_sessions_sessions")
    }


def test_purge_preserves_unmanaged_files_at_table_location(spark, store):
    create_df(spark, (1, 0, "foreign")).write.parquet(
        f"{store.location}/things/period=2024-01-10"
    )
    files_before = list_part_files(store)
    AppendTable("things", SCHEMA, ["id"]).purge(store, at(SECONDS_PER_DAY))
    assert list_part_files(store) == files_before != set()


def test_reopened_store_finds_latest_and_replaced_outputs(spark, store):
    store.replace("things", create_df(spark, (1, 0, "old")))
    original_dir = store.folder_of("things")
    Store.open(spark, "rerun", store.location).replace(
        "things", create_df(spark, (2, 0, "new"))
    )
    reopened_store = Store.open(spark, "later", store.location)
    assert_rows(
        spark.read.parquet(reopened_store.folder_of("things")), "value", ["new"]
    )
    assert_rows(
        retention.obsolete_folders(reopened_store),
        "folder reason",
        [(original_dir, "replaced")],
    )


def test_store_writes_to_configured_location(spark, tmp_path):
    store = Store.open(spark, "placed", str(tmp_path / "it's here"))
    store.replace("things", create_df(spark, (1, 0, "a")))
    assert local_path(store, "things").is_relative_to(tmp_path / "it's here")
    assert list(tmp_path.iterdir()) == [tmp_path / "it's here"]


@pytest.mark.parametrize(
    ("name", "identifier"),
    [
        ("t", "`t`"),
        ("[my db].t", "`my db`.`t`"),
        ("c.`a``b`.[x]].y]", "`c`.`a``b`.`x].y`"),
    ],
)
def test_table_identifier_quotes_names(name, identifier):
    assert table_identifier(name) == identifier


@pytest.mark.parametrize(
    "name", ["", "a.b.c.d", "a..b", "t; DROP TABLE t", "[open", None]
)
def test_table_identifier_rejects_invalid_names(name):
    with pytest.raises(ValueError, match="table name"):
        table_identifier(name)


def test_checkpoint_dir_uses_session_config(spark):
    assert workspace.get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert workspace.get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
