from fleetgauge.plans import connections
from fleetgauge.plans.shared_sql import IS_USER_CONNECTION
from fleetgauge.streaming.connections import collect_connections
from tests.rows import at, backup, poll, session
from tests.support import Landing, assert_rows, to_multiset


def test_deduplicates_connections_ignoring_case_and_trailing_spaces(spark, landing):
    rows = [
        session(1, host_name="WEB  "),
        session(1, 60, host_name="web", database_name="LEDGER"),
        session(2, host_name=" "),
        session(3),
        session(4, database_name="TempDB"),
        session(5, database_name=None),
        session(6, is_user_process=False),
    ]
    folder = landing.land(session_samples=rows * 2)
    assert_rows(
        connections.connections_by_database(spark, folder),
        "database_name connection_count",
        [("ledger", 4)],
    )
    assert_rows(
        connections.connection_detail(spark, folder, "Ledger"),
        "host_name",
        ["web", "", None],
    )


def test_reports_can_read_the_collected_history(spark, landing, store, tmp_path):
    collect_connections(
        spark,
        landing.land(session_samples=[session(1, host_name="WEB  "), session(1, 60)]),
        store,
    )
    empty_folder = Landing.empty(tmp_path / "cleared").folder
    assert_rows(
        connections.connections_by_database(spark, empty_folder, store),
        "connection_count",
        [2],
    )
    assert_rows(
        connections.connection_detail(spark, empty_folder, store=store),
        "host_name",
        ["web", None],
    )


def test_approx_distinct_clients_is_within_tolerance(spark, fleet, landing):
    high_cardinality_sessions = [
        session(
            session_id,
            session_id % 400,
            database_name="crowd",
            host_name=f"h{session_id % 15_000}",
        )
        for session_id in range(30_000)
    ]
    partial_clients = [{"host_name": f"n{n}", "program_name": None} for n in range(9)]
    partial_clients += [{"program_name": f"n{n}"} for n in range(9)]
    sessions_with_nulls = [
        session(i, database_name="nulls", server_name="beta", **client)
        for i, client in enumerate(partial_clients)
    ]
    folder = landing.land(
        session_samples=fleet.rows("session_samples")
        + high_cardinality_sessions
        + sessions_with_nulls
    )
    exact_rows = landing.query(
        f"""
        SELECT lower(database_name) AS name, sampled_at::DATE AS day, max(sampled_at),
               count(DISTINCT list_transform([login_name, host_name, program_name], lambda x: lower(rtrim(x, ' '))))
        FROM session_samples WHERE {IS_USER_CONNECTION} GROUP BY GROUPING SETS ((name, day), (name))"""
    ).fetchall()
    exact_counts = {row[:3]: row[3] for row in exact_rows}
    estimates_df = connections.distinct_clients_approx(spark, folder)
    rows = estimates_df.select("database_name", "day", "last_seen", "clients").collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(exact_counts)
    assert all(
        abs(row.clients - exact_counts[row[:3]]) <= max(2, 0.05 * exact_counts[row[:3]])
        for row in rows
    )


def test_unknown_setting_codes_are_grouped_as_null(spark, landing):
    settings = [
        {"arithabort": 7, "isolation_level": 9},
        None,
        {"arithabort": 0, "isolation_level": 1},
    ]
    folder = landing.land(
        session_samples=[
            session(1, 60 * minute, settings=codes)
            for minute, codes in enumerate(settings)
        ]
    )
    assert_rows(
        connections.session_settings(spark, folder),
        "arithabort isolation_level connections sightings",
        [(None, None, 1, 2), ("OFF", "ReadUncomitted", 1, 1)],
    )


def test_usage_audit_excludes_system_sessions(spark, landing):
    databases = [
        (4, "msdb", None),
        (5, "Ledger", None),
        (6, "old", None),
        (7, "snapshot", 5),
    ]
    folder = landing.land(
        fleet_polls=[
            poll(
                database_list=[
                    dict(zip(("database_id", "name", "source_database_id"), row))
                    for row in databases
                ]
            )
        ],
        session_samples=[
            session(1),
            session(1, 60),
            session(2, database_id=6, is_user_process=False),
        ],
        backup_sets=[
            backup(1, "D", 1, 2, backup_finish_date=at(-5)),
            backup(2, "L", 2, 3, backup_finish_date=at(0)),
        ],
    )
    assert_rows(
        connections.database_usage_audit(spark, folder),
        "database_name connections last_connection is_unused last_full_backup",
        [("Ledger", 1, at(60), False, at(-5)), ("old", 0, None, True, None)],
    )
