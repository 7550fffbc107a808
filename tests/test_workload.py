from fleetgauge.functions.statements import normalize_statement
from fleetgauge.plans.fleet import failover_readiness
from fleetgauge.plans.requests import workload_by_client
from tests.rows import (
    at,
    batch,
    catalog_object,
    job,
    login,
    poll,
    query_stat,
    request,
    session,
)
from tests.support import assert_rows

NORMALIZATION_CASES = {
    ' SELECT\t[a]]\'1], "b""2"\r\n FROM T1 ': 'select [a]]\'1], "b""2" from t1',
    "x IN (1, 22 ,'it''s',N'a') AND 3,,4": "x in (?,n?) and ?,,?",
    "@p12 #3 _4 é56 0x1F 1.50 [7]8": "@p12 #3 _4 é56 ?x1f ?.? [7]?",
    "-- don't 12": "-- don?",
    "[open]] 'a' ?, ?": "[open]] 'a' ?",
    "1," * 50_000 + "'" + "''" * 50_000: "?",
}


def test_normalize_statement(spark):
    cases_df = spark.createDataFrame(
        list(NORMALIZATION_CASES.items()), "statement string, expected string"
    )
    assert [
        tuple(row)
        for row in cases_df.select(
            "expected", normalize_statement("statement")
        ).collect()
        if row[0] != row[1]
    ] == []


def test_execution_is_attributed_once_to_latest_client(spark, landing):
    client_requests = [
        request(2, 1, 0, cpu_time=30),
        request(2, 1, 60, cpu_time=20, sql_handle=None),
        request(3, cpu_time=10),
    ]
    blocker_requests = [
        request(1, time=0),
        request(1, time=60, sql_handle="g"),
        request(1, time=60, request_id=1),
    ]
    landing_dir = landing.land(
        session_samples=[
            session(1, is_collector=True),
            session(2),
            session(2, 60, login_name="ANN "),
            session(3),
        ]
        * 2,
        request_samples=(client_requests + blocker_requests) * 2,
        cached_batches=[
            batch(database_id=5, object_id=7),
            batch(handle="g", database_id=5, object_id=8),
        ],
        catalog_objects=[catalog_object(7, "post"), catalog_object(8, "audit")],
    )
    assert_rows(
        workload_by_client(spark, landing_dir),
        "position login_name module executions cpu_time blocked_sightings blocker_module cpu_share",
        [
            (1, "ann", None, 1, 30, 2, "dbo.audit", 0.75),
            (2, "svc_app", "dbo.post", 1, 10, 0, None, 0.25),
        ],
    )


def test_failover_readiness_reports_objects_missing_on_secondary(spark, landing):
    database_rows = [
        (4, "msdb", None),
        (5, "Ledger", None),
        (6, "shop", None),
        (7, "shop_copy", 6),
    ]
    databases = [
        dict(zip(("database_id", "name", "source_database_id"), row))
        for row in database_rows
    ]
    control_rows = [
        {"subject": "AG_JOB", "detail01": name}
        for name in ("load", "LOAD", "purge", None)
    ]
    groups = [
        {"name": "g", "primary_replica": "ALPHA"},
        {"name": "h", "primary_replica": "gone"},
    ]
    logins = [
        login(1, "SA"),
        login(2, "##x"),
        login(3, "ann"),
        login(4, "bob", sid="0x01"),
        login(5, "corp", "U"),
    ]
    landing_dir = landing.land(
        fleet_polls=[
            poll(
                database_list=databases,
                control_rows=control_rows,
                availability_groups=groups,
            ),
            poll(
                server_name="beta",
                database_list=[{"database_id": 9, "name": "LEDGER"}],
                availability_groups=groups,
            ),
        ],
        security_principals=[
            *logins,
            login(3, "ANN", server_name="beta"),
            login(4, "bob", server_name="beta"),
        ],
        agent_jobs=[job("Purge", server_name="beta")],
        session_samples=[
            session(1, -60, open_tran_count=1),
            session(2, open_tran_count=2),
            session(3),
        ]
        * 2,
    )
    assert [tuple(row) for row in failover_readiness(spark, landing_dir).collect()] == [
        ("beta", "g", "alpha", 1, 1, 1, at(0), 0, 1)
    ]
