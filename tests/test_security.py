"""Test security exports and audits. All accounts and SIDs are fictitious."""

from datetime import datetime

from fleetgauge.plans import security
from tests.rows import catalog_object, login, permission, poll, principal
from tests.support import Landing, assert_rows, local_path, read_script


def test_login_script_drops_first_and_creates_only_if_missing(spark, landing, store):
    system_logins = [
        login(principal_id, name)
        for principal_id, name in enumerate(("SA", "##x##", "##", "nt service\\agent"))
    ]
    user_logins = [
        login(10, "o'b]", sid="0x01", is_policy_checked=True),
        login(11, "CORP\\ann", "U"),
        login(12, "sam"),
    ]
    scripts_df = security.login_migration_script(
        spark, landing.land(security_principals=system_logins + user_logins), store
    )
    assert_rows(scripts_df.where("create_script IS NULL"), "principal_name", ["sam"])
    defaults = "DEFAULT_DATABASE=[master], DEFAULT_LANGUAGE=[us];"
    assert read_script(store, "login_scripts", "server_name=alpha").splitlines() == [
        "IF EXISTS (SELECT 1 FROM sys.server_principals WHERE name = N'o''b]' AND sid <> 0x01) DROP LOGIN [o'b]]];",
        f"IF SUSER_ID(N'CORP\\ann') IS NULL CREATE LOGIN [CORP\\ann] FROM WINDOWS WITH {defaults}",
        "IF SUSER_ID(N'o''b]') IS NULL CREATE LOGIN [o'b]]] "
        f"WITH PASSWORD = $(hash_10) HASHED, SID = 0x01, CHECK_EXPIRATION = OFF, CHECK_POLICY = ON, {defaults}",
    ]


def test_server_access_script_has_roles_before_permissions(spark, landing, store):
    permissions = [
        permission(100, 0, "VIEW SERVER STATE", "W"),
        permission(100, 0, "SHUTDOWN", "D"),
    ]
    principals = [
        login(3, "sysadmin", "R"),
        login(10, "ann", member_of=[3, 99], permission_list=permissions),
        principal(99, "r", "R"),
    ]
    security.server_access_script(
        spark, landing.land(security_principals=principals), store
    )
    assert read_script(
        store, "server_access_scripts", "server_name=alpha"
    ).splitlines() == [
        "EXEC master..sp_addsrvrolemember @loginame = N'ann', @rolename = N'sysadmin'",
        "DENY SHUTDOWN TO [ann]",
        "GRANT VIEW SERVER STATE TO [ann] WITH GRANT OPTION",
    ]


def test_database_export_is_ordered_and_overwritten_on_rerun(
    spark, landing, store, tmp_path
):
    previous_folder = Landing.empty(tmp_path / "earlier").land(
        security_principals=[principal(5, "gone", database_id=9)]
    )
    security.database_security_export(spark, previous_folder, store)

    permissions = [
        permission(0, 0, "CONNECT"),
        permission(1, 7, state="D"),
        permission(1, 8),
        permission(1, 99),
        permission(3, 1, state="W"),
    ]
    certificate = {
        "name": "cert",
        "issuer_name": "it's",
        "expiry_date": datetime(2030, 1, 2, 3, 4, 5, 600_000),
    }
    folder = landing.land(
        security_principals=[
            login(10, "CORP\\ann", "U", sid="0x01"),
            principal(1, "dbo", member_of=[6]),
            principal(
                5,
                "ann",
                "U",
                sid="0x01",
                member_of=[6, 99],
                permission_list=permissions,
            ),
            principal(6, "readers", "R", owning_principal_id=1),
            principal(7, "signer", "C", certificate=certificate),
            principal(8, "x]; DROP TABLE t --", "A"),
            principal(9, "team", "G"),
        ],
        catalog_objects=[
            catalog_object(7, "Entry"),
            catalog_object(8, "queue_internal", "IT"),
        ],
    )
    manifest_df = security.database_security_export(spark, folder, store)
    assert_rows(
        manifest_df,
        "section_no statements",
        enumerate([1, 2, 1, 1, 1, 1, 0, 1, 1, 1], start=1),
    )
    assert not local_path(
        store, "security_scripts", "server_name=alpha", "database_id=9"
    ).exists()
    assert read_script(
        store, "security_scripts", "server_name=alpha", "database_id=5"
    ).splitlines() == [
        "USE [ledger]",
        "-- 1. certificates",
        "CREATE CERTIFICATE [cert] WITH SUBJECT = 'it''s', EXPIRY_DATE = '2030-01-02 03:04:05'",
        "-- 2. users",
        "CREATE USER [ann] FOR LOGIN [CORP\\ann] WITH DEFAULT_SCHEMA = [dbo]",
        "CREATE USER [team] WITHOUT LOGIN",
        "-- 3. certificate users",
        "CREATE USER [signer] FOR CERTIFICATE [cert]",
        "-- 4. schema permissions",
        "GRANT SELECT ON SCHEMA::[dbo] TO [ann] WITH GRANT OPTION AS [dbo]",
        "-- 5. roles",
        "CREATE ROLE [readers] AUTHORIZATION [dbo]",
        "-- 6. application roles",
        "CREATE APPLICATION ROLE [x]]; DROP TABLE t --] WITH DEFAULT_SCHEMA = [dbo]",
        "-- 7. nested roles: none",
        "-- 8. database permissions",
        "GRANT CONNECT TO [ann]",
        "-- 9. object permissions",
        "DENY SELECT ON [dbo].[Entry] TO [ann]",
        "-- 10. role memberships",
        "EXEC sp_addrolemember 'readers', 'ann'",
    ]


def test_roles_are_created_after_their_owners(spark, landing, store):
    role_specs = {5: ("a", 6), 6: ("m", 7), 7: ("z", 1), 8: ("b", 8)}
    roles = [
        principal(role_id, name, "R", owning_principal_id=owner_id)
        for role_id, (name, owner_id) in role_specs.items()
    ]
    security.database_security_export(
        spark, landing.land(security_principals=[principal(1, "dbo"), *roles]), store
    )
    lines = read_script(
        store, "security_scripts", "server_name=alpha", "database_id=5"
    ).splitlines()
    assert [line.split()[2] for line in lines if line.startswith("CREATE ROLE")] == [
        "[z]",
        "[m]",
        "[a]",
        "[b]",
    ]


def test_nested_roles_with_cycles_and_missing_ids(spark, landing):
    principals = [
        principal(0, "public", "R", member_of=[8]),
        principal(5, "ann", member_of=[6, 7, 99], permission_list=[permission(1, 1)]),
        principal(6, "a", "R", member_of=[7]),
        principal(
            7, "b", "R", member_of=[6, 9], permission_list=[permission(1, 1, state="D")]
        ),
        principal(8, "all", "R", permission_list=[permission(0, 0, "CONNECT")]),
        principal(9, "top", "R"),
        principal(10, "bob"),
    ]
    folder = landing.land(security_principals=principals)
    role_distances = {
        "public": {"all": 1},
        "ann": {"a": 1, "b": 1, "top": 2},
        "a": {"b": 1, "top": 2},
        "b": {"a": 1, "top": 1},
    }
    expected = [
        (member, *role)
        for member, roles in role_distances.items()
        for role in roles.items()
    ]
    assert_rows(
        security.effective_role_members(spark, folder),
        "member_name role_name distance",
        expected,
    )
    assert_rows(
        security.effective_permissions(spark, folder),
        "principal_id permission_name outcome source_count is_direct",
        [
            (5, "SELECT", "DENY", 2, True),
            (5, "CONNECT", "GRANT", 1, False),
            (10, "CONNECT", "GRANT", 1, False),
        ],
    )


def test_entitlements_are_compared_by_name(spark, landing):
    folder = landing.land(
        security_principals=[
            principal(
                5,
                "Readers",
                "R",
                permission_list=[
                    permission(1, 1),
                    permission(1, 1, "UPDATE"),
                    permission(1, 99),
                ],
            ),
            principal(
                6,
                "READERS",
                "R",
                server_name="beta",
                permission_list=[permission(1, 2)],
            ),
        ],
        catalog_objects=[
            catalog_object(1, "Entry"),
            catalog_object(2, "ENTRY", server_name="beta"),
        ],
    )
    assert_rows(
        security.entitlement_drift(spark, folder),
        "role_name object_path permission_name holders copies first_holder",
        [("readers", "dbo.entry", "UPDATE", 1, 2, "alpha")],
    )


def test_detects_missing_logins_and_sid_mismatches_on_replicas(spark, landing):
    primary = {"same": "0x01", "no_sid": None, "other": "0x02", "absent": "0x03"}
    secondary = {"SAME": "0x01", "same": "0x09", "no_sid": None, "other": None}
    groups = [{"name": name, "primary_replica": "ALPHA"} for name in "ab"]
    folder = landing.land(
        security_principals=[
            *[
                login(principal_id, name, sid=sid)
                for principal_id, (name, sid) in enumerate(primary.items())
            ],
            *[
                login(principal_id, name, sid=sid, server_name="beta")
                for principal_id, (name, sid) in enumerate(secondary.items())
            ],
        ],
        fleet_polls=[
            poll(server_name=server, availability_groups=groups)
            for server in ("alpha", "Beta", "unlisted")
        ],
    )
    assert_rows(
        security.replica_login_mismatches(spark, folder),
        "secondary_server primary_server principal_name problem",
        [
            ("beta", "alpha", "other", "sid differs"),
            ("beta", "alpha", "absent", "missing"),
        ],
    )
