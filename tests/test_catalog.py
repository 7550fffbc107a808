from fleetgauge.plans import catalog
from tests.rows import catalog_object, column, partition
from tests.support import assert_rows, read_script


def index(index_id, name, *columns, **overrides):
    fields = ("column_id", "key_ordinal", "is_descending", "is_included")
    usage_stats = {
        "user_seeks": 10 - index_id,
        "user_scans": 0,
        "user_lookups": 1,
        "user_updates": 0,
    }
    defaults = {"is_unique": False, "is_primary_key": False, "usage_stats": usage_stats}
    return {
        "index_id": index_id,
        "name": name,
        "index_columns": [dict(zip(fields, column_spec)) for column_spec in columns],
        **defaults,
        **overrides,
    }


TABLE = catalog_object(
    1,
    "Odd]Name",
    column_list=[
        column(
            7,
            "note",
            "nvarchar",
            max_length=-1,
            is_nullable=True,
            default_name="df",
            default_text="('<&>')",
        ),
        column(1, "id", identity_start=1, identity_step=5),
        column(3, "sum]", "decimal", max_length=9, num_precision=18, num_scale=2),
        column(4, "doc", "xml", max_length=-1),
    ],
    check_list=[{"name": "ck", "clause": "([id]>0)"}],
    index_list=[
        index(1, "pk", (3, 2, False, False), (1, 1, True, False), is_primary_key=True),
        index(
            2,
            "ix",
            (7, 0, False, True),
            (4, 0, False, True),
            (3, 1, True, False),
            (1, 0, False, False),
            is_unique=True,
        ),
        index(3, "unused", usage_stats=None),
    ],
    partition_list=[partition(1), partition(2)],
    stats_list=[
        {
            "stats_id": 1,
            "name": "pk",
            "auto_created": False,
            "user_created": False,
            "no_recompute": False,
        },
        {
            "stats_id": 5,
            "name": "st",
            "auto_created": False,
            "user_created": True,
            "no_recompute": True,
        }
        | {"filter_text": "([id]>9)", "column_ids": [7, 1]},
    ],
)


def test_table_ddl_is_grouped_by_database(spark, landing, store):
    shop_table = catalog_object(
        1, "A", database_id=6, database_name="shop", column_list=[column(1, "x")]
    )
    folder = landing.land(
        catalog_objects=[
            shop_table,
            TABLE,
            catalog_object(2, "msrepl"),
            catalog_object(3, "V", "V"),
        ]
    )
    catalog.table_ddl(spark, folder, store)
    assert read_script(store, "table_scripts", "server_name=alpha").splitlines() == [
        "USE [ledger]",
        "CREATE TABLE [Odd]]Name] (",
        "    [id] int IDENTITY(1,5) NOT NULL,",
        "    [sum]]] decimal(18, 2) NOT NULL,",
        "    [doc] xml NOT NULL,",
        "    [note] nvarchar(MAX) NULL DEFAULT ('<&>')",
        ")",
        "ALTER TABLE [Odd]]Name] ADD CONSTRAINT [pk] PRIMARY KEY ([id], [sum]]])",
        "ALTER TABLE [Odd]]Name] ADD CONSTRAINT [ck] CHECK ([id]>0)",
        "USE [shop]",
        "CREATE TABLE [A] (",
        "    [x] int NOT NULL",
        ")",
    ]


def test_generates_constraint_statistics_and_index_ddl(spark, landing):
    folder = landing.land(catalog_objects=[TABLE, catalog_object(2, "Bare")])
    expected_constraints = [
        "ALTER TABLE [Odd]]Name] ADD CONSTRAINT [ck] CHECK ([id]>0)",
        "ALTER TABLE [dbo].[Odd]]Name] WITH NOCHECK ADD CONSTRAINT [df] DEFAULT ('<&>') FOR [note]",
    ]
    assert_rows(
        catalog.constraint_ddl(spark, folder), "add_script", expected_constraints
    )
    expected_statistics = "CREATE STATISTICS [st] ON [dbo].[Odd]]Name]([note], [id]) WHERE ([id]>9) WITH NORECOMPUTE"
    assert_rows(
        catalog.statistics_ddl(spark, folder), "create_script", [expected_statistics]
    )
    expected_index = "CREATE UNIQUE NONCLUSTERED INDEX [ix] ON [dbo].[Odd]]Name]([sum]]] DESC) INCLUDE([doc],[note])"
    assert_rows(
        catalog.index_usage_report(spark, folder),
        "uses position create_script",
        [(9, 1, expected_index)],
    )


def test_queue_depth_counts_clustered_index_once(spark, landing):
    partitions = [
        partition(1, row_count=3),
        partition(2, row_count=4),
        partition(3, row_count=7, index_id=2),
    ]
    objects = [
        catalog_object(1, "Mail", partition_list=partitions),
        catalog_object(2, "Heap", partition_list=[partition(4, index_id=0)]),
        catalog_object(3, "Plain", partition_list=partitions),
        *[
            catalog_object(10 + n, f"peekprioritymessage_{name}_v6", "P")
            for n, name in enumerate(("MAIL", "mail", "Heap"))
        ],
    ]
    assert_rows(
        catalog.queue_depths(spark, landing.land(catalog_objects=objects)),
        "queue_name depth",
        [("Mail", 7)],
    )


def test_script_lines_split_losslessly_on_crlf(spark, landing):
    texts = ["", "a\r\n\r\n b\nc\r\r\n", None]
    folder = landing.land(
        catalog_objects=[
            catalog_object(n, "p", "P", module_text=text)
            for n, text in enumerate(texts)
        ]
    )
    expected = [(0, 1, ""), (1, 1, "a"), (1, 2, ""), (1, 3, " b\nc\r"), (1, 4, "")]
    assert_rows(catalog.script_lines(spark, folder), "object_id line_no line", expected)


def test_schema_drift_uses_most_common_definition_as_baseline(spark, landing):
    baseline = [column(1, "a"), column(2, "b")]
    schemas = {
        "s1": [column(1, "a", "bigint"), column(2, "B")],
        "s2": baseline,
        "s3": [column(5, "b"), column(9, "a")],
    }
    objects = [
        catalog_object(1, "T", server_name=server, column_list=columns)
        for server, columns in schemas.items()
    ]
    tied_objects = [
        catalog_object(2, "u", server_name="s2", column_list=baseline[:1]),
        catalog_object(2, "U", server_name="s1"),
    ]
    assert_rows(
        catalog.schema_drift(
            spark, landing.land(catalog_objects=objects + tied_objects)
        ),
        "server_name table_path column_name change copies norm_copies",
        [
            ("s1", "ledger.dbo.t", "a", "changed", 3, 2),
            ("s1", "ledger.dbo.t", "B", "added", 3, 2),
            ("s1", "ledger.dbo.t", "b", "missing", 3, 2),
            ("s2", "ledger.dbo.u", "a", "added", 2, 1),
        ],
    )
