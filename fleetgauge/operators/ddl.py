"""Generate DDL to recreate tables, constraints, statistics and indexes. Each script is built from its object's row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import entries, extract_sorted_field
from fleetgauge.functions.text import (
    blank_to_null,
    bracketed,
    format_template,
    null_to_empty,
    text_if,
)
from fleetgauge.keys import DATABASE, OBJECT
from fleetgauge.operators.catalog import user_tables
from fleetgauge.operators.skew import with_row_number

CLUSTERED_INDEX_ID = 1

# Matches the lowercase names of internal tables created by diagram tools and replication.
TOOL_TABLE_PATTERN = r"\A(?:dtproperties\z|ms|sysmerge)"
TYPES_WITHOUT_LENGTH = ("sql_variant", "text", "ntext", "xml")

EntryTransform = Callable[[Column], Column]


def _quoted_table_name() -> Column:
    return bracketed("object_name")


def _qualified_table() -> Column:
    return format_template("{}.{}", bracketed("schema_name"), _quoted_table_name())


def _column_name(column_id: Column) -> Column:
    position = F.array_position("column_list.column_id", column_id).cast("int")
    return bracketed(F.get("column_list.name", position - 1))


def _format_index_columns(
    index: Column, predicate: EntryTransform, formatter: EntryTransform, separator: str
) -> Column:
    """Format the index columns that match ``predicate`` and concatenate them in key order."""

    def to_sortable_struct(column: Column) -> Column:
        return F.struct(
            column.key_ordinal, column.column_id, formatter(column).alias("text")
        )

    selected_columns = F.filter(entries(index.index_columns), predicate)
    return F.array_join(
        extract_sorted_field(F.transform(selected_columns, to_sortable_struct), "text"),
        separator,
    )


def _index_column_name(index_column: Column) -> Column:
    return _column_name(index_column.column_id)


def _column_definition(column: Column) -> Column:
    length = F.when(column.max_length == -1, "(MAX)").otherwise(
        format_template("({})", column.max_length)
    )
    size = F.coalesce(
        F.when(
            column.data_type == "decimal",
            format_template("({}, {})", column.num_precision, column.num_scale),
        ),
        F.when(~column.data_type.isin(*TYPES_WITHOUT_LENGTH), length),
    )
    return F.concat_ws(
        " ",
        bracketed(column["name"]),
        F.concat(column.data_type, null_to_empty(size)),
        format_template("IDENTITY({},{})", column.identity_start, column.identity_step),
        F.when(column.is_nullable, "NULL").otherwise("NOT NULL"),
        format_template("DEFAULT {}", column.default_text),
    )


def _check_definition(check: Column) -> Column:
    return format_template("{} CHECK {}", bracketed(check["name"]), check.clause)


def table_ddl(objects: DataFrame) -> DataFrame:
    """Generate each user table's column definitions, primary key, check constraints and combined DDL script."""
    key_index = F.col("key_index")
    key_columns = _format_index_columns(
        key_index, lambda column: column.key_ordinal > 0, _index_column_name, ", "
    )
    ddl_parts = {
        "column_defs": F.transform(
            F.sort_array(entries("column_list")), _column_definition
        ),
        "primary_key": format_template(
            "{} PRIMARY KEY ({})", bracketed(key_index["name"]), key_columns
        ),
        "checks": F.transform(F.sort_array(entries("check_list")), _check_definition),
    }
    constraints = F.concat(F.array("primary_key"), "checks")
    script = F.concat_ws(
        "\n",
        format_template(
            "CREATE TABLE {} (\n    {}\n)",
            _quoted_table_name(),
            F.array_join("column_defs", ",\n    "),
        ),
        F.transform(
            constraints,
            lambda constraint: format_template(
                "ALTER TABLE {} ADD CONSTRAINT {}", _quoted_table_name(), constraint
            ),
        ),
    )
    return (
        user_tables(objects)
        .where(~F.lower("object_name").rlike(TOOL_TABLE_PATTERN))
        .withColumn(
            "key_index",
            F.get(F.filter("index_list", lambda index: index.is_primary_key), 0),
        )
        .withColumns(ddl_parts)
        .select(
            *OBJECT, "database_name", "object_name", *ddl_parts, script.alias("script")
        )
    )


def add_use_statements(lines: DataFrame, databases: DataFrame) -> DataFrame:
    """Add a USE line to ``lines`` for each database in ``databases``. Its other columns are null, so it sorts first."""
    use_statements = databases.groupBy(DATABASE).agg(
        format_template("USE {}", bracketed(F.min("database_name"))).alias("script")
    )
    return lines.unionByName(
        use_statements.where("script IS NOT NULL"), allowMissingColumns=True
    )


def constraint_ddl(objects: DataFrame) -> DataFrame:
    """Generate DROP and ADD scripts for each check and default constraint."""

    def build_row(
        kind: str, name: Column, column_name: Column, table: Column, add_clause: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            name.alias("constraint_name"),
            column_name.alias("column_name"),
            format_template(
                "ALTER TABLE {} DROP CONSTRAINT {}", table, bracketed(name)
            ).alias("drop_script"),
            format_template("ALTER TABLE {} {}", table, add_clause).alias("add_script"),
        )

    def build_check_row(check: Column) -> Column:
        add_clause = format_template("ADD CONSTRAINT {}", _check_definition(check))
        return build_row(
            "check",
            check["name"],
            F.lit(None).cast("string"),
            _quoted_table_name(),
            add_clause,
        )

    def has_default(column: Column) -> Column:
        return column.default_name.isNotNull() & column.default_text.isNotNull()

    def build_default_row(column: Column) -> Column:
        name = bracketed(column.default_name)
        target_column = bracketed(column["name"])
        add_clause = format_template(
            "WITH NOCHECK ADD CONSTRAINT {} DEFAULT {} FOR {}",
            name,
            column.default_text,
            target_column,
        )
        return build_row(
            "default",
            column.default_name,
            column["name"],
            _qualified_table(),
            add_clause,
        )

    checks = F.transform(entries("check_list"), build_check_row)
    defaults = F.transform(
        F.filter(entries("column_list"), has_default), build_default_row
    )
    return user_tables(objects).select(*OBJECT, F.inline(F.concat(checks, defaults)))


def statistics_ddl(objects: DataFrame) -> DataFrame:
    """Generate DROP and CREATE scripts for statistics that don't belong to an index."""
    statistics = (
        user_tables(objects)
        .where("size(partition_list.hobt_id) > 0")
        .select("*", F.inline("stats_list"))
    )
    create_script = format_template(
        "CREATE STATISTICS {} ON {}({}){}{}",
        bracketed("name"),
        _qualified_table(),
        F.array_join(F.transform(entries("column_ids"), _column_name), ", "),
        null_to_empty(format_template(" WHERE {}", "filter_text")),
        text_if("no_recompute", " WITH NORECOMPUTE"),
    )
    return statistics.where("auto_created OR user_created").select(
        *OBJECT,
        "stats_id",
        F.col("name").alias("stats_name"),
        format_template(
            "DROP STATISTICS {}.{}", _qualified_table(), bracketed("name")
        ).alias("drop_script"),
        create_script.alias("create_script"),
    )


def index_usage_report(objects: DataFrame) -> DataFrame:
    """Rank each database's droppable indexes, least used first, and generate their DROP and CREATE scripts."""
    index = F.col("index")

    def format_key_column(column: Column) -> Column:
        return F.concat(
            _index_column_name(column),
            F.when(column.is_descending, " DESC").otherwise(" ASC"),
        )

    included_columns = _format_index_columns(
        index, lambda column: column.is_included, _index_column_name, ","
    )
    create_script = format_template(
        "CREATE {}{}CLUSTERED INDEX {} ON {}({}){}",
        text_if(index.is_unique, "UNIQUE "),
        text_if(index.index_id != CLUSTERED_INDEX_ID, "NON"),
        bracketed(index["name"]),
        _qualified_table(),
        _format_index_columns(
            index,
            lambda column: ~column.is_included & (column.key_ordinal > 0),
            format_key_column,
            ",",
        ),
        null_to_empty(format_template(" INCLUDE({})", blank_to_null(included_columns))),
    )
    scripts = {
        "drop_script": format_template(
            "DROP INDEX {} ON {}", bracketed(index["name"]), _quoted_table_name()
        ),
        "create_script": create_script,
    }
    indexes = (
        user_tables(objects)
        .withColumn("index", F.explode("index_list"))
        .where(
            "index.index_id > 0 AND index.usage_stats IS NOT NULL AND NOT index.is_primary_key"
        )
        .withColumns(scripts)
        .selectExpr(
            *OBJECT,
            "index.index_id",
            "object_name",
            "index.name AS index_name",
            "index.usage_stats.user_seeks + index.usage_stats.user_lookups AS uses",
            "index.usage_stats.user_scans",
            "index.usage_stats.user_updates",
            *scripts,
        )
    )
    order_cols = ["uses", "object_id", "index_id"]
    ranks = with_row_number(
        indexes.select(*DATABASE, *order_cols), DATABASE, order_cols
    )
    ranked = indexes.join(ranks.drop("uses"), [*OBJECT, "index_id"])
    return ranked.select(*ranked.drop(*scripts).columns, *scripts)
