"""Parse wait resource and lock resource descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.text import (
    blank_to_null,
    regexp_extract_or_null,
    try_parse_bigint,
)

TEMPDB_ID = 2

# Intervals, in pages, at which allocation pages recur in a data file.
PFS_INTERVAL = 8_088
GAM_INTERVAL = 511_232

# Resource prefixes for waits between threads of the same parallel query.
INTERNAL_RESOURCES = ("exchangeEvent id=", "ACCESS_METHODS_DATASET_PARENT")

_PAGE_ADDRESS_PATTERN = r"\A([0-9]+):([0-9]+):([0-9]+)\z"


def page_type(page: ColumnOrName) -> Column:
    """Return the allocation map type for a page number, or '*' for an ordinary page."""
    page = as_column(page)
    gam_offset = page % GAM_INTERVAL
    return (
        F.when((page == 1) | (page % PFS_INTERVAL == 0), "PFS")
        .when((page == 2) | (gam_offset == 0), "GAM")
        .when((page == 3) | (gam_offset == 1), "SGAM")
        .when(gam_offset == 6, "DCM")
        .when(gam_offset == 7, "BCM")
        .when(page.isNotNull(), "*")
    )


def is_reportable(resource: ColumnOrName) -> Column:
    """Return whether the resource is external to the waiting query, or null if the resource is null."""
    return ~as_column(resource).rlike(rf"\A(?:{'|'.join(INTERNAL_RESOURCES)})")


def first_word(resource: ColumnOrName) -> Column:
    """Extract the leading lock type or latch class from a resource."""
    return F.substring_index(resource, " ", 1)


def item(resource: ColumnOrName, key: str) -> Column:
    """Extract the value of a ``key=value`` pair from a wait resource, or null if it is missing or empty."""
    return blank_to_null(F.regexp_extract(resource, f" {key}=([^ ]*)", 1))


def item_id(resource: ColumnOrName, key: str) -> Column:
    return try_parse_bigint(regexp_extract_or_null(resource, f" {key}=([^ ]*)"))


def parse_page_address(resource: ColumnOrName) -> tuple[Column, ...]:
    """Parse a 'database:file:page' resource into its three ids. Return nulls for any other format."""
    return tuple(
        regexp_extract_or_null(resource, _PAGE_ADDRESS_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2, 3)
    )


def parse_resource_ids(resource: ColumnOrName) -> dict[str, Column]:
    """Extract all catalog ids that a wait resource can reference."""
    database_id, file_id, page_no = parse_page_address(resource)
    return {
        "database_id": F.coalesce(item_id(resource, "dbid"), database_id),
        "object_id": item_id(resource, "objid"),
        "hobt_id": item_id(resource, "hobtid"),
        "file_id": F.coalesce(item_id(resource, "fileid"), file_id),
        "page_no": F.coalesce(item_id(resource, "pageid"), page_no),
        "metadata_resource": F.when(
            first_word(resource) == "metadatalock", item(resource, "subresource")
        ),
    }


def parse_lock_wait_ids(resource: ColumnOrName) -> dict[str, Column]:
    """Extract the lock type of a lock wait and the ids that apply to that type."""
    lock_type = first_word(resource)
    return {
        "lock_type": blank_to_null(lock_type),
        "database_id": item_id(resource, "dbid"),
        "object_id": F.when(lock_type == "objectlock", item_id(resource, "objid")),
        "file_id": F.when(lock_type == "filelock", item_id(resource, "fileid")),
        "hobt_id": F.when(
            lock_type.isin("pagelock", "extentlock", "ridlock"),
            item_id(resource, "associatedObjectId"),
        ).when(
            lock_type.isin("keylock", "hobtlock", "allocunitlock"),
            item_id(resource, "hobtid"),
        ),
        "applock_hash": F.when(lock_type == "applicationlock", item(resource, "hash")),
        "metadata_resource": F.when(
            lock_type == "metadatalock", item(resource, "subresource")
        ),
    }


def extract_description_id(key: str) -> Column:
    """Extract the number from a ``key = number`` pair in a lock's comma-separated ``resource_description``."""
    description = F.col("resource_description")
    number = regexp_extract_or_null(
        description, rf"(?:\A|,) *{key} = (-?[0-9]+) *(?=,|\z)"
    )
    return F.when(description.contains(key), number.try_cast("bigint"))


def extract_lock_ids() -> dict[str, Column]:
    """Extract ids from a lock row's ``resource_type``, ``entity_id`` and ``resource_description``."""
    resource_type = F.col("resource_type")
    entity_id = F.col("entity_id")
    has_page_address = resource_type.isin("PAGE", "EXTENT", "RID")

    def parse_address_part(position: int) -> Column:
        return try_parse_bigint(
            F.split_part(F.trim("resource_description"), F.lit(":"), F.lit(position))
        )

    return {
        "object_id": F.when(resource_type == "OBJECT", entity_id).otherwise(
            extract_description_id("object_id")
        ),
        "file_id": F.when(
            has_page_address | (resource_type == "FILE"), parse_address_part(1)
        ),
        "page_no": F.when(has_page_address, parse_address_part(2)),
        "hobt_id": F.when(resource_type.isin("PAGE", "KEY", "RID", "HOBT"), entity_id),
        "allocation_unit_id": F.when(resource_type == "ALLOCATION_UNIT", entity_id),
        "index_id": extract_description_id("index_id or stats_id"),
        "schema_id": extract_description_id("schema_id"),
        "principal_id": extract_description_id("principal_id"),
    }
