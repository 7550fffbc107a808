"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def entries(values: ColumnOrName) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(values, F.array())


def project_array_fields(structs: str, *field_names: str) -> Column:
    """Project an array of structs to the given fields, in a form that lets the scan prune the other nested fields."""
    return F.arrays_zip(
        *[F.col(f"{structs}.{name}").alias(name) for name in field_names]
    )


def project_struct_fields(struct: Column, *field_names: str) -> Column:
    """Project a struct to the given fields."""
    return F.struct(*[struct[name].alias(name) for name in field_names])


def aggregate_array_by_key(
    structs: ColumnOrName, keys: list[str], agg_func: Callable[[Column], Column]
) -> Column:
    """Group an array of structs by ``keys`` and apply ``agg_func`` to each group's sorted array, in key order."""

    def split_into_groups(sorted_array: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            indices = F.transform(sorted_array, lambda _, i: i)
            return F.filter(
                indices,
                lambda i: ~sorted_array[i].key.eqNullSafe(
                    F.get(sorted_array, i + offset).key
                ),
            )

        def slice_group(first: Column, last: Column) -> Column:
            return F.slice(sorted_array, first + 1, last - first + 1).getField("entry")

        return F.zip_with(find_boundaries(-1), find_boundaries(1), slice_group)

    keyed = F.transform(
        structs,
        lambda entry: F.struct(
            project_struct_fields(entry, *keys).alias("key"), entry.alias("entry")
        ),
    )
    groups = bind_once(F.sort_array(keyed), split_into_groups)
    return F.transform(
        F.when(F.size(structs) == 1, F.array(structs)).otherwise(groups), agg_func
    )


def extract_sorted_field(structs: ColumnOrName, field: str) -> Column:
    """Sort an array of structs by its leading fields and extract one field."""
    return F.sort_array(structs).getField(field)


def decode(code: ColumnOrName, labels: dict) -> Column:
    """Map a code to its label, or null if the code is unmapped."""
    pairs = [F.lit(item) for pair in labels.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), as_column(code))
