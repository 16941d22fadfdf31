"""Helpers for checking, selecting, nesting and merging record keys. Keys are matched exactly."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    to_variant_object,
    when,
)

Synonyms = Mapping[str, Sequence[str]]


def has_keys(
    record: Column,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Check the record for required and forbidden keys. A key with JSON null counts as present."""
    conditions = [map_contains_key(record, key) for key in all_of]
    conditions += [~map_contains_key(record, key) for key in none_of]
    if any_of:
        conditions.append(
            reduce(or_, (map_contains_key(record, key) for key in any_of))
        )
    return reduce(and_, conditions, record.isNotNull())


def select_keys(record: Column, keys: Iterable[str]) -> Column:
    """Keep only the given keys. Return null rather than an empty map if none are present."""
    selected_keys = lit(list(keys)).cast("array<string>")
    filtered_record = map_filter(
        record, lambda key, _: array_contains(selected_keys, key)
    )
    return when(arrays_overlap(map_keys(record), selected_keys), filtered_record)


def drop_keys(record: Column, keys: Iterable[str]) -> Column:
    """Remove the given keys from the record."""
    return map_filter(record, lambda key, _: ~key.isin(*keys))


def with_cells(record: Column, cells: Mapping[str, Column]) -> Column:
    """Add or overwrite the given keys. A key whose new value is SQL null is removed."""
    updates = map_from_arrays(lit(list(cells)), array(*cells.values()))
    non_null_updates = map_filter(updates, lambda _, cell: cell.isNotNull())
    return map_concat(drop_keys(record, cells), non_null_updates)


def nest_keys(record: Column, keys: Sequence[str], parent_key: str) -> Column:
    """Move the given keys into a nested object under `parent_key`."""
    nested = coalesce(to_variant_object(select_keys(record, keys)), record[parent_key])
    return with_cells(drop_keys(record, keys), {parent_key: nested})


def get_field_aliases(field: str, synonyms: Synonyms) -> tuple[str, ...]:
    """Return the field's aliases in priority order, with its canonical name last."""
    return (*synonyms.get(field, ()), field)


def resolve_field(record: Column, field: str, synonyms: Synonyms) -> Column:
    """Return the value of the field's highest-priority alias that is present in the record."""
    return coalesce(*(record[key] for key in get_field_aliases(field, synonyms)))


def merge_synonyms(record: Column, synonyms: Synonyms) -> Column:
    """Coalesce each field's aliases under its canonical name and drop the alias keys."""
    alias_keys = [key for keys in synonyms.values() for key in keys]
    resolved_fields = {
        field: resolve_field(record, field, synonyms) for field in synonyms
    }
    return with_cells(drop_keys(record, alias_keys), resolved_fields)
