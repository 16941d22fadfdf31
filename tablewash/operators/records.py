"""Parse, filter, pivot and prune tables of semi-structured records.

Records are expected in a column named `record`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline_outer,
    lit,
    map_keys,
    posexplode_outer,
    size,
    transform_values,
    when,
)

from tablewash.functions.cells import JSON_TYPES, cell_kind, is_non_null
from tablewash.functions.json_text import deduplicate_keys, parse_object
from tablewash.functions.records import Synonyms, has_keys, get_field_aliases
from tablewash.operators.columns import (
    column,
    collect_pivot_values,
    compute_once,
    quoted,
    stack,
)
from tablewash.operators.ordering import with_position
from tablewash.storage import checkpoint

SPARSE_PERCENT = 90


@cache
def _parse_record(text: str) -> Column:
    return parse_object(col(text))


@cache
def _deduplicated_record() -> Column:
    return deduplicate_keys(col("record"))


def parse_records(df: DataFrame, text: str) -> DataFrame:
    """Replace the JSON column `text` with `record`, which is null if the text is not an object."""
    return settle_keys(compute_once(df, "record", _parse_record(text)).drop(text))


def settle_keys(records: DataFrame) -> DataFrame:
    """Deduplicate the keys of newly parsed records, keeping the last value of each."""
    return compute_once(records, "record", _deduplicated_record())


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep the records with any key in `any_of`, every key in `all_of` and no key in `none_of`."""
    return records.filter(has_keys(col("record"), any_of, all_of, none_of))


def explode_records(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each record into one (field, cell) row per key, retaining `keep_cols`."""
    return records.select(*keep_cols, explode("record").alias("field", "cell"))


def resolve_synonyms(
    records: DataFrame, synonyms: Synonyms, *keep_cols: str
) -> DataFrame:
    """Resolve key aliases, returning one row per record and canonical field present in it.

    Each row has the highest-priority `source_key`, its `cell`, and the number of other matching
    aliases as `overwritten`.
    """
    aliases = {
        field: {"keys": lit(list(get_field_aliases(field, synonyms)))}
        for field in synonyms
    }
    source_key = get("keys", 0)
    return (
        records.select(*keep_cols, "record", stack("field", aliases))
        .transform(compute_once, "keys", array_intersect("keys", map_keys("record")))
        .filter(size("keys") > 0)
        .select(
            *keep_cols,
            "field",
            source_key.alias("source_key"),
            col("record")[source_key].alias("cell"),
            (size("keys") - 1).alias("overwritten"),
        )
    )


def _count_cells(records: DataFrame, category: Column) -> tuple[DataFrame, Column]:
    """Return the cell counts per key (`field`) and `category`, and the total record count."""
    cells = records.filter(col("record").isNotNull()).select(
        posexplode_outer("record").alias("key_no", "field", "cell")
    )
    # Counting each record's first key gives the record count without parsing the records again.
    counts = checkpoint(
        cells.groupBy("field", category.alias("sort")).agg(
            count("*").alias("cells"),
            count_if(coalesce("key_no", lit(0)) == 0).alias("first_keys"),
        )
    )
    return counts.dropna(subset=["field"]), counts.agg(F.sum("first_keys")).scalar()


def _sum_cells_of_kind(category: object) -> Column:
    return F.sum(when(col("sort") == category, col("cells")).otherwise(0))


def key_profile(records: DataFrame) -> DataFrame:
    """Count the records in which each key (`field`) is present, absent and of each JSON type."""
    counts, record_count = _count_cells(records, cell_kind(col("cell")))
    type_counts = {
        f"{json_type}_count": _sum_cells_of_kind(json_type) for json_type in JSON_TYPES
    }
    key_stats = counts.groupBy("field").agg(
        F.sum("cells").alias("present_count"),
        *(n.alias(name) for name, n in type_counts.items()),
    )
    absent_count = (record_count - col("present_count")).alias("absent_count")
    return key_stats.select("field", "present_count", absent_count, *type_counts)


def key_sparsity(records: DataFrame, sparse_percent: int = SPARSE_PERCENT) -> DataFrame:
    """Count each key's null or missing values, and flag it as `kept` if below `sparse_percent`."""
    counts, record_count = _count_cells(records, is_non_null(col("cell")))
    row_count = col("row_count")
    null_count = col("row_count") - col("filled")
    is_dense = null_count * 100 < row_count * sparse_percent
    return (
        counts.groupBy("field")
        .agg(_sum_cells_of_kind(True).alias("filled"))
        .withColumn("row_count", record_count)
        .select(
            "field", row_count, null_count.alias("null_count"), is_dense.alias("kept")
        )
    )


def key_groups(records: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield all distinct keys in batches of up to `batch_size`, the most frequent batch first.

    Always yields at least one batch.
    """
    counts = checkpoint(explode_records(records).groupBy("field").count())
    num_keys = counts.count()
    if num_keys <= batch_size:
        yield collect_pivot_values(counts.select("field"))
        return
    ranked = with_position(counts, [desc("count"), "field"])
    for offset in range(0, num_keys, batch_size):
        batch = ranked.filter(col("position").between(offset, offset + batch_size - 1))
        yield collect_pivot_values(batch.select("field"))


def dense_keys(sparsity: DataFrame) -> list[str]:
    """Collect the keys that `key_sparsity` flags as `kept`.

    At a 90% threshold, there are fewer than ten times as many as in an average record.
    """
    return collect_pivot_values(sparsity.filter("kept").select("field"))


def column_names(keys: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each key to a unique column name.

    Spark column names are case-insensitive, so later collisions get the suffix '_2', '_3' and so on.
    """
    used = {name.casefold() for name in reserved} | {""}
    names = {}
    for key in keys:
        name, suffix = key, 1
        while name.casefold() in used:
            suffix += 1
            name = f"{key}_{suffix}"
        used.add(name.casefold())
        names[key] = name
    return names


def pivot_records(
    records: DataFrame,
    keys: Sequence[str],
    converter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace `record` with one column per key, null where the key is absent.

    `converter` is applied to each cell. Each column stores its original key in its metadata.
    """
    other_cols = [name for name in records.columns if name != "record"]
    if converter:
        converted = transform_values("record", lambda _, cell: converter(cell))
        records = compute_once(records, "record", converted)
    record = col("record")
    names = column_names(keys, other_cols)
    pivoted_cols = [
        record[key].alias(name, metadata={"key": key}) for key, name in names.items()
    ]
    return records.select(*map(quoted, other_cols), *pivoted_cols)


def unpivot_records(df: DataFrame) -> DataFrame:
    """Reverse `pivot_records` into one (field, cell) row per non-null cell, keeping other columns."""
    keys = {
        field.name: field.metadata["key"]
        for field in df.schema
        if "key" in field.metadata
    }
    other_cols = [quoted(name) for name in df.columns if name not in keys]
    cells = array(*map(column, keys)).alias("cell")
    pairs = arrays_zip(
        lit(list(keys.values())).cast("array<string>").alias("field"), cells
    )
    non_null_pairs = F.filter(pairs, lambda pair: pair["cell"].isNotNull())
    return df.select(*other_cols, inline_outer(non_null_pairs)).filter(
        col("field").isNotNull()
    )
