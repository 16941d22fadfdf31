"""Suggestions for the manually maintained lists of synonym and alternate-title keys.

Each scraped key is compared with a fixed set of canonical fields, which avoids an all-pairs
comparison of keys. A field is represented by the keys already mapped to it, excluding the key
being scored (leave-one-out), so the existing mappings also validate the method.

Synonymous keys have similar names, share values or at least value formats (layouts), and rarely
co-occur on a page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    posexplode,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablewash.functions.cells import cell_list
from tablewash.functions.records import get_field_aliases
from tablewash.functions.text import strip_pattern, text_shape
from tablewash.operators.columns import stack
from tablewash.operators.dedup import keep_first
from tablewash.operators.joins import join_balanced
from tablewash.plans import wiki
from tablewash.storage import checkpoint, materialize

FIELD_KEYS = {
    **{
        field: get_field_aliases(field, wiki.SYNONYMS)
        for field in (*wiki.PARSED_FIELDS.values(), *wiki.LIST_FIELDS.values())
    },
    wiki.ALT_TITLES: wiki.ALT_TITLE_KEYS,
}

EVIDENCE_WEIGHTS = {
    "name_similarity": 0.4,
    "value_overlap": 0.2,
    "layout_overlap": 0.15,
    "exclusivity": 0.25,
}
MIN_SCORE = 0.45
# A lack of co-occurrence is weak evidence until the expected count reaches about this many pages.
EXCLUSIVITY_DAMPING = 20


def _lookup(mapping: dict[str, object], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), array(*map(lit, mapping.values())))[key]


def _field_for_key(key: Column) -> Column:
    return _lookup(
        {name: field for field, keys in FIELD_KEYS.items() for name in keys}, key
    )


def _normalize_key(key: Column) -> Column:
    return strip_pattern(lower(key), r"\(s\)|\sby$|[^\p{L}\p{N}]")


def _name_similarity(key: Column, field: Column) -> Column:
    """Return the best normalised Levenshtein similarity of the key to the field's other aliases."""

    def similarity(alias: Column) -> Column:
        normalized_key = _normalize_key(key)
        normalized_alias = _normalize_key(alias)
        max_length = greatest(length(normalized_key), length(normalized_alias))
        return when(
            alias != key, 1 - levenshtein(normalized_key, normalized_alias) / max_length
        )

    aliases = _lookup({name: list(keys) for name, keys in FIELD_KEYS.items()}, field)
    return array_max(transform(aliases, similarity))


def _compute_overlaps(cells: DataFrame) -> DataFrame:
    """Count, per key and field, the key's values and layouts found under the field's other keys."""
    value = col("value")
    fingerprints = {
        "value": {"sign": xxhash64(value)},
        "layout": {"sign": xxhash64(text_shape(value))},
    }
    fingerprint_counts = checkpoint(
        cells.select("key", "listed_under", explode("values").alias("value"))
        .select("key", "listed_under", stack("basis", fingerprints))
        .groupBy("key", "listed_under", "basis", "sign")
        .count()
    )
    field_fingerprints = (
        fingerprint_counts.dropna(subset=["listed_under"])
        .groupBy(col("listed_under").alias("field"), "basis", "sign")
        .agg(when(count("*") == 1, F.min("key")).alias("only_holder"))
    )
    overlap_aggs = [
        F.sum(when(col("basis") == basis, col("count"))).alias(f"{basis}s_shared")
        for basis in fingerprints
    ]
    return (
        join_balanced(fingerprint_counts, field_fingerprints, ["basis", "sign"])
        .filter(~col("key").eqNullSafe(col("only_holder")))
        .groupBy("key", "field")
        .agg(*overlap_aggs)
    )


def _compute_evidence(records: DataFrame) -> DataFrame:
    """Return one row per key and field with the metrics named in `EVIDENCE_WEIGHTS`."""
    key, field = col("key"), col("field")
    page_fields = array_compact(transform(map_keys("record"), _field_for_key))
    cells = materialize(
        records.filter(col("record").isNotNull())
        .withColumn("page_fields", page_fields)
        .select("page_fields", posexplode("record").alias("key_no", "key", "cell"))
        .withColumns(
            {"listed_under": _field_for_key(key), "values": cell_list(col("cell"))}
        )
        .drop("cell")
    )
    key_stats = checkpoint(
        cells.groupBy("key", "listed_under").agg(
            count("*").alias("page_count"),
            F.sum(array_size("values")).alias("value_count"),
            count_if(col("key_no") == 0).alias("first_keys"),
        )
    )
    # The key itself accounts for one occurrence of its own field on the page.
    field_occurrences = size("page_fields") - size(array_remove("page_fields", field))
    has_other_key = ~field.eqNullSafe(col("listed_under")) | (field_occurrences > 1)
    cooccurrences = checkpoint(
        cells.withColumn("field", explode(array_distinct("page_fields")))
        .groupBy("key", "field")
        .agg(
            count_if(has_other_key).alias("together"),
            count_if(col("key_no") == 0).alias("field_pages"),
        )
    )
    field_stats = cooccurrences.groupBy("field").agg(
        F.sum("field_pages").alias("field_pages")
    )
    total_pages = key_stats.agg(F.sum("first_keys")).scalar()
    expected_cooccurrences = col("page_count") * (col("field_pages") / total_pages)
    cooccurrence_deficit = greatest(
        expected_cooccurrences - coalesce("together", lit(0)), lit(0.0)
    )
    return (
        key_stats.withColumn("field", explode(lit(list(FIELD_KEYS))))
        .join(field_stats, "field")
        .join(cooccurrences.drop("field_pages"), ["key", "field"], "left")
        .join(_compute_overlaps(cells), ["key", "field"], "left")
        .select(
            "key",
            "field",
            "listed_under",
            "page_count",
            _name_similarity(key, field).alias("name_similarity"),
            try_divide("values_shared", "value_count").alias("value_overlap"),
            try_divide("layouts_shared", "value_count").alias("layout_overlap"),
            (
                cooccurrence_deficit / (expected_cooccurrences + EXCLUSIVITY_DAMPING)
            ).alias("exclusivity"),
            coalesce("together", lit(0)).alias("shared_pages"),
        )
        .fillna(0.0, list(EVIDENCE_WEIGHTS))
    )


def propose_synonyms(records: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the best-matching field for each record key, with the supporting evidence.

    `status` is 'new' for an unmapped key, 'confirmed' if the field agrees with the existing
    mapping, and 'questioned' otherwise.
    """
    score = sum(weight * col(name) for name, weight in EVIDENCE_WEIGHTS.items())
    listed_under = col("listed_under")
    status = (
        when(listed_under.isNull(), "new")
        .when(listed_under == col("field"), "confirmed")
        .otherwise("questioned")
    )
    # A page lists each field once, so a key that usually co-occurs with a field is not its synonym.
    # Alternate titles are the exception: a film can have many.
    usually_cooccurs = col("shared_pages") * 2 > col("page_count")
    is_distinct_field = usually_cooccurs & (col("field") != wiki.ALT_TITLES)
    candidates = _compute_evidence(records).filter(
        ~col("key").isin(*FIELD_KEYS) & ~is_distinct_field
    )
    scored_df = candidates.withColumn("score", score)
    best_matches = keep_first(scored_df, ["key"], [desc("score"), "field"])
    return (
        best_matches.filter(col("score") >= min_score)
        .withColumn("status", status)
        .drop("listed_under")
    )
