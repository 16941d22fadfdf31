"""Build the film table with known source defects repaired, for comparison with the baseline load.

Split metadata rows are reassembled, pages without an IMDb ID are linked by title and year,
amounts and running times are reparsed with the lenient parsers, and null page fields are
backfilled from later pages for the same film.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from tablewash.analytics.linking import link_by_title
from tablewash.functions import second_reading
from tablewash.functions.cells import cell_text
from tablewash.operators.changes import changed_rows
from tablewash.operators.dedup import first_non_null_values
from tablewash.operators.joins import join_balanced
from tablewash.plans import films, metadata, wiki
from tablewash.storage import checkpoint, materialize

_MONEY_PARSERS = second_reading.read_dollars, second_reading.money_misreading
_DURATION_PARSERS = second_reading.read_minutes, second_reading.duration_misreading
_LENIENT_PARSERS = {
    "box_office": _MONEY_PARSERS,
    "budget": _MONEY_PARSERS,
    "running_time": _DURATION_PARSERS,
}


def _reparse_measure(name: str) -> Column:
    """Reparse a measure leniently on a known parse error, falling back to the loaded value."""
    (parse, classify_error), text = _LENIENT_PARSERS[name], cell_text(
        wiki.cell(wiki.PARSED_FIELDS[name])
    )
    return coalesce(
        when(classify_error(text, col(name)).isNotNull(), parse(text)), name
    )


def backfill_pages(pages_df: DataFrame, reread: bool = False) -> DataFrame:
    """Return each film's first page, typed, with nulls backfilled from its later pages.

    Expects the output of `wiki.filter_film_pages`. An IMDb link can point to the wrong film, so a
    later page is used only if it also matches the first page's URL, or its title and year.
    """
    typed_df = pages_df.dropna(subset=["imdb_id"]).select(
        *wiki.typed_columns(), "record"
    )
    reparsed_measures = {
        name: _reparse_measure(name) for name in _LENIENT_PARSERS if reread
    }
    year = cell_text(wiki.cell("year"))
    typed_df = materialize(
        typed_df.withColumns({**reparsed_measures, "year": year}).drop("record")
    )
    first_page = min_by(struct("record_no", "url", "title", "year"), "record_no").alias(
        "first"
    )

    def matches_first(name: str) -> Column:
        return (col(name) == col(f"first.{name}")) & (col(name).cast("string") != "")

    joined_df = join_balanced(
        typed_df, typed_df.groupBy("imdb_id").agg(first_page), ["imdb_id"]
    )
    matched_df = joined_df.filter(
        matches_first("record_no")
        | matches_first("url")
        | (matches_first("title") & matches_first("year"))
    )
    return first_non_null_values(
        matched_df.drop("first", "year"), "imdb_id", "record_no"
    )


def _repair_metadata(raw_metadata_df: DataFrame) -> DataFrame:
    """Replace the first fragment of each split row with the reassembled row.

    The trailing fragment is dropped downstream along with other corrupt rows.
    """
    repaired_df = materialize(metadata.repair_split_rows(raw_metadata_df))
    return raw_metadata_df.join(repaired_df, "row_no", "left_anti").unionByName(
        repaired_df
    )


def _repair_pages(records_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    # Short titles are often within two edits of another film's, so accept only exact matches.
    links_df = link_by_title(records_df, catalog_df).filter(col("edits") == 0)
    # Force a sort-merge join: Spark underestimates this projection's size and would broadcast it.
    imdb_ids_df = catalog_df.select("movie_id", "imdb_id").hint("merge")
    linked_df = join_balanced(links_df, imdb_ids_df, ["movie_id"]).select(
        "record_no", "imdb_id"
    )
    pages_df = wiki.filter_film_pages(records_df).unionByName(
        records_df.join(materialize(linked_df), "record_no")
    )
    return backfill_pages(pages_df, reread=True)


def repair_films(records_df: DataFrame, raw_metadata_df: DataFrame) -> DataFrame:
    """Return the repaired film table with each film's `row_no` and its diff against the baseline.

    `change` is 'added', 'changed' or null, and `changed_columns` lists the columns that differ.
    """
    records_df = checkpoint(records_df)
    metadata_df = _repair_metadata(raw_metadata_df)
    pages_df = _repair_pages(records_df, metadata.catalog(metadata_df))
    pairs_df = films.match_sources(
        pages_df, metadata.cast_columns(metadata.not_adult(metadata_df))
    )
    repaired_df = materialize(films.reconcile(pairs_df, "row_no"))
    baseline_df = films.reconcile(
        films.matched_pairs(records_df, raw_metadata_df), "row_no"
    )
    return repaired_df.join(
        changed_rows(baseline_df, repaired_df, "row_no"), "row_no", "left"
    )
