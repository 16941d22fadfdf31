"""Read a loaded target and validate its tables against each other and the source files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    from_json,
    greatest,
    lit,
)

from tablewash.functions.dates import SECONDS_PER_DAY
from tablewash.operators.changes import row_differences
from tablewash.operators.columns import union_labelled
from tablewash.operators.joins import join_lookup
from tablewash.plans.load import Inputs, LoadOptions, film_table_rows, read_films
from tablewash.plans.ratings import STORED_COUNT_NAMES
from tablewash.plans.wiki import LIST_FIELDS
from tablewash.sinks.target import Target
from tablewash.sources.ratings_csv import read_ratings_csv
from tablewash.storage import materialize

_PLAIN_NAMES = {
    stored_name: plain_name for plain_name, stored_name in STORED_COUNT_NAMES.items()
}


@dataclass(frozen=True)
class LoadedCatalog:
    """The film and ratings tables of a loaded target, with views for consistency checks."""

    spark: SparkSession
    target: Target
    options: LoadOptions = LoadOptions()

    def films(self) -> DataFrame:
        """Read the film table, renaming columns like rating_0.5 to rating_0_5 to avoid backticks."""
        stored_df = self.target.table(self.spark, self.options.film_table).read()
        json_cols = [
            c for c, dtype in stored_df.dtypes if c in LIST_FIELDS and dtype == "string"
        ]
        parsed_df = stored_df.withColumns(
            {c: from_json(c, "array<string>") for c in json_cols}
        )
        return parsed_df.withColumnsRenamed(_PLAIN_NAMES)

    def ratings(self) -> DataFrame:
        """Read the raw ratings table."""
        return self.target.table(self.spark, self.options.rating_table).read()

    def _film_ids(self) -> DataFrame:
        return self.films().selectExpr("kaggle_id AS movie_id")

    @staticmethod
    def _rows_per_id(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.dropna(subset=["movie_id"])
            .groupBy("movie_id")
            .agg(count("*").alias(count_col))
        )

    def films_with_stored_ratings(self) -> DataFrame:
        """Return each film with `stored_ratings`, its row count in the raw ratings table."""
        rating_counts_df = self._rows_per_id(self.ratings(), "stored_ratings")
        return join_lookup(
            self.films(), rating_counts_df, "kaggle_id", "movie_id", missing=0
        )

    def rows_per_film(self) -> DataFrame:
        """Return the `film_rows` and `stored_ratings` counts for every film ID in either table."""
        rating_counts_df = self._rows_per_id(self.ratings(), "stored_ratings")
        film_counts_df = self._rows_per_id(self._film_ids(), "film_rows")
        return film_counts_df.join(rating_counts_df, "movie_id", "full").fillna(0)

    def sizes(self) -> DataFrame:
        """Return `row_count` and `distinct_films` for each table."""
        tables = {
            self.options.film_table: self._film_ids(),
            self.options.rating_table: self.ratings(),
        }
        row_count = count("*").alias("row_count")
        film_count = count_distinct("movie_id").alias("distinct_films")
        counts_by_table = {
            table_name: df.agg(row_count, film_count)
            for table_name, df in tables.items()
        }
        return union_labelled("table_name", counts_by_table)

    def differences_from(self, inputs: Inputs) -> DataFrame:
        """Count the rows that a fresh load of the files would add or remove, per table and film.

        A row with a changed value counts in both `missing_rows` and `surplus_rows`.
        """
        source_ratings_df = materialize(read_ratings_csv(self.spark, inputs.ratings))
        source_films_df = film_table_rows(
            read_films(self.spark, inputs, self.options),
            source_ratings_df,
            self.options,
        )
        expected_films_df = materialize(
            source_films_df.withColumnsRenamed(_PLAIN_NAMES)
        )
        film_diff_df = row_differences(expected_films_df, self.films())
        epoch_day = floor(col("rated_at") / SECONDS_PER_DAY)
        rating_diff_df = row_differences(source_ratings_df, self.ratings(), epoch_day)
        diffs_by_table = {
            self.options.film_table: film_diff_df.selectExpr(
                "kaggle_id AS movie_id", "surplus"
            ),
            self.options.rating_table: rating_diff_df.select("movie_id", "surplus"),
        }
        surplus, zero = col("surplus"), lit(0)
        return (
            union_labelled("table_name", diffs_by_table)
            .groupBy("table_name", "movie_id")
            .agg(
                F.sum(greatest(-surplus, zero)).alias("missing_rows"),
                F.sum(greatest(surplus, zero)).alias("surplus_rows"),
            )
        )
