"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import dataset, make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "_row",
    "fingerprint",
    "hash",
    "count",
    "visit",
    "spans",
    "a.b",
)
SYLLABLES = {
    "north": "kra vik sto lund hol mer ska ny".split(),
    "south": "la mi ña que ro su ta bo".split(),
    "east": "ша ко ми ру де на лю то".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return add_conflicting_columns(make_df(rows, "doc_id bigint, text string"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether the `CONFLICTING_COLUMNS` are unchanged in the collected rows."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def count_row_occurrences(df: DataFrame, *names: str) -> Counter:
    """Count the occurrences of each row, optionally selecting only the named columns."""
    return Counter(map(tuple, (df.select(*names) if names else df).collect()))


def read_corpus_columns(
    table_name: str, *names: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the named columns of a supplied corpus table as row tuples."""
    table = pq.read_table(f"{dataset(scale)}/{table_name}.parquet", columns=list(names))
    return list(zip(*table.to_pydict().values()))
