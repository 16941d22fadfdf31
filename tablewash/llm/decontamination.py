"""Detect benchmark contamination by searching a document index for benchmark n-grams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tablewash.llm.documents import join_on_document_key, sanitize_text
from tablewash.llm.phrase_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
    words,
)
from tablewash.operators.joins import join_balanced
from tablewash.storage import checkpoint, materialize, scratch_scope

WINDOW_WORDS = 13
# A document is contaminated if exact matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return (item_id, phrase) per word n-gram. A shorter item yields one phrase, unless empty."""
    items_df = benchmark.select(
        "item_id", words(sanitize_text()).alias("words")
    ).filter("size(words) > 0")
    last_start = greatest(size("words") - ngram_size + 1, lit(1))
    return items_df.withColumn("first", explode(sequence(lit(1), last_start))).select(
        "item_id",
        array_join(F.slice("words", "first", ngram_size), " ").alias("phrase"),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        total = acc["total"] + max_stop - greatest(acc["reach"], span["start"])
        return struct(total.alias("total"), max_stop.alias("reach"))

    return aggregate(spans, expr("struct(0L AS total, 0L AS reach)"), merge_span)[
        "total"
    ]


def _union_arrays(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _compute_ngram_overlap(
    index: DataFrame, ngrams_df: DataFrame, slop: int
) -> DataFrame:
    phrases_df = materialize(
        ngrams_df.groupBy("phrase").agg(collect_set("item_id").alias("items"))
    )
    exact_span = when(col("extra_words") == 0, struct("start", "stop"))
    phrase_matches_df = (
        find_phrases(index, phrases_df, slop)
        .groupBy("key", "phrase")
        .agg(collect_set(exact_span).alias("spans"))
    )
    doc_matches_df = (
        join_balanced(phrase_matches_df, phrases_df, ["phrase"])
        .groupBy("key")
        .agg(
            _union_arrays(col("spans")).alias("spans"),
            _union_arrays(when(size("spans") > 0, col("items"))).alias("item_ids"),
            _union_arrays(col("items")).alias("near_item_ids"),
        )
    )
    n_hit = col("n_hit")
    return (
        join_balanced(get_indexed_documents(index), doc_matches_df, ["key"], "left")
        .withColumns(
            {name: coalesce(name, array()) for name in doc_matches_df.columns[1:]}
        )
        .withColumn("near_item_ids", array_except("near_item_ids", "item_ids"))
        .withColumn("n_hit", _count_covered_positions(col("spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (WORDS_PER_HIT * n_hit >= col("n_words"))
        )
    )


def detect_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Report each document's overlap with a benchmark of (item_id, text), using a stored index.

    Returns doc_id, n_words, the word `spans` of all exact matches of the n-grams from
    `build_benchmark_ngrams`, their `item_ids`, the `near_item_ids` that match only with up to
    `slop` inserted words, the number of words covered by a span (`n_hit`), and the resulting
    `contaminated` flag.

    There is one output row per indexed row, including duplicates. Null and empty texts have no
    words, and an empty benchmark matches nothing. Duplicate items count once; an item with a null
    id contributes to `n_hit` but is not listed. Texts are searched in full regardless of length.
    Extra columns are ignored.
    """
    overlap_df = _compute_ngram_overlap(
        index, build_benchmark_ngrams(benchmark, ngram_size), slop
    )
    return overlap_df.select("key.doc_id", *overlap_df.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows not flagged by `detect_contamination`, keeping all columns and duplicates."""
    with scratch_scope(docs.sparkSession):
        index = materialize(build_index(docs))
        overlap_df = _compute_ngram_overlap(
            index, build_benchmark_ngrams(benchmark, ngram_size), slop=0
        )
        contaminated_keys_df = checkpoint(
            overlap_df.filter("contaminated").select("key")
        )
    return join_on_document_key(docs, materialize(contaminated_keys_df), "left_anti")
