"""Predefined queries over a `corpus`. Each applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    element_at,
    expr,
    floor,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tablewash.llm import mixing, personal_data, toxicity
from tablewash.llm.corpus import is_held_out, read_corpus, filter_training_rows
from tablewash.llm.decontamination import detect_contamination
from tablewash.llm.inner_products import find_top_inner_products
from tablewash.llm.language import fit_languages, identify_languages
from tablewash.llm.main_text import extract_main_text, fit_block_weights
from tablewash.llm.personal_examples import generate_synthetic_examples
from tablewash.llm.phrase_index import build_index
from tablewash.llm.repeated_spans import remove_repeated_spans
from tablewash.llm.simhash import near_duplicate_groups
from tablewash.storage import materialize

QUANTIZATION_STEPS = 64
QUERY_ID_STRIDE = 20
NUM_NEIGHBORS = 20


def _format_offsets(spans_col: str) -> Column:
    offsets = transform(
        spans_col, lambda span: concat_ws(":", span["start"], span["end"])
    )
    return array_join(offsets, ",")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(filter_training_rows(docs))).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "cross_entropy"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item IDs."""
    index = materialize(build_index(read_corpus(spark, data_dir, "documents")))
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its toxic spans formatted as `start:end`."""
    docs = read_corpus(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, filter_training_rows(read_corpus(spark, data_dir, "labels"))
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_offsets("toxic_spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by quantized inner product."""

    def quantize(component: Column) -> Column:
        scaled = QUANTIZATION_STEPS * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_corpus(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), transform("embedding", quantize).alias("vector")
    )
    neighbors = find_top_inner_products(
        vectors.filter(col("id") % QUERY_ID_STRIDE == 0), vectors, NUM_NEIGHBORS
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and their original offsets."""
    span_lengths = transform(
        "removed_spans", lambda span: (span["end"] - span["start"]).cast("bigint")
    )
    return remove_repeated_spans(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        aggregate(span_lengths, expr("0L"), lambda acc, length: acc + length).alias(
            "n_removed_chars"
        ),
        _format_offsets("removed_spans").alias("removed_spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base pattern matches."""
    model = personal_data.fit_pii_model(generate_synthetic_examples(spark))
    detections = personal_data.detect_pii(
        read_corpus(spark, data_dir, "documents"), model
    )
    base_spans = F.filter("personal_spans", lambda span: span["is_base"])

    def count_spans(pii_type: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == pii_type)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(
            count_spans(pii_type).alias(f"n_{pii_type}")
            for pii_type in personal_data.BASE_PII_TYPES
        ),
        sha2(personal_data.format_spans(base_spans), 256).alias("base_sha256"),
        personal_data.format_spans(col("personal_spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that weight each language by the root of its size."""
    docs = read_corpus(spark, data_dir, "documents")
    model = mixing.fit_domains(docs, "lang")
    max_posterior = array_max("posterior")
    domain_position = array_position("posterior", max_posterior).cast("int")
    return mixing.compute_mixing_rates(docs, model).select(
        "doc_id",
        "source",
        element_at(lit(model.domains), domain_position).cast("string").alias("domain"),
        max_posterior.alias("membership"),
        "n_tokens",
        "rate",
        "draws",
    )
