"""Build a training data mix from raw documents: `spark-submit corpus_pipeline.py CORPUS OUTPUT`.

Each stage processes the full output of the previous one. Results are materialized to shared
storage, so losing an executor requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablewash.llm import decontamination, mixing, personal_data, simhash, toxicity
from tablewash.llm.corpus import read_corpus, filter_training_rows
from tablewash.llm.personal_examples import generate_synthetic_examples
from tablewash.session import build_session
from tablewash.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    labels_df = filter_training_rows(read_corpus(spark, sf_dir, "labels"))
    model = toxicity.fit_toxicity(read_corpus(spark, sf_dir, "documents"), labels_df)
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, which is null for null text."""
    model = personal_data.fit_pii_model(generate_synthetic_examples(spark))
    redacted_df = personal_data.redact_pii(docs, model)
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same token total, weighting each language by the square root of its size."""
    sampled_df = mixing.sample_mixture(
        mixing.compute_mixing_rates(docs, mixing.fit_domains(docs, "lang"))
    )
    return sampled_df.drop("posterior")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `sf_dir` and return the sample with `n_tokens`, `rate` and `draw_no`."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
