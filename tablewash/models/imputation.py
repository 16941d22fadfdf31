"""Imputation of revenues and genres that are missing from the metadata.

The train/test split is temporal to match real usage: train on older films, test on newer ones.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
    year,
)

from tablewash.functions.conversions import is_non_blank
from tablewash.functions.text import words
from tablewash.models.evaluation import Evaluation, root_mean_square
from tablewash.operators.filters import is_untrue
from tablewash.operators.joins import join_balanced
from tablewash.plans.metadata import genre_names
from tablewash.storage import checkpoint, materialize

FIRST_TEST_YEAR = 2015

# Minimum document frequency. Rarer words are mostly names, which do not generalise to other films.
MIN_OVERVIEWS_PER_WORD = 3

# Log predictions are clipped to this bound so that exp() neither overflows nor underflows to zero.
_MAX_LOG = 700.0


def _assign_split(has_label: Column) -> Column:
    is_recent = year("release_date") >= FIRST_TEST_YEAR
    return (
        when(is_untrue(has_label), "unknown").when(is_recent, "test").otherwise("train")
    )


def _revenue_features() -> Column:
    """Build a vector of log features and missing-value indicators, so that no row is dropped."""
    feature_cols = ("budget", "popularity", "vote_count", "vote_average", "runtime")
    log_features = [log(name) for name in feature_cols] + [
        log(year("release_date") / 2000)
    ]
    zero_filled = [coalesce(value, lit(0.0)) for value in log_features]
    return array_to_vector(
        array(
            *zero_filled, *(value.isNull().cast("double") for value in log_features[1:])
        )
    )


def impute_revenue(catalog: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Predict the revenue of every film with a budget, using log-log ridge regression."""
    films = checkpoint(
        catalog.filter(col("budget") > 0).select(
            "movie_id",
            _assign_split(col("revenue") > 0).alias("split"),
            "revenue",
            log("revenue").alias("label"),
            _revenue_features().alias("features"),
        )
    )
    train_df = films.filter(col("split") == "train")
    mean_label = train_df.agg(avg("label")).first()[0]
    if mean_label is None:
        scored_df = films.withColumn("prediction", lit(None).cast("double"))
    else:
        clipped_prediction = greatest(
            lit(-_MAX_LOG), least(lit(_MAX_LOG), "prediction")
        )
        model = LinearRegression(regParam=0.001).fit(train_df)
        scored_df = model.transform(films).withColumn("prediction", clipped_prediction)

    errors = [
        prediction - col("label") for prediction in (col("prediction"), lit(mean_label))
    ]
    test_df = scored_df.filter(col("split") == "test")
    metrics = test_df.agg(count("*"), *map(root_mean_square, errors)).first()
    predicted_revenue = exp("prediction").alias("predicted_revenue")
    return (
        scored_df.select("movie_id", "split", "revenue", predicted_revenue),
        Evaluation("RMSE of log revenue", *metrics),
    )


def _genre_weights(train_df: DataFrame) -> DataFrame:
    """Return (word, guess, uses, weight) rows, one per word and candidate genre (`guess`).

    The weight is the smoothed log ratio of the word's total count to its count in other genres.
    """
    word_genre_counts = materialize(
        train_df.groupBy("word", col("genre").alias("guess")).agg(
            F.sum("count").alias("uses"), count("*").alias("overviews")
        )
    )
    word_totals = word_genre_counts.groupBy("word").agg(
        F.sum("uses").alias("total"), F.sum("overviews").alias("n")
    )
    vocab_counts = join_balanced(
        word_genre_counts,
        word_totals.filter(col("n") >= MIN_OVERVIEWS_PER_WORD),
        ["word"],
    )
    weight = log1p("total") - log1p(col("total") - col("uses"))
    return vocab_counts.select("word", "guess", "uses", weight.alias("weight"))


def _predict_genres(films: DataFrame) -> DataFrame:
    """Return (movie_id, guess) predictions for films with at least one in-vocabulary word.

    Complement naive Bayes picks the genre whose complement gives the words the lowest likelihood,
    which avoids a bias towards genres with more training text. The model is stored as a DataFrame,
    so its size is not limited.
    """
    word_counts = films.select(
        "movie_id", "split", "genre", explode("words").alias("word")
    )
    word_counts = materialize(word_counts.groupBy(*word_counts.columns).count())
    weights = materialize(_genre_weights(word_counts.filter(col("split") == "train")))
    smoothed_total = weights.agg(F.sum("uses") + count_distinct("word")).first()[0] or 0
    genre_normalizers = weights.groupBy("guess").agg(
        log(smoothed_total - F.sum("uses")).alias("base")
    )

    weighted_words = join_balanced(word_counts, weights, ["word"])
    evidence = weighted_words.groupBy("movie_id", "guess").agg(
        expr("sum(count * weight) AS evidence")
    )
    in_vocab_words = join_balanced(
        word_counts, weights.select("word").distinct(), ["word"], "left_semi"
    )
    doc_lengths = in_vocab_words.groupBy("movie_id").agg(F.sum("count").alias("length"))
    loss = F.round(-col("length") * col("base") - col("evidence"), 9)
    return (
        join_balanced(evidence, genre_normalizers, ["guess"])
        .join(doc_lengths, "movie_id")
        .groupBy("movie_id")
        .agg(F.min(struct(loss, "guess"))["guess"].alias("guess"))
    )


def impute_genre(catalog: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Predict the main genre of every film with an overview, using bag-of-words naive Bayes."""
    genre = get(genre_names(), 0)
    films = checkpoint(
        catalog.filter(is_non_blank(col("overview"))).select(
            "movie_id",
            _assign_split(genre.isNotNull()).alias("split"),
            genre.alias("genre"),
            words(col("overview")).alias("words"),
        )
    )
    genre_counts = films.filter(col("split") == "train").groupBy("genre").count()
    top_genre_row = genre_counts.orderBy(desc("count"), "genre").first()
    majority_genre = lit(top_genre_row and top_genre_row.genre).cast("string")
    scored_df = films.drop("words").join(
        checkpoint(_predict_genres(films)), "movie_id", "left"
    )
    scored_df = scored_df.withColumn(
        "predicted_genre", coalesce("guess", majority_genre)
    )
    predictions = col("predicted_genre"), majority_genre
    correct_flags = [
        (prediction == col("genre")).cast("int") for prediction in predictions
    ]
    metrics = (
        scored_df.filter(col("split") == "test")
        .agg(count("*"), *map(avg, correct_flags))
        .first()
    )
    return (
        scored_df.select("movie_id", "split", "genre", "predicted_genre"),
        Evaluation("accuracy", *metrics),
    )
