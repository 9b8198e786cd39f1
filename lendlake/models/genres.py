"""Predict genres for unlabelled books, which searches and stock reports would otherwise miss.

Uses Naive Bayes over title words, publisher and authors. The model is a table of counts joined to
the books, so it scales with the catalogue and never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.nulls import all_not_null
from lendlake.functions.text import clean_title
from lendlake.models.outcome import Outcome
from lendlake.operators.grouping import union_all, with_aggregates
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize

# Pseudo-count of books added to each feature, distributed according to the genre priors.
_SMOOTHING = 3.0


def predict_genres(
    book: DataFrame, genre: DataFrame, book_author: DataFrame, hold_out_from: int
) -> Outcome:
    """Predict genres for books with no valid genre and for a held-out test set.

    Books published in or after ``hold_out_from`` are held out. The evaluation compares test
    accuracy against a majority-class baseline.
    """
    labels = genre.select("genre_id", F.col("genre_id").alias("label"))
    is_held_out = F.coalesce(F.col("year_publication") >= hold_out_from, F.lit(False))
    books = lookup_join(book, labels, "genre_id", "left").withColumn(
        "is_example", all_not_null("label") & ~is_held_out
    )
    features = materialize(_extract_features(books, book_author))
    label_counts = books.filter("is_example").groupBy("label").count()
    priors = materialize(
        with_aggregates(label_counts, total=F.sum("count")).selectExpr(
            "label", "count / total AS prior"
        )
    )
    majority_class = priors.agg(
        F.max(F.struct(F.log("prior").alias("score"), "label"))
    ).scalar()

    predictions = (
        books.filter("NOT is_example")
        .join(_scores(features, priors), "book_id", "left")
        .withColumn("best", F.greatest(F.array_max("scores"), majority_class))
        .select(
            "book_id",
            F.col("label").alias("actual_genre_id"),
            F.col("best.label").alias("predicted_genre_id"),
            _confidence().alias("confidence"),
        )
    )

    def evaluate(df: DataFrame) -> DataFrame:
        actual = F.col("actual_genre_id")
        test_set = df.filter(actual.isNotNull()).withColumn(
            "commonest", majority_class["label"]
        )
        return test_set.agg(
            F.count("*").alias("held_out_books"),
            F.avg((actual == F.col("predicted_genre_id")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((actual == F.col("commonest")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )

    return Outcome(predictions, evaluate)


def _extract_features(books: DataFrame, book_author: DataFrame) -> DataFrame:
    """Return one hashed ``feature`` row per book and distinct title word, publisher or author."""
    base_cols = ["book_id", "label", "is_example"]
    words = F.regexp_extract_all(
        clean_title(F.col("title")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    tokenized = books.withColumn("words", F.array_distinct(words))
    authorships = book_author.select("book_id", "author_id").distinct()
    sources = {
        "word": tokenized.withColumn("word", F.explode("words")),
        "publisher_id": books,
        "author_id": lookup_join(authorships, books.select(base_cols), "book_id"),
    }
    return union_all(
        df.filter(all_not_null(name)).select(
            *base_cols, F.xxhash64(F.lit(name), name).alias("feature")
        )
        for name, df in sources.items()
    )


def _scores(features: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each book's log score for every genre seen in training with one of its features.

    All other genres score just their prior, which avoids a cross join of books and genres.
    ``covered`` is the total prior mass of the scored genres.
    """
    counts = features.filter("is_example").groupBy("feature", "label").count()
    lift = F.log1p(F.col("count") / (_SMOOTHING * F.col("prior")))
    model = materialize(
        lookup_join(counts, priors, "label").withColumn("lift", lift).drop("count")
    )
    return (
        lookup_join(
            features.filter("NOT is_example").select("book_id", "feature"),
            model,
            "feature",
        )
        .groupBy("book_id", "label", "prior")
        .agg((F.log("prior") + F.sum("lift")).alias("score"))
        .groupBy("book_id")
        .agg(
            F.collect_list(F.struct("score", "label")).alias("scores"),
            F.sum("prior").alias("covered"),
        )
    )


def _confidence() -> Column:
    """Return the top genre's posterior, subtracting the maximum log score to avoid overflow."""
    max_score = F.col("best.score")
    scored_odds = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x.score - max_score)
    )
    unscored_odds = F.greatest(
        1 - F.coalesce("covered", F.lit(0.0)), F.lit(0.0)
    ) * F.exp(-max_score)
    total_odds = F.greatest(
        F.coalesce(scored_odds, F.lit(0.0)) + unscored_odds, F.lit(1.0)
    )
    return F.when(max_score.isNotNull(), 1 / total_odds).otherwise(0.0)
