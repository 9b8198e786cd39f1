"""Segment readers by borrowing volume and return behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.functions.dates import is_open, loan_days
from lendlake.models.outcome import Outcome
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize, materialize_with_count
from lendlake.operators.running import with_row_number

_FEATURE_COLUMNS = ["loans", "long_share", "open_share"]
_SEED = 1


def segment_readers(
    loans: DataFrame,
    reader: DataFrame,
    num_segments: int = 5,
    limit_days: int = LOAN_LIMIT_DAYS,
) -> Outcome:
    """Cluster readers with k-means on their log loan count and shares of long and open loans.

    Features are standardised first. The evaluation reports each segment's size and feature means.
    """
    reader_stats = materialize(
        loans.groupBy("reader_id")
        .agg(
            F.count("*").alias("loans"),
            (F.count_if(loan_days() > limit_days) / F.count("*")).alias("long_share"),
            (F.count_if(is_open()) / F.count("*")).alias("open_share"),
        )
        .join(reader.select("reader_id"), "reader_id")
    )
    return Outcome(_cluster(reader_stats, num_segments), _summarise_segments)


def _summarise_segments(assigned: DataFrame) -> DataFrame:
    means = (F.avg(name).alias(f"mean_{name}") for name in _FEATURE_COLUMNS)
    return assigned.groupBy("segment").agg(F.count("*").alias("readers"), *means)


def _cluster(reader_stats: DataFrame, num_segments: int) -> DataFrame:
    # Most readers share their feature values, so fit on distinct points weighted by count.
    points, num_points = materialize_with_count(
        reader_stats.groupBy(_FEATURE_COLUMNS).count()
    )
    if num_points <= num_segments:
        numbered = with_row_number(points.drop("count"), "segment", _FEATURE_COLUMNS)
        return lookup_join(reader_stats, numbered, _FEATURE_COLUMNS).withColumn(
            "segment", F.expr("int(segment - 1)")
        )

    inputs = [F.log("loans"), F.col("long_share"), F.col("open_share")]
    moments = reader_stats.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in inputs)
    ).first()
    scaled = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(inputs, moments)
    ]
    features = array_to_vector(F.array(scaled))
    kmeans = KMeans(
        k=num_segments, seed=_SEED, weightCol="count", predictionCol="segment", tol=0.01
    )
    model = kmeans.fit(points.withColumn("features", features))
    return model.transform(reader_stats.withColumn("features", features)).drop(
        "features"
    )
