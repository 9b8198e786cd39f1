"""An exact similarity join on strings within an edit distance of two.

Each string is split into segments. Two edits affect at most two segments, so the others are
unchanged, apart from a shift of at most two positions. Omitting each pair of segments and hashing
the rest gives a set of signatures. Matching strings always share a signature, so only strings that
share one are compared.

Three equal-width segments are enough for most strings. They are not selective enough for a series,
such as thousands of titles that differ only in an issue number. Strings with a hot signature are
therefore split again into finer segments, concentrated at the positions where they differ.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.hot_keys import estimate_key_counts
from lendlake.operators.joins import lookup_join, tiled_join
from lendlake.operators.lineage import materialize, materialize_with_count

MAX_EDITS = 2
# A signature is hot if at least this many probes and this many targets share it.
HOT_SIGNATURE_THRESHOLD = 256
_COARSE, _FINE = 3, 8


def join_within_two_edits(
    probes: DataFrame, targets: DataFrame, hot_threshold: int = HOT_SIGNATURE_THRESHOLD
) -> DataFrame:
    """Join each probe to all targets in the same block that are within two edits of it.

    Both inputs must have ``block`` and ``text`` columns, with no nulls or duplicates, and should be
    materialized. The result has the probe's columns, the target's text as ``match``, the target's
    other columns, and ``edits``: the Levenshtein distance in code points.
    """
    probe_sigs = _signatures(probes, "block", _COARSE, _equal_width_boundary, growth=1)
    target_sigs = _signatures(
        targets, "block", _COARSE, _equal_width_boundary, growth=0
    )
    frequent_sigs = [
        estimate_key_counts(df, "signature")
        .filter(F.col("size") >= hot_threshold)
        .drop("size")
        for df in (probe_sigs, target_sigs)
    ]
    hot_sigs, num_hot = materialize_with_count(
        frequent_sigs[0].join(frequent_sigs[1], "signature")
    )
    if not num_hot:
        return _match_candidates(probe_sigs, target_sigs).distinct()

    hot_dfs = (
        materialize(lookup_join(df, hot_sigs, "signature", "semi").distinct())
        for df in (probe_sigs, target_sigs)
    )
    coarse_matches = _match_candidates(
        probe_sigs, lookup_join(target_sigs, hot_sigs, "signature", "anti")
    )
    return coarse_matches.unionByName(_match_by_fine_signatures(*hot_dfs)).distinct()


def _match_by_fine_signatures(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Use fine-grained signatures to match strings that share a coarse signature."""
    boundaries_df = materialize(_balanced_boundaries(targets))

    def refine_signatures(df: DataFrame, growth: int) -> DataFrame:
        df = lookup_join(df, boundaries_df, "signature").withColumnRenamed(
            "signature", "series"
        )
        fine_sigs = _signatures(
            df, "series", _FINE, lambda edge, _: F.get("cuts", edge), growth
        )
        length_matches = F.col("target_length") == F.get("cuts", _FINE)
        return fine_sigs.filter(length_matches).drop("series", "cuts")

    return _match_candidates(
        refine_signatures(probes, growth=1), refine_signatures(targets, growth=0)
    )


def _balanced_boundaries(targets: DataFrame) -> DataFrame:
    """Compute boundaries (``cuts``) per signature that give each segment roughly equal entropy.

    All strings with the same signature have the same length, which also bounds the window size.
    """
    chars = F.posexplode(F.split("text", "")).alias("position", "letter")
    collision_entropy = 2 * F.log(F.sum("count")) - F.log(F.sum(F.col("count") ** 2))
    window = Window.partitionBy("signature")
    cumulative_entropy = (
        F.sum("variety").over(window.orderBy("position")) - F.col("variety") / 2
    )
    inner_boundaries = (
        F.count_if(F.col("share") < edge / _FINE) for edge in range(1, _FINE)
    )
    boundaries = F.array(
        F.lit(0),
        *(F.least(pos, "target_length") for pos in inner_boundaries),
        "target_length"
    )
    return (
        targets.select("signature", "target_length", chars)
        .groupBy("signature", "target_length", "position", "letter")
        .count()
        .groupBy("signature", "target_length", "position")
        .agg((collision_entropy + 1e-6).alias("variety"))
        .withColumn("share", cumulative_entropy / F.sum("variety").over(window))
        .groupBy("signature", "target_length")
        .agg(boundaries.cast("array<int>").alias("cuts"))
        .drop("target_length")
    )


def _equal_width_boundary(edge: Column, length: Column) -> Column:
    return (edge * length / _COARSE).cast("int")


def _signatures(
    df: DataFrame,
    blocking_key: str,
    num_segments: int,
    boundary_fn: Callable[..., Column],
    growth: int,
) -> DataFrame:
    """Generate a signature per string, pair of omitted segments ``i < j``, and their length changes.

    ``boundary_fn`` returns a segment's start offset in a target of a given length. That length is
    unknown for a probe, so every length change that one edit can cause in a segment is tried, up to
    ``growth`` in either direction. Adjacent segments are treated as one, which may hold both edits.
    """

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    i, j, grow_i, grow_j, length = map(
        F.col, ("i", "j", "grow_i", "grow_j", "target_length")
    )

    def extract_segments(
        start_segment: Column, end_segment: Column, shift: Column
    ) -> Column:
        start = boundary_fn(start_segment, length)
        stop = boundary_fn(end_segment, length)
        return F.substring("text", start + shift + 1, stop - start)

    prefix = extract_segments(F.lit(0), i, F.lit(0))
    middle = extract_segments(i + 1, j, grow_i)
    suffix = extract_segments(j + 1, F.lit(num_segments), grow_i + grow_j)
    max_grow_i = F.when(j == i + 1, 0).otherwise(growth)
    return (
        df.withColumn("target_length", F.length("text"))
        .withColumn("i", explode_range(0, num_segments - 2))
        .withColumn("j", explode_range(i + 1, num_segments - 1))
        .withColumn("grow_i", explode_range(-max_grow_i, max_grow_i))
        .withColumn(
            "grow_j", explode_range(max_grow_i - 2 * growth, 2 * growth - max_grow_i)
        )
        .withColumn("target_length", length - grow_i - grow_j)
        .withColumn(
            "signature", F.xxhash64(blocking_key, length, i, j, prefix, middle, suffix)
        )
        .drop("i", "j", "grow_i", "grow_j")
    )


def _match_candidates(probe_sigs: DataFrame, target_sigs: DataFrame) -> DataFrame:
    target_sigs = target_sigs.drop("block", "target_length").withColumnRenamed(
        "text", "match"
    )
    return (
        tiled_join(probe_sigs.drop("target_length"), target_sigs, "signature")
        .withColumn("edits", F.levenshtein("text", "match", MAX_EDITS))
        .filter("edits >= 0")
        .drop("signature")
    )
