"""Exact n-gram Jaccard similarity self-join, implemented as a blocked sparse matrix product.

If A is the document-by-n-gram incidence matrix, A times its transpose holds every pairwise overlap.
Similar rows are assigned to the same block, and each task multiplies a pair of blocks (a tile).
Tiles are pruned when size bounds rule out a link, using the prefix and positional filters of Xiao,
Wang, Lin and Yu (2008) at block level. Tasks emit only link counts and connectivity, so the
matching document pairs are never shuffled.

Documents with the same size and shared n-grams have the same *profile* and collapse into one row.
This covers any number of exact duplicates and of template copies that differ only in unique words.
Counting links among other near duplicates takes quadratic work, distributed across many tasks. When
counts are not needed, a large cluster is first connected through one hub block, and blocks that are
already connected are not multiplied.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.arrays import indices_within_groups, run_starts
from lendlake.llm.corpus import deduplicate_by_doc_id, to_valid_text, exclude_documents
from lendlake.llm.incidence import build_incidence_rows
from lendlake.operators.components import connected_components
from lendlake.operators.grouping import with_aggregates
from lendlake.operators.joins import lookup_join, tiled_join
from lendlake.operators.lineage import materialize, materialize_with_aggregates
from lendlake.operators.running import with_running_aggregates
from lendlake.session import shuffle_partitions

NGRAM_WORDS = 5
THRESHOLD = 0.75
BLOCK_ROWS = 1024
BLOCK_ENTRIES = 1 << 19
# A column that fills more than this fraction of a tile is cheaper to multiply in a dense panel.
_DENSITY_THRESHOLD = 1 / 512
_PANEL_COLUMNS = 512


def find_near_duplicates(
    docs: DataFrame,
    width: int = NGRAM_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per document.

    Each document is a set of ``width``-word shingles, tokenised on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Documents are linked if their Jaccard similarity
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Rows with a null id are dropped and duplicate ids count once (see ``deduplicate_by_doc_id``).
    Other columns are ignored; empty input returns no rows.
    """
    return _cluster_documents(
        deduplicate_by_doc_id(docs), width, threshold, count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = NGRAM_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the smallest-id row of each ``find_near_duplicates`` component, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    clusters = _cluster_documents(docs, width, threshold, count_links=False)
    return exclude_documents(docs, clusters.filter("doc_id <> component_id"))


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), to_valid_text())
    profile = F.unhex(F.sha2(F.to_json(F.struct("size", "columns")), 256))
    matrix = build_incidence_rows(texts, width, min_similarity)
    matrix = materialize(
        matrix.withColumn("profile", F.when(F.size("columns") > 0, profile))
    )
    candidates = matrix.filter(F.col("profile").isNotNull())

    profiles = materialize(_group_by_profile(candidates))
    linked = _summarize_linked_profiles(
        profiles, _find_links(profiles, min_similarity, count_links), min_similarity
    )
    labelled = lookup_join(
        candidates.select("doc_id", "size", "profile"), linked, "profile", "left"
    )
    singletons = matrix.filter(F.col("profile").isNull()).select("doc_id", "size")
    return labelled.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def _group_by_profile(candidates: DataFrame) -> DataFrame:
    """Return one row per ``profile``, with its smallest id (``node``) and count (``members``)."""
    shared_columns = ("size", "anchor", "columns", "weights", "reaches")
    return candidates.groupBy("profile").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("members"),
        *(F.any_value(name).alias(name) for name in shared_columns),
    )


def _find_links(
    profiles: DataFrame, threshold: Fraction, exhaustive: bool
) -> DataFrame:
    """Multiply every candidate tile if ``exhaustive``, else enough to find the same components."""
    rows, has_splits = _assign_blocks(
        profiles.withColumn("component", F.lit(None).cast("long"))
    )
    if exhaustive or not has_splits:
        return _multiply(
            rows, _find_candidate_tiles(_build_block_prefixes(rows)), threshold
        )
    hub_links = _multiply(rows, _find_hub_tiles(_build_block_prefixes(rows)), threshold)
    labelled = profiles.join(_find_components(hub_links), "node", "left")
    rows, _ = _assign_blocks(
        materialize(labelled.withColumn("anchor", F.nvl("component", "anchor")))
    )
    return hub_links.union(
        _multiply(
            rows,
            _find_candidate_tiles(_build_block_prefixes(rows), has_components=True),
            threshold,
        )
    )


def _assign_blocks(profiles: DataFrame) -> tuple[DataFrame, bool]:
    """Assign a ``block`` by anchor, splitting large groups. Also return whether any was split.

    A block id starts with its ``load``: the row count, with long rows counting as several.
    """
    load = F.greatest(
        F.count("*"), F.sum(F.size("weights")) * BLOCK_ROWS / BLOCK_ENTRIES
    )
    num_blocks = F.ceil(F.col("load") / BLOCK_ROWS)
    block = F.struct(
        F.ceil(F.col("load") / num_blocks).alias("load"),
        F.xxhash64("anchor", F.pmod(F.xxhash64("node"), num_blocks)).alias("hash"),
    )
    rows = with_aggregates(profiles, ["anchor"], load=load).withColumn("block", block)
    return materialize_with_aggregates(rows, F.bool_or(num_blocks > 1))


def _build_block_prefixes(rows: DataFrame) -> DataFrame:
    """Return each block's prefix columns, with the loosest size bounds across its rows."""
    entry = F.inline(F.arrays_zip("columns", "reaches")).alias("column", "reach")
    return materialize(
        rows.select("block", "component", "size", entry)
        .filter(F.col("reach").isNotNull())
        .groupBy("column", "block", "component")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.count("*").alias("n"),
        )
    )


def _find_candidate_tiles(
    prefixes: DataFrame, has_components: bool = False
) -> DataFrame:
    """Return the block pairs that may contain a link and are not already known to be connected."""
    left = prefixes
    if has_components:
        # Drop each column's main component from the left side so it is never joined to itself.
        main_component = F.max_by("component", F.struct("n", "component"))
        left = with_aggregates(prefixes, ["column"], main=main_component)
        left = materialize(left.filter("(component = main) IS NOT TRUE"))
    right = prefixes.select("column", F.struct("*").alias("other"))
    cross_pairs = tiled_join(left, right, "column").filter(
        "(block <> other.block OR component IS DISTINCT FROM other.component)"
        " AND (component = other.component) IS NOT TRUE"
        " AND size <= other.reach AND other.size <= reach"
    )
    self_pairs = prefixes.filter("component IS NULL AND n > 1 AND size <= reach")
    return cross_pairs.select("block", "other.block").union(
        self_pairs.select("block", "block")
    )


def _find_hub_tiles(prefixes: DataFrame) -> DataFrame:
    """Pair each block with itself and its hub, the block with the most rows in a shared column."""
    column_hubs = with_aggregates(
        prefixes, ["column"], hub=F.max(F.struct("n", "block"))
    )
    block_hubs = column_hubs.groupBy("block").agg(F.max("hub")["block"].alias("hub"))
    return block_hubs.select("block", F.explode(F.array("block", "hub")))


def _multiply(rows: DataFrame, tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked ``node`` in each tile."""
    # Blocks are replicated per tile, so partitions must not be coalesced based on their input size.
    num_partitions = shuffle_partitions(rows.sparkSession)
    return materialize(
        rows.repartition(num_partitions, "block")
        .join(_packed(tiles), "block")
        .select(*_Row._fields)
        .repartition(num_partitions, "host", "pack")
        .sortWithinPartitions("host", "pack", "is_guest", "node")
        .mapInArrow(partial(_link_tiles, threshold), "node long, root long, links long")
    )


def _packed(tiles: DataFrame) -> DataFrame:
    """Map each ``block`` to the packs that need it. The larger block of a pair is the ``host``.

    The smaller (``guest``) blocks are batched into packs of about one full block, to avoid
    replicating the host for each of them. Pack -1 compares the host with itself.
    """
    pairs = tiles.toDF("a", "b").selectExpr(
        "greatest(a, b) AS host", "least(a, b) AS guest"
    )
    running_load = {"filled": (F.sum, F.col("guest.load"))}
    pairs = with_running_aggregates(
        materialize(pairs.distinct()), running_load, ["guest"], ["host"]
    )
    pack = F.when(
        F.col("guest") != F.col("host"), F.floor((F.col("filled") - 1) / BLOCK_ROWS)
    )
    return (
        pairs.withColumn("block", F.explode(F.array("host", "guest")))
        .select(
            "block",
            F.col("host.hash").alias("host"),
            pack.otherwise(-1).alias("pack"),
            (F.col("block") != F.col("host")).cast("int").alias("is_guest"),
        )
        .distinct()
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.filter("node <> root").select("node", "root"))


def _summarize_linked_profiles(
    profiles: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each profile whose documents have any links."""
    components = with_aggregates(
        _find_components(links), ["component"], component_id=F.min("node")
    )
    external_links = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )

    overlap = F.aggregate(
        "weights", F.lit(0).cast("long"), lambda total, weight: total + weight
    )
    internal_links = F.when(
        _meets_jaccard_threshold(overlap, 2 * F.col("size"), threshold),
        F.col("members") - 1,
    )
    linked = profiles.withColumn("inward", internal_links.otherwise(0)).join(
        external_links, "node", "left"
    )
    return materialize(
        linked.select(
            "profile",
            F.coalesce("component_id", "node").alias("component_id"),
            (F.col("inward") + F.coalesce("links", F.lit(0))).alias("n_links"),
        ).filter("n_links > 0")
    )


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


class _Row(NamedTuple):
    host: int
    pack: int
    is_guest: int
    node: int
    size: int
    members: int
    columns: np.ndarray
    weights: np.ndarray


class _Block:
    """A block of matrix rows, with entries sorted by column."""

    def __init__(self, rows: list[_Row]):
        metadata = np.array([(row.node, row.size, row.members) for row in rows])
        self.nodes, self.sizes, self.members = metadata.T
        columns = np.concatenate([row.columns for row in rows])
        order = np.argsort(columns)
        self.rows = np.repeat(np.arange(len(rows)), [len(row.columns) for row in rows])[
            order
        ]
        self.starts = run_starts(columns[order])
        self.heights = np.diff(self.starts, append=len(order))
        self.columns = columns[order[self.starts]]
        self.weights = np.concatenate([row.weights for row in rows])[order[self.starts]]

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the index into ``columns`` of each entry in those columns."""
        counts = self.heights[columns]
        col_idx = np.repeat(np.arange(len(columns)), counts)
        return (
            self.rows[self.starts[columns][col_idx] + indices_within_groups(counts)],
            col_idx,
        )

    def panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense binary matrix."""
        dense = np.zeros((len(self.nodes), len(columns)))
        dense[self.entries(columns)] = 1
        return dense


def _link_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tile in groupby(_rows(batches), lambda row: (row.host, row.pack)):
        blocks = [
            _Block(list(rows)) for _, rows in groupby(tile, lambda row: row.is_guest)
        ]
        left, right = blocks[0], blocks[-1]
        is_link = _meets_jaccard_threshold(
            _compute_overlaps(left, right), left.sizes[:, None] + right.sizes, threshold
        )
        if left is right:
            np.fill_diagonal(is_link, False)
        nodes = np.concatenate([block.nodes for block in blocks])
        links = np.concatenate(
            [is_link @ right.members, left.members @ is_link][: len(blocks)]
        )
        if links.any():
            edges = np.array(np.nonzero(is_link))
            edges[1] += len(nodes) - len(right.nodes)
            result = {
                "node": nodes,
                "root": nodes[_find_component_roots(edges, len(nodes))],
                "links": links,
            }
            yield pa.record_batch(
                {name: values[links > 0] for name, values in result.items()}
            )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_Row]:
    def to_list(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_numpy().tolist()
        flat = column.values.to_numpy()
        return [flat[start:end] for start, end in pairwise(column.offsets.to_numpy())]

    for batch in batches:
        yield from map(_Row, *map(to_list, batch.columns))


def _compute_overlaps(left: _Block, right: _Block) -> np.ndarray:
    """Multiply ``left`` by the transpose of ``right``, accumulating one column panel at a time."""
    _, left_idx, right_idx = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    is_dense = (
        left.heights[left_idx] * right.heights[right_idx]
        > overlaps.size * _DENSITY_THRESHOLD
    )

    def iter_panels(mask: np.ndarray) -> Iterator[np.ndarray]:
        pairs = np.array([left_idx[mask], right_idx[mask]])
        return (
            pairs[:, i : i + _PANEL_COLUMNS]
            for i in range(0, len(pairs.T), _PANEL_COLUMNS)
        )

    for left_cols, right_cols in iter_panels(is_dense):
        weighted = left.panel(left_cols) * left.weights[left_cols]
        overlaps += (weighted @ right.panel(right_cols).T).astype(np.int64)
    for left_cols, right_cols in iter_panels(~is_dense):
        left_rows, col_idx = left.entries(left_cols)
        right_rows, entry_idx = right.entries(right_cols[col_idx])
        np.add.at(
            overlaps,
            (left_rows[entry_idx], right_rows),
            left.weights[left_cols][col_idx[entry_idx]],
        )
    return overlaps


def _find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
