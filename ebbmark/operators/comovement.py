"""Group each economy's monthly series into connected components of correlated series.

Correlations over pairwise common months do not satisfy the triangle inequality, so no pair can be pruned
in advance. They are computed as matrix products on tiles of bounded size. Each tile emits at most one edge
per series, to the smallest series id in its component within that tile. Pairs are never materialised as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    size,
    struct,
)

from ebbmark.functions.identifiers import extract_economy
from ebbmark.functions.numbers import NEGLIGIBLE_DEVIATION
from ebbmark.operators.dimension import filter_by_frequency
from ebbmark.operators.ragged import collect_sorted_arrays, to_matrix
from ebbmark.operators.series import finite_facts, monthly_changes
from ebbmark.operators.skew.components import connected_components
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.session import checkpointed, spread, staged

MIN_COMMON_MONTHS = 24
MIN_CORRELATION = 0.7

_EDGE_SCHEMA = "series_id string, group_id string"


def comovement_groups(
    facts: DataFrame, dim: DataFrame, block_size: int = 1024
) -> DataFrame:
    """Return each monthly series with the smallest series id and the size of its connected component.

    Economies with more than ``block_size`` series are split across multiple tasks.
    """
    monthly = filter_by_frequency(finite_facts(facts), dim, "Monthly")
    # Series that are too short or whose changes are constant cannot have any edges.
    series = checkpointed(
        collect_sorted_arrays(
            monthly_changes(monthly), ["series_id"], "month", "change"
        )
        .where(size("month") >= MIN_COMMON_MONTHS)
        .where(array_max("change") - array_min("change") >= NEGLIGIBLE_DEVIATION)
        .withColumn("economy", extract_economy())
    )
    large_economies = (
        series.groupBy("economy")
        .count()
        .where(col("count") > block_size)
        .select("economy")
    )
    if large_economies.isEmpty():
        edges = _find_edges_by_economy(series)
    else:
        large_economies = staged(large_economies)
        edges = _find_edges_by_economy(
            series.join(large_economies, "economy", "left_anti")
        ).union(
            _find_edges_by_tile(
                series.join(large_economies, "economy", "left_semi"), block_size
            )
        )
    members = monthly.select("series_id").distinct().join(edges, "series_id", "left")
    members = checkpointed(
        members.select("series_id", coalesce("group_id", "series_id").alias("group_id"))
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_aggregate(members, sizes, "group_id").select(
        "series_id", "group_id", "group_size"
    )


def _find_edges_by_economy(series: DataFrame) -> DataFrame:
    both_sides = series.withColumns({"is_left": lit(True), "is_right": lit(True)})
    return both_sides.groupBy("economy").applyInArrow(_compute_tile_edges, _EDGE_SCHEMA)


def _deduplicate_series(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per set of identical series, and edges from each series to its representative.

    Identical non-constant series correlate with each other and share the same neighbours, so one can represent all.
    """
    mean = "aggregate(change, 0D, (total, x) -> total + x) / size(change)"
    variance = (
        "aggregate(change, 0D, (total, x) -> total + pow(x - mean, 2)) / size(change)"
    )
    singleton_key = (
        f"IF(sqrt({variance}) < {NEGLIGIBLE_DEVIATION}, series_id, '') AS alone"
    )
    keyed_series = series.withColumn("mean", expr(mean)).selectExpr(
        "series_id", f"struct(economy, month, change, {singleton_key}) AS shape"
    )
    distinct = checkpointed(
        keyed_series.groupBy("shape").agg(F.min("series_id").alias("group_id"))
    )
    duplicate_edges = keyed_series.join(distinct, "shape").select(
        "series_id", "group_id"
    )
    return distinct.selectExpr("group_id AS series_id", "shape.*"), duplicate_edges


def _find_edges_by_tile(series: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each economy's series into blocks, find edges per block pair, and merge them into components.

    The first pass, linear in the number of series, compares each block with itself and with the first block. This
    finds most of the economy's largest component. The second pass skips pairs within it, as they are already connected.
    """
    distinct, duplicate_edges = _deduplicate_series(series)
    blocked = _assign_blocks(distinct.withColumn("is_settled", lit(False)), block_size)
    first_pass = connected_components(
        _find_block_pair_edges(
            blocked, "IF(own = 0, sequence(0, blocks - 1), array(0, own))"
        )
    )

    sizes = first_pass.groupBy(col("root").alias("series_id")).count()
    largest = sizes.groupBy(extract_economy()).agg(
        max_by("series_id", struct("count", "series_id")).alias("root")
    )
    in_largest = first_pass.join(largest, "root", "left_semi").selectExpr(
        "node AS series_id", "true AS is_settled"
    )
    flagged = checkpointed(
        distinct.join(in_largest, "series_id", "left").fillna(False, ["is_settled"])
    )
    second_pass = _find_block_pair_edges(
        _assign_blocks(flagged, block_size),
        "sequence(0, IF(is_settled, open_blocks, blocks) - 1)",
    )
    return connected_components(second_pass.union(first_pass).union(duplicate_edges))


def _assign_blocks(series: DataFrame, block_size: int) -> DataFrame:
    """Hash each series to one (``own``) of its economy's ``blocks``. Unsettled series use the first ``open_blocks``."""
    n_open_blocks = ceil(count_if(~col("is_settled")) / block_size)
    n_blocks = n_open_blocks + ceil(count_if("is_settled") / block_size)
    block_counts = series.groupBy("economy").agg(
        n_open_blocks.alias("open_blocks"), n_blocks.alias("blocks")
    )
    block_id_sql = """IF(is_settled, open_blocks + pmod(xxhash64(series_id), blocks - open_blocks),
        pmod(xxhash64(series_id), open_blocks))"""
    return join_aggregate(series, block_counts, "economy").withColumn(
        "own", expr(block_id_sql)
    )


def _find_block_pair_edges(series: DataFrame, other_blocks_sql: str) -> DataFrame:
    """Find edges in the tiles that pair each series' block with the SQL array of blocks ``other_blocks_sql``."""
    tiles = series.withColumn("other", explode(expr(other_blocks_sql))).selectExpr(
        "struct(economy, least(own, other), greatest(own, other)) AS tile",
        "own <= other AS is_left",
        "own >= other AS is_right",
        "series_id",
        "month",
        "change",
    )
    return (
        spread(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(_compute_tile_edges, _EDGE_SCHEMA)
    )


def _compute_tile_edges(tile: pa.Table) -> pa.Table:
    """Correlate the tile's left and right series, and map each non-root series to the smallest id in its component."""
    tile = tile.sort_by("series_id")
    _, changes = to_matrix(tile["month"], tile["change"])
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    rows, columns = np.nonzero(_are_correlated(changes[left], changes[right]))
    src, dst = left[rows], right[columns]

    root = np.arange(len(changes))
    while (root[src] != root[dst]).any():
        min_root = np.minimum(root[src], root[dst])
        np.minimum.at(root, src, min_root)
        np.minimum.at(root, dst, min_root)
        root = root[root]
    members = np.flatnonzero(root != np.arange(len(root)))
    return pa.table(
        {
            "series_id": tile["series_id"].take(members),
            "group_id": tile["series_id"].take(root[members]),
        }
    )


def _are_correlated(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the left/right row pairs that meet the correlation threshold, ignoring NaNs pairwise."""
    with np.errstate(all="ignore"):
        mask_x = 1.0 * ~np.isnan(left)
        mask_y = 1.0 * ~np.isnan(right)
        x, y = (
            np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
            for side in (left, right)
        )
        count = mask_x @ mask_y.T
        mean_x = x @ mask_y.T / count
        mean_y = mask_x @ y.T / count
        mean_sq_x = x**2 @ mask_y.T / count
        mean_sq_y = mask_x @ (y**2).T / count
        variance_x = mean_sq_x - mean_x**2
        variance_y = mean_sq_y - mean_y**2
        correlation = (x @ y.T / count - mean_x * mean_y) / np.sqrt(
            variance_x * variance_y
        )

        has_min_overlap = count >= MIN_COMMON_MONTHS
        has_variance = np.minimum(variance_x, variance_y) >= NEGLIGIBLE_DEVIATION**2
        is_correlated = (
            has_min_overlap & has_variance & (correlation >= MIN_CORRELATION)
        )
        # Sums of squares suffer catastrophic cancellation when a series is nearly constant over the common months.
        needs_recheck = (variance_x < 1e-6 * mean_sq_x) | (
            variance_y < 1e-6 * mean_sq_y
        )
        needs_recheck = has_min_overlap & (
            needs_recheck | (np.abs(correlation - MIN_CORRELATION) < 1e-8)
        )
        for row in np.flatnonzero(needs_recheck.any(axis=1)):
            is_correlated[row, needs_recheck[row]] = _are_correlated_stable(
                left[row], right[needs_recheck[row]]
            )
    return is_correlated


def _are_correlated_stable(row: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Test one row for correlation with several, centring each pair on its common months for numerical stability."""
    pairs = np.where(
        np.isnan(row + candidates), np.nan, np.broadcast_arrays(row, candidates)
    )
    x, y = pairs - np.nanmean(pairs, axis=2, keepdims=True)
    stddevs = np.sqrt(np.nanmean([x**2, y**2], axis=2))
    correlation = np.nanmean(x * y, axis=1) / stddevs.prod(axis=0)
    return (stddevs.min(axis=0) >= NEGLIGIBLE_DEVIATION) & (
        correlation >= MIN_CORRELATION
    )
