"""k-means clustering in which every step, including initialisation, is an aggregation over all points.

MLlib's k-means does not accept initial centres, sometimes converges to a poor local optimum, and depends on the
partitioning. Greedy k-means++ (Arthur and Vassilvitskii, 2007) with sampling based on key hashes avoids these problems.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

logger = logging.getLogger(__name__)

# Number of random candidates sampled for each initial centre, in addition to the farthest point.
DRAWS_PER_CENTRE = 12

# The fit has converged when no centre coordinate changes by more than this in one iteration.
TOLERANCE = 1e-4


class Clusters(NamedTuple):
    """Points with their ``cluster`` and ``distance`` to its mean, plus the size and mean of each non-empty cluster."""

    points: DataFrame
    sizes: dict[int, int]
    means: dict[int, list[float]]
    converged: bool


def k_means(
    points: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    k: int,
    max_passes: int = 200,
) -> Clusters:
    """Group points into ``k`` clusters, independently of row order.

    ``points`` is scanned once per iteration, so it should be materialized. Fewer than ``k`` distinct points yield fewer
    clusters. A fit that does not converge within ``max_passes`` logs a warning and has ``converged`` set to false.
    """
    means = _init_centres(points, key, feature_cols, k) or [[0.0] * len(feature_cols)]
    mean_agg = expr(
        f"array({', '.join(f'avg({name})' for name in feature_cols)}) AS mean"
    )
    cluster_expr = "int(array_position(distances, array_min(distances)) - 1) AS cluster"
    for _ in range(max_passes):
        distances_df = points.selectExpr(
            "*", f"{_squared_distances_expr(feature_cols, means)} AS distances"
        )
        assigned_df = distances_df.selectExpr(*points.columns, cluster_expr)
        stats = (
            assigned_df.groupBy("cluster")
            .agg(expr("count(*) AS size"), mean_agg)
            .collect()
        )
        converged = all(
            abs(new - old) <= TOLERANCE
            for row in stats
            for new, old in zip(row.mean, means[row.cluster])
        )
        for row in stats:
            means[row.cluster] = row.mean
        if converged:
            break
    else:
        logger.warning("k-means did not converge in %d passes.", max_passes)
    return Clusters(
        assigned_df.selectExpr(
            "*",
            f"sqrt({_squared_distances_expr(feature_cols, means)}[cluster]) AS distance",
        ),
        {row.cluster: row.size for row in stats},
        {row.cluster: row.mean for row in stats},
        converged,
    )


def _init_centres(
    points: DataFrame, key: str, feature_cols: Sequence[str], k: int
) -> list[list[float]]:
    """Choose up to ``k`` initial centres with greedy k-means++.

    Each step samples candidates weighted by ``gap``, the squared distance to the nearest existing centre, and adds
    the one with the lowest total cost. Taking the point with the smallest ``-ln(uniform) / gap`` gives a weighted
    sample, so all candidates for a centre come from a single aggregation.
    """
    uniforms = (
        f"(pmod(xxhash64({key}, chosen, {n}), {2**53}) + 1) / {2**53}"
        for n in range(DRAWS_PER_CENTRE)
    )
    sort_keys = ["-gap", *(f"-ln({uniform}) / gap" for uniform in uniforms)]
    sample_exprs = [
        f"min_by(array({', '.join(feature_cols)}), ({sort_key}, {key}))"
        for sort_key in sort_keys
    ]
    centres: list[list[float]] = []
    while len(centres) < k:
        min_distance = (
            f"array_min({_squared_distances_expr(feature_cols, centres)})"
            if centres
            else "1e300D"
        )
        eligible_df = points.selectExpr(
            "*", f"{min_distance} AS gap", f"{len(centres)} AS chosen"
        ).filter("gap > 0")
        candidates = list(eligible_df.selectExpr(*sample_exprs).first())
        if candidates[0] is None:
            break
        pairs_df = eligible_df.select(
            "*",
            posexplode(expr(_array_expr(map(_point_expr, candidates)))).alias(
                "draw", "centre"
            ),
        )
        distance = " + ".join(
            f"pow({name} - centre[{i}], 2)" for i, name in enumerate(feature_cols)
        )
        costs_df = pairs_df.groupBy("draw").agg(
            expr(f"float(sum(least(gap, {distance}))) AS cost")
        )
        centres.append(candidates[min(costs_df.select("cost", "draw").collect()).draw])
    return centres


def _squared_distances_expr(
    feature_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> str:
    return _array_expr(
        " + ".join(
            f"pow({name} - {value}D, 2)" for name, value in zip(feature_cols, centre)
        )
        for centre in centres
    )


def _point_expr(values: Sequence[float]) -> str:
    return _array_expr(f"{value}D" for value in values)


def _array_expr(elements) -> str:
    return f"array({', '.join(elements)})"
