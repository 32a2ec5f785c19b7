"""Approximate nearest neighbour search for similar days across wearers, without a cross join.

A sample of days serves as pivots, and each day is assigned to its nearest pivot's Voronoi cell.
A query first searches its own cell, which gives an upper bound (the radius) on the distance to its
neighbours. It then probes only cells whose boundary is within a fraction of that radius, so the
search width adapts to each query. A fraction of 1 would be exact; the fraction needed for the
target recall is estimated by exact search on sample queries. Tasks emit only their top matches.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from actigrid.functions.numeric import coalesce_zero
from actigrid.plans.activity import DAY_KEY
from actigrid.sources.readers import create_literal_table
from actigrid.sources.scratch import checkpoint

# Large cells are sharded so that each task compares about this many queries with as many targets.
TILE_DAYS = 2_048

_DAYS_PER_BATCH = 128
_ROUNDING_TOLERANCE = 1e-9
_DAY_COLUMNS = [*DAY_KEY, "activities"]
_OTHER_KEY = ["other_series_id", "other_day_index"]
_MATCHES_SCHEMA = (
    "series_id string, day_index long, other_series_id string, other_day_index long, "
    "distance double"
)


def find_similar_days(
    profiles: DataFrame,
    k: int = 3,
    recall: float = 0.98,
    tile_days: int = TILE_DAYS,
    max_pivots: int = 65_536,
    n_sample_queries: int = 512,
) -> DataFrame:
    """Find each day's ``k`` nearest days in other series, with approximately the given ``recall``.

    Every day is both a query and a potential match. The number of pivots is the square root of the
    number of days, capped at ``max_pivots``. A larger ``n_sample_queries`` tracks the target recall
    more closely. Pivots and sample queries are sent to every task, totalling 13 MB at the defaults.
    """
    days = checkpoint(profiles.select(*DAY_KEY, "activities"))
    n_days = days.count()
    if not n_days:
        return _top_k_matches(
            create_literal_table(days.sparkSession, [], _MATCHES_SCHEMA), k
        )
    n_pivots = min(math.isqrt(n_days), max_pivots)
    pivot_days = days.orderBy(xxhash64(*DAY_KEY)).limit(n_pivots).toArrow().to_pandas()
    pivots = np.unique(_activity_matrix(pivot_days), axis=0)
    targets = checkpoint(
        _limit_duplicates(days, k).withColumn("cell", _nearest_cells(pivots, 1)[0])
    )

    def search(queries: DataFrame, cells: Column) -> DataFrame:
        return _search(queries, targets, cells, k, tile_days)

    initial_matches = _find_initial_matches(days, n_days, pivots, k, search)
    radii = initial_matches.groupBy(*DAY_KEY).agg(
        F.max("distance").alias("radius"), F.max("n_searched").alias("n_searched")
    )
    days_with_radius = checkpoint(days.join(radii, DAY_KEY))
    sample_queries = (
        days_with_radius.orderBy(F.hash(*DAY_KEY))
        .limit(n_sample_queries)
        .toArrow()
        .to_pandas()
    )
    radius_fraction = _estimate_radius_fraction(
        sample_queries, targets, pivots, k, recall
    )
    additional_matches = search(
        days_with_radius, _cells_within_radius(pivots, radius_fraction)
    )
    return _top_k_matches(
        initial_matches.drop("n_searched").unionByName(additional_matches), k
    )


def _find_initial_matches(
    days: DataFrame,
    n_days: int,
    pivots: np.ndarray,
    k: int,
    search: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Search the ``n_searched`` nearest cells: one at first, more for days with too few matches."""
    candidate_counts = days.groupBy("series_id").agg(
        (n_days - F.count("*")).alias("available")
    )
    pending, completed, n_cells = days, [], 1
    while True:
        matches = search(pending, _nearest_cells(pivots, n_cells))
        matches = checkpoint(matches.withColumn("n_searched", lit(n_cells)))
        pending = checkpoint(
            pending.join(matches.groupBy(*DAY_KEY).count(), DAY_KEY, "left")
            .where(coalesce_zero("count") < k)
            .join(candidate_counts, "series_id")
            .where(coalesce_zero("count") < col("available"))
            .select(*days.columns)
        )
        if n_cells >= len(pivots) or pending.isEmpty():
            return reduce(DataFrame.unionByName, completed, matches)
        completed.append(matches.join(pending, DAY_KEY, "left_anti"))
        n_cells *= 4


def _limit_duplicates(days: DataFrame, k: int) -> DataFrame:
    """Cap duplicate profiles at ``k`` per series and ``2k`` overall.

    This retains enough duplicates for any series to find ``k`` matches in other series.
    """
    for keys, limit in ((["activities", "series_id"], k), (["activities"], 2 * k)):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*DAY_KEY))
        days = days.withColumn("place", rank).where(col("place") <= limit).drop("place")
    return days


def _nearest_cells(pivots: np.ndarray, n_cells: int) -> Column:
    @pandas_udf("array<int>")
    def nearest_cells_udf(activities: pd.Series) -> pd.Series:
        cells = []
        for start in range(0, len(activities), _DAYS_PER_BATCH):
            vectors = np.stack(activities.iloc[start : start + _DAYS_PER_BATCH])
            cells.extend(
                _smallest_indices(_squared_distances(vectors, pivots), n_cells).astype(
                    np.int32
                )
            )
        return pd.Series(cells, dtype=object)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for inferred filters.
    return nearest_cells_udf.asNondeterministic()("activities")


def _cells_within_radius(pivots: np.ndarray, radius_fraction: float) -> Column:
    """Return unsearched cells whose boundary is within ``radius_fraction`` of the day's radius."""

    def find_cells(vector: np.ndarray, radius: float, n_searched: int) -> np.ndarray:
        should_probe = _bisector_distances(vector, pivots) < radius_fraction * radius
        should_probe[
            _smallest_indices(_squared_distances(vector[None], pivots), n_searched)
        ] = False
        return np.flatnonzero(should_probe).astype(np.int32)

    @pandas_udf("array<int>")
    def find_cells_udf(
        activities: pd.Series, radii: pd.Series, n_searched: pd.Series
    ) -> pd.Series:
        return pd.Series(map(find_cells, activities, radii, n_searched), dtype=object)

    return find_cells_udf.asNondeterministic()("activities", "radius", "n_searched")


def _bisector_distances(vector: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a vector's distance to the bisector between its nearest pivot and each other pivot.

    The other pivot's cell lies entirely beyond that hyperplane, so this is a lower bound on the
    distance to any day in that cell.
    """
    sq_distances = np.square(pivots - vector).sum(axis=1)
    pivot_distances = np.linalg.norm(pivots - pivots[sq_distances.argmin()], axis=1)
    return np.divide(
        sq_distances - sq_distances.min(),
        2 * pivot_distances,
        out=np.zeros_like(sq_distances),
        where=pivot_distances > 0,
    )


def _estimate_radius_fraction(
    sample_queries: pd.DataFrame,
    targets: DataFrame,
    pivots: np.ndarray,
    k: int,
    recall: float,
) -> float:
    """Estimate the fraction of the search radius needed to reach ``recall`` on sample queries."""

    def exact_search(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            query_idx, target_idx, distances = _find_nearest_pairs(
                sample_queries, pdf, k
            )
            cells = pdf["cell"].to_numpy()[target_idx]
            yield pd.DataFrame(
                {"trial": query_idx, "cell": cells, "distance": distances}
            )

    rank = row_number().over(Window.partitionBy("trial").orderBy("distance", "cell"))
    neighbours = (
        targets.mapInPandas(exact_search, "trial long, cell int, distance double")
        .withColumn("place", rank)
        .where(col("place") <= k)
        .collect()
    )
    fractions = [0.0]
    for neighbour in neighbours:
        vector, radius = sample_queries.loc[
            neighbour["trial"], ["activities", "radius"]
        ]
        fractions.append(
            _bisector_distances(vector, pivots)[neighbour["cell"]] / radius
            if radius
            else 0
        )
    return float(np.quantile(fractions, recall, method="higher")) + _ROUNDING_TOLERANCE


def _search(
    days: DataFrame, targets: DataFrame, cells: Column, k: int, tile_days: int
) -> DataFrame:
    """Find each day's ``k`` nearest targets in the given cells, one pair of shards at a time."""
    probes = checkpoint(days.withColumn("cells", cells)).select(
        *_DAY_COLUMNS, explode("cells").alias("cell")
    )
    n_shards = ceil(F.count("*") / tile_days)
    shard_counts = (
        probes.groupBy("cell")
        .agg(n_shards.alias("seeker_shards"))
        .join(targets.groupBy("cell").agg(n_shards.alias("target_shards")), "cell")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Safe to broadcast: shard_counts has one row per pivot, and the pivot count is capped.
        other_shard_ids = sequence(lit(0), col(f"{other_side}_shards") - 1)
        return df.join(broadcast(shard_counts), "cell").select(
            *_DAY_COLUMNS,
            "cell",
            pmod(xxhash64(*DAY_KEY), f"{side}_shards").alias(f"{side}_shard"),
            explode(other_shard_ids).alias(f"{other_side}_shard"),
            lit(side == "target").alias("is_target"),
        )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        queries = tile[~tile["is_target"]]
        candidates = tile[tile["is_target"]]
        query_idx, candidate_idx, distances = _find_nearest_pairs(
            queries, candidates, k
        )
        match_keys = {
            f"other_{name}": candidates[name].to_numpy()[candidate_idx]
            for name in DAY_KEY
        }
        return queries[DAY_KEY].iloc[query_idx].assign(**match_keys, distance=distances)

    tiled_df = assign_tiles(probes, "seeker", "target").unionByName(
        assign_tiles(targets, "target", "seeker")
    )
    tiles = tiled_df.groupBy("cell", "seeker_shard", "target_shard")
    return _top_k_matches(tiles.applyInPandas(search_tile, _MATCHES_SCHEMA), k)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*DAY_KEY).orderBy("distance", *_OTHER_KEY)
    )
    ranked = matches.select(*DAY_KEY, rank.alias("place"), *_OTHER_KEY, "distance")
    return ranked.where(col("place") <= k)


def _find_nearest_pairs(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> tuple[np.ndarray, ...]:
    """Return row indices and distances of each query's ``k`` nearest candidates in other series."""
    if queries.empty or candidates.empty:
        return np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)
    left = _activity_matrix(queries)
    right = _activity_matrix(candidates)
    series_codes, _ = pd.factorize(
        pd.concat([queries["series_id"], candidates["series_id"]])
    )
    sq_distances = _squared_distances(left, right)
    sq_distances[series_codes[: len(left), None] == series_codes[len(left) :]] = np.inf
    top_k = _smallest_indices(sq_distances, k)
    query_idx, top_k_idx = np.nonzero(
        np.isfinite(np.take_along_axis(sq_distances, top_k, axis=1))
    )
    candidate_idx = top_k[query_idx, top_k_idx]
    return (
        query_idx,
        candidate_idx,
        np.linalg.norm(left[query_idx] - right[candidate_idx], axis=1),
    )


def _activity_matrix(days: pd.DataFrame) -> np.ndarray:
    return np.stack(days["activities"])


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _smallest_indices(distances: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` smallest values, unsorted."""
    count = min(count, distances.shape[1])
    return np.argpartition(distances, count - 1, axis=1)[:, :count]
