"""Exact search for the largest inner products with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and stored as
annuli: runs of vectors of one pivot in order of distance. One more coordinate gives
all vectors the same length, so that the largest inner products are the nearest
vectors (Bachrach et al., "Speeding up the Xbox recommender system", 2014) and the
triangle inequality holds for them: no vector of an annulus is nearer to a query than
the query's distance to the pivot is outside the annulus.

A query starts with the annulus that holds its own vector. The results found there
bound how far it has to expand among the annuli of its own pivot. What these offer tightens
the bound, and only then does it go to those other pivots that it still reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import python_stage
from tidemark.llm.common import stored as keep
from tidemark.session import shared_folder

PIVOTS = 32
PIVOT_SAMPLE = 512  # vectors to choose pivots from
ANNULUS = 1024  # vectors in a stored row, at most
CHUNK = 4096  # queries that are compared with an annulus at once, at most
_SLACK = 1e-6  # for rounding, relative to the vectors' length

_BLOCK = "pivot int, low double, high double, ids binary, vectors binary"
_QUERIES = "query_ids binary, query_vectors binary, bounds binary"
_FOUND = "query_id bigint, id bigint, score bigint"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing last components count as 0."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(column)), sizes)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[rows, places] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` with the coordinate that brings each to ``length``."""
    rest = np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _spread(candidates: np.ndarray, wanted: int) -> np.ndarray:
    """Up to ``wanted`` distinct vectors, each the farthest from those before."""
    chosen = candidates[:1]
    away = _distances(candidates, chosen)[:, 0]
    while len(chosen) < wanted and away.max(initial=0) > 0:
        chosen = np.vstack([chosen, candidates[np.argmax(away)]])
        away = np.minimum(away, _distances(candidates, chosen[-1:])[:, 0])
    return chosen


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def top_products(vectors: DataFrame, queries: str, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``id`` (long) and ``vector`` (array of whole numbers, without
    nulls); rows that meet the SQL condition ``queries`` are the queries. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties to smaller ids; fewer
    than ``k`` rows if there are fewer vectors. Rows with a query's own id are not
    among its results. Scores are exact below 2 to the 53rd.
    """
    spark = vectors.sparkSession
    python_stage(spark, ANNULUS)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    most = vectors.agg(F.max(square).alias("square"), F.max(F.size("vector")).alias("width")).first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    if not most["width"]:
        return empty
    length, width = float(np.sqrt(most["square"])), most["width"]
    sample = [r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).collect()]
    pivots = _spread(_lifted(_matrix(pa.array(sample, pa.list_(pa.int64())), width), length), PIVOTS)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch.column("vector"), width), length), pivots)
            nearest = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest.astype(np.int32)),
                 pa.array(away[np.arange(len(away)), nearest])],
                [*batch.schema.names, "pivot", "distance"])

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stored rows, and the queries among them with what their annulus offers."""
        for batch in batches:
            if not len(batch):
                continue
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            cuts = np.flatnonzero(np.diff(pivot)) + 1
            rows = []
            for part in np.split(np.arange(len(batch)), cuts):
                ids = batch.column("id").to_numpy()[part]
                block = _matrix(batch.column("vector").take(pa.array(part)), width)
                asked = batch.column("is_query").to_numpy(zero_copy_only=False)[part]
                scores = block[asked] @ block.T
                scores[ids[asked][:, None] == ids] = -np.inf
                bounds = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] \
                    if len(ids) >= k else np.full(asked.sum(), -np.inf)
                rows.append((int(pivot[part[0]]), distance[part[0]], distance[part[-1]],
                             ids.tobytes(), block.tobytes(), ids[asked].tobytes(),
                             block[asked].tobytes(), bounds.tobytes()))
            names = [f.split()[0] for f in f"{_BLOCK}, {_QUERIES}".split(", ")]
            types = [pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    path = shared_folder(spark, "annuli")
    (vectors.select("id", F.col("vector").cast("array<bigint>").alias("vector"),
                    F.expr(f"coalesce({queries}, false)").alias("is_query"))
     .mapInArrow(keyed, "id bigint, vector array<bigint>, is_query boolean, pivot int, distance double")
     .repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
     .mapInArrow(annuli, f"{_BLOCK}, {_QUERIES}").write.parquet(path))
    stored = spark.read.parquet(path)
    blocks = stored.select(*[c.split()[0] for c in _BLOCK.split(", ")])
    ends = {r["pivot"]: (r["low"], r["high"]) for r in
            blocks.groupBy("pivot").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()}

    def reach(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How far from a query a vector may be whose product reaches the bound."""
        squares = (points ** 2).sum(axis=1) + length ** 2 - 2 * bounds
        return np.sqrt(np.maximum(squares, 0)) + _SLACK * (1 + length)

    def from_pivot(points: np.ndarray, pivot: int) -> np.ndarray:
        return _distances(np.column_stack([points, np.zeros(len(points))]), pivots[pivot][None])[:, 0]

    def routed(own: bool):
        """Queries by the pivot whose annuli they go to: their own, or all others in reach."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                home = batch.column("pivot").to_numpy()
                ids, bounds = batch.column("query_id").to_numpy(), batch.column("bound").to_numpy()
                points = np.frombuffer(b"".join(batch.column("point").to_pylist())).reshape(-1, width)
                far = reach(points, bounds)
                for pivot, (low, high) in ends.items():
                    away = from_pivot(points, pivot)
                    going = (home == pivot) if own else (home != pivot) & (np.maximum(low - away, away - high) <= far)
                    if going.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([pivot], pa.int32()), *[pa.array([x[going].tobytes()], pa.binary())
                                                              for x in (ids, points, bounds)]],
                            ["pivot", "query_ids", "query_vectors", "bounds"])
        return run

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                wanted = np.frombuffer(row["query_ids"], np.int64)
                points = np.frombuffer(row["query_vectors"]).reshape(-1, width)
                bounds = np.frombuffer(row["bounds"])
                away = from_pivot(points, row["pivot"])
                near = np.flatnonzero(np.maximum(row["low"] - away, away - row["high"]) <= reach(points, bounds))
                if not len(near):
                    continue
                ids = np.frombuffer(row["ids"], np.int64)
                scores = points[near] @ np.frombuffer(row["vectors"]).reshape(-1, width).T
                found = []
                for q, line in zip(near, scores):
                    fit = np.flatnonzero((line >= bounds[q]) & (ids != wanted[q]))
                    fit = fit[_best(line[fit], ids[fit], k)]
                    found.append((np.full(len(fit), wanted[q]), ids[fit], line[fit].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def visited(asked: DataFrame, own: bool) -> DataFrame:
        """The best results that one round of visits finds for each query."""
        # Many queries travel together, but few annuli are held at once.
        python_stage(spark, CHUNK)
        chunks = keep(asked.mapInArrow(routed(own), f"pivot int, {_QUERIES}"), "queries")
        python_stage(spark, 16)
        found = blocks.join(chunks, "pivot").mapInArrow(expand, _FOUND)
        return keep(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "found")

    asked = keep(_queries(stored, width), "asked")
    first = visited(asked, own=True)
    least = first.filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    tighter = asked.join(least, "query_id", "left").withColumn("bound", F.greatest("bound", "least")).drop("least")
    found = first.unionByName(visited(tighter, own=False)).drop("rank")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _queries(stored: DataFrame, width: int) -> DataFrame:
    """The queries of all annuli, one to a row, with their pivot and bound."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["query_ids"], np.int64)
                size = 8 * width
                points = [row["query_vectors"][i * size:(i + 1) * size] for i in range(len(ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.full(len(ids), row["pivot"], np.int32)), pa.array(points, pa.binary()),
                     pa.array(np.frombuffer(row["bounds"]))], ["query_id", "pivot", "point", "bound"])

    return (stored.filter(F.octet_length("query_ids") > 0).select("pivot", "query_ids", "query_vectors", "bounds")
            .mapInArrow(run, "query_id bigint, pivot int, point binary, bound double"))
