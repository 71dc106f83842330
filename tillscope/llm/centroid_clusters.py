"""Clusters of integer vectors around centroids, with exact distances from lookup tables.

Scaled to integers, the components of a dimension take few different values. So in each
round the squared difference is tabulated once for each dimension, value that occurs and
centroid; a vector's distances are then the sum of one table row for each dimension. The
vectors are written once in blocks that hold, per dimension, the values that occur and each
vector's place among them, so no round sorts or subtracts vector by vector. What a round
returns is one row of sums for each centroid, dimension and task.

Only vectors with exactly `dimensions` components, none of them null, NaN or infinite, take
part; others have no row in the result. Components are scaled and rounded down to integers;
beyond 2^27 in size they count as 2^27, so distances stay exact. Repeated rows are clustered
as often as they occur. A null id counts as an empty one in the choice of the first centroids;
rows with equal ids are ordered there by their components. With fewer vectors than clusters
each vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.llm.tables import stored

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
_LIMIT = 1 << 27
_BLOCK = 1 << 22  # components in a block at most


def _integers(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """id and v, an array of longs, of the vectors that take part."""
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    bounded = lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(_LIMIT)), F.lit(-_LIMIT)).cast("long")
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return named.where((F.size("v") == dimensions) & ~F.exists("v", unfit)).withColumn("v", F.transform("v", bounded))


def _blocks(integers: DataFrame, dimensions: int) -> DataFrame:
    """Vectors in blocks: ids, the values that occur in each dimension, and the place of each vector's among them."""
    schema = T.StructType(
        [
            T.StructField("ids", T.ArrayType(integers.schema["id"].dataType)),
            T.StructField("values", T.ArrayType(T.ArrayType(T.LongType()))),
            T.StructField("places", T.BinaryType()),  # dimensions x vectors, 32 bits each
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, _BLOCK // dimensions)
        for batch in batches:
            for part in (batch.slice(i, size) for i in range(0, len(batch), size)):
                found = [np.unique(d, return_inverse=True) for d in part.column(1).flatten().to_numpy().reshape(len(part), -1).T]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays([0, len(part)], part.column(0)),
                        pa.array([[values for values, _ in found]], pa.list_(pa.list_(pa.int64()))),
                        pa.array([np.array([places for _, places in found], np.int32).tobytes()]),
                    ],
                    names=schema.names,
                )

    return integers.mapInArrow(pack, schema)


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """ids, values per dimension, and places as dimensions x vectors, of each block."""
    for ids, values, places in zip(*batch.columns):
        per_dimension = [v.values.to_numpy() for v in values]
        yield ids.values, per_dimension, np.frombuffer(places.as_buffer(), np.int32).reshape(len(per_dimension), -1)


def nearest(values: list[np.ndarray], places: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (ties: the smaller number) and the squared distance to it."""
    distances = np.zeros((places.shape[1], len(centroids)), np.int64)
    for occurring, place, centre in zip(values, places, centroids.T):
        table = (occurring[:, None] - centre) ** 2
        distances += table[place]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; those without vectors stay."""
    k = len(centroids)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, values, places in _unpacked(batch):
                cluster, _ = nearest(values, places, centroids)
                counts += np.bincount(cluster, minlength=k)
                for d, (occurring, place) in enumerate(zip(values, places)):
                    n = len(occurring)
                    sums[:, d] += np.bincount(cluster * n + place, minlength=k * n).reshape(k, n) @ occurring
        for c in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict({"cluster": pa.array([c], pa.int32()), "n": [counts[c]], "sums": [sums[c]]})

    found = blocks.mapInArrow(totals, "cluster int, n long, sums array<long>")
    # One row for each cluster and dimension.
    rows = found.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(
        F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")
    )
    moved = centroids.copy()
    for row in rows.collect():
        moved[row["cluster"], row["pos"]] = int(row["total"]) // row["n"]
    return moved


def _first(integers: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    hashed: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = integers.select(hashed.alias("hash"), "v").orderBy("hash", "v").limit(clusters).collect()
    return np.array([r["v"] for r in rows], np.int64)


def clusters(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """One row per vector: its id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    Inertia is the distance summed over the vector's cluster or over all vectors. The hash is
    that of the final centroid's components, as decimal numbers joined by commas.
    """
    integers = _integers(vectors, id_col, vector_col, dimensions, scale)
    centroids = _first(integers, clusters, seed).reshape(-1, dimensions)
    blocks = stored(_blocks(integers, dimensions), "vector-blocks")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, places in _unpacked(batch):
                cluster, distance = nearest(values, places, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=schema.names)

    schema = T.StructType([T.StructField(id_col, integers.schema["id"].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = stored(blocks.mapInArrow(assign, schema), "assigned-vectors")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    total = sum(inertia.values())
    # One row for each cluster.
    described = [(c, int(i), int(total), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, i in inertia.items()]
    about = vectors.sparkSession.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
