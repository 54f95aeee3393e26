"""Approximate nearest neighbours by learned partitions.

1. On a bounded sample of the vectors, the exact graph of nearest neighbours is
   cut into parts of about equal size, with as few neighbours as possible in
   different parts.
2. A small network learns to tell a vector's part, and the parts of its
   neighbours, from the vector alone.  Every vector of the table is indexed under
   its most probable part.
3. A query goes to its most probable parts and is compared exactly, in double
   precision, with every vector there.  How many parts that takes is measured on
   sample vectors that the network was not trained on.

Parts are searched in blocks of bounded size, each in a task of its own, and a
block returns only each query's best matches.  So a part that holds a third of
all vectors is spread over many tasks.

Defined results: vectors that are null, zero, of another length than most, or
hold a null or non-finite component take no part; equal scores go to the
smaller id; rows that repeat an id count once; a table with fewer vectors than
asked for returns all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areatrends.llm.frames import staged

# Vectors that the parts are learnt from, at most.
SAMPLE_ROWS = 8192
ROWS_PER_PART = 2048
MOST_PARTS = 256
GRAPH_NEIGHBOURS = 10
# Share of sample neighbours that the searched parts must hold.
SAMPLE_RECALL = 0.97
BLOCK_ROWS = 8192
QUERY_BLOCK = 16384


def _units(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def neighbour_graph(units: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` nearest other rows."""
    found = []
    for at in range(0, len(units), 1024):
        near = units[at : at + 1024] @ units.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(units: np.ndarray, graph: np.ndarray, n_parts: int, seed: int = 0) -> np.ndarray:
    """A part for each row, with few graph edges between parts.

    Starts from halves along the main directions; then rows move to the part
    where most of their neighbours are, those that gain most first, while
    that part has room.
    """
    parts = np.zeros(len(units), np.int64)
    for bit in range(n_parts.bit_length() - 1):
        for p in range(1 << bit):
            own = np.flatnonzero(parts == p)
            centred = units[own] - units[own].mean(axis=0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            parts[own[np.argsort(centred @ direction)[len(own) // 2 :]]] += 1 << bit
    rng = np.random.default_rng(seed)
    room = int(1.1 * len(units) / n_parts) + 1
    rows = np.arange(len(units))
    for _ in range(30):
        votes = np.zeros((len(units), n_parts))
        np.add.at(votes, (rows[:, None], parts[graph]), 1)
        np.add.at(votes, (graph, parts[:, None]), 1)
        wanted = votes.argmax(axis=1)
        gain = votes[rows, wanted] - votes[rows, parts]
        movers = np.flatnonzero((gain > 0) & (rng.random(len(units)) < 0.5))
        movers = movers[np.argsort(-gain[movers], kind="stable")]
        sizes = np.bincount(parts, minlength=n_parts)
        for p in range(n_parts):
            parts[movers[wanted[movers] == p][: max(0, room - sizes[p])]] = p
    return parts


def _probabilities(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    scores = hidden @ w2 + b2
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return hidden, scores / scores.sum(axis=1, keepdims=True)


def train_router(
    x: np.ndarray, wanted: np.ndarray, hidden: int = 128, steps: int = 1500, seed: int = 0
) -> list[np.ndarray]:
    """Weights of a network with one hidden layer that predicts the rows of ``wanted``."""
    rng = np.random.default_rng(seed)
    shapes = [(x.shape[1], hidden), (hidden,), (hidden, wanted.shape[1]), (wanted.shape[1],)]
    layers = [rng.normal(0, np.sqrt(2 / s[0]), s) if len(s) == 2 else np.zeros(s) for s in shapes]
    mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        inner, guess = _probabilities(layers, x[rows])
        error = (guess - wanted[rows]) / len(rows)
        back = (error @ layers[2].T) * (inner > 0)
        slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)]
        for w, m, s, g in zip(layers, mean, square, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return layers


def learn_partitions(sample: np.ndarray, n_parts: int) -> tuple[list[np.ndarray], int]:
    """The router's weights, and how many parts a query must search."""
    units = _units(sample)
    if n_parts < 2 or len(units) <= 2 * GRAPH_NEIGHBOURS:
        return [np.zeros(s) for s in ((sample.shape[1], 1), (1,), (1, 1), (1,))], 1
    graph = neighbour_graph(units, GRAPH_NEIGHBOURS)
    parts = balanced_parts(units, graph, n_parts)
    wanted = np.eye(n_parts)[parts] + np.eye(n_parts)[parts[graph]].mean(axis=1)
    held_out = np.arange(len(units)) % 8 == 0
    layers = train_router(units[~held_out], wanted[~held_out] / 2)
    guess = _probabilities(layers, units)[1]
    indexed = guess.argmax(axis=1)
    place = np.argsort(np.argsort(-guess[held_out], axis=1), axis=1)
    needed = np.take_along_axis(place, indexed[graph[held_out]], axis=1)
    reached = [(needed < n).mean() for n in range(1, n_parts + 1)]
    return layers, 1 + int(np.argmax(np.array(reached) >= SAMPLE_RECALL))


def _matrix(values: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _fewest_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows without repeated ids and without copies that can't be among the ``k`` nearest.

    Of equal vectors the smaller ids win, and one may be the query's own, so
    ``k + 1`` of them are enough.
    """
    ids, own = np.unique(ids, return_index=True)
    vectors = np.ascontiguousarray(vectors[own])
    rows = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    same = np.unique(rows, return_inverse=True)[1]
    order = np.argsort(same, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids)) - np.searchsorted(same[order], same[order])
    return ids[place <= k], vectors[place <= k]


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and cosines of each query's ``k`` nearest vectors with another id."""
    near = _units(queries) @ _units(vectors).T
    near[query_ids[:, None] == ids] = -np.inf
    limit = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
    # Matrix products may differ in the last digits for equal vectors, so near
    # ties are scored again, each alike.
    q, v = np.nonzero((near >= limit[:, None] - 1e-9) & np.isfinite(near))
    norms = [np.sqrt((x * x).sum(axis=1)) for x in (queries, vectors)]
    scores = (queries[q] * vectors[v]).sum(axis=1) / (norms[0][q] * norms[1][v])
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[v[rank < k]], scores[rank < k]


def _numbers(by_part: dict[int, int], n_parts: int) -> Column:
    """One number per part as an array column; 0 for parts that aren't named."""
    return F.array(*(F.lit(by_part.get(p, 0)) for p in range(n_parts)))


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared."""
    rows = table.select(table[vec_id].cast("long").alias("vec_id"), table[vector].alias("vector"))
    finite = F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = rows.where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == F.lit(length or 0))


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of each query's nearest.

    ``is_query`` picks the queries by ``vec_id``; all other rows are candidates.
    """
    spark = table.sparkSession
    rows = staged(usable_vectors(table, vec_id, vector), "vectors")
    n_rows = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector")
    n_parts = 1 << max(0, min(MOST_PARTS, n_rows // ROWS_PER_PART).bit_length() - 1)
    result = "query_id long, vec_id long, score double"
    if not n_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    layers, n_searched = learn_partitions(_matrix(sample.toArrow()["vector"]), n_parts)

    def route(vectors: pa.Array) -> pa.Array:
        guess = _probabilities(layers, _units(_matrix(vectors)))[1]
        return pa.array(list(np.argsort(-guess, axis=1)[:, :n_searched]), pa.list_(pa.int32()))

    routed = staged(rows.withColumn("parts", F.arrow_udf(route, "array<int>")("vector")), "routed")
    part = F.get("parts", F.lit(0))
    sizes = {r[0]: r[1] for r in routed.groupBy(part).count().collect()}  # one row per part
    blocks = _numbers({p: -(-n // BLOCK_ROWS) for p, n in sizes.items()}, n_parts)
    # A query whose parts hold too few vectors searches all parts.
    reached = F.aggregate("parts", F.lit(0), lambda n, p: n + F.get(_numbers(sizes, n_parts), p))
    everywhere = F.array(*(F.lit(p) for p in sorted(sizes)))
    queries = routed.where(is_query).select(
        "vec_id", "vector", F.explode(F.when(reached > k, F.col("parts")).otherwise(everywhere)).alias("part")
    )
    # A part's vectors are copied once per block of the queries that search it.
    asking = {r[0]: r[1] for r in queries.groupBy("part").count().collect()}  # one row per part
    chunks = _numbers({p: -(-n // QUERY_BLOCK) for p, n in asking.items()}, n_parts)

    def among(n: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n).cast("int")

    def all_of(n: Column) -> Column:
        return F.explode(F.filter(F.sequence(F.lit(0), n), lambda i: i < n))

    index = routed.select("vec_id", "vector", part.alias("part")).select(
        "*", among(F.get(blocks, F.col("part"))).alias("block"), all_of(F.get(chunks, F.col("part"))).alias("chunk")
    )
    asked = queries.select(
        "*", all_of(F.get(blocks, F.col("part"))).alias("block"), among(F.get(chunks, F.col("part"))).alias("chunk")
    )

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(asked) and len(block):
            ids, vectors = _fewest_copies(block["vec_id"].to_numpy(), _matrix(block["vector"]), k)
            query_ids, own = np.unique(asked["vec_id"].to_numpy(), return_index=True)
            wanted = _matrix(asked["vector"])[own]
            steps = [slice(i, i + 512) for i in range(0, len(query_ids), 512)]
            each = (best_matches(query_ids[s], wanted[s], ids, vectors, k) for s in steps)
            found = [np.concatenate(c) for c in zip(*each)]
        return pa.table(found, ["query_id", "vec_id", "score"])

    keys = ("part", "block", "chunk")
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
