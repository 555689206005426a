"""Exact nearest vectors by inner product, through histograms of the scores.

Every candidate is scored against every query, block by block. Counts of scores in ever narrower ranges,
summed over all blocks, lead to each query's k-th highest score. A last pass keeps what reaches it, and
ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.common import stored

#: Vectors in a block of candidates and of queries, and ranges that a pass divides the last one into.
CANDIDATES, QUERIES, BINS = 4096, 512, 1024

_BLOCK = "dims int, ids binary, vectors binary, norm double"


def blocks(vectors: DataFrame, rows: int, scale: int) -> DataFrame:
    """``vectors`` (id, vector) packed into blocks of up to ``rows`` vectors of the same length.

    Components become floor(``scale`` * x). Vectors that are null or hold a null or non-finite component are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list] = {}
            for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                by_length.setdefault(len(vector), []).append((i, vector))
            for dims, found in by_length.items():
                for start in range(0, len(found), rows):
                    ids, values = zip(*found[start : start + rows], strict=True)
                    whole = np.floor(scale * np.array(values, np.float64).reshape(len(ids), dims))
                    norm = float((whole**2).sum(axis=1).max())
                    yield pa.record_batch([pa.array([dims], pa.int32()), [np.array(ids, np.int64).tobytes()], [whole.tobytes()], [norm]], ["dims", "ids", "vectors", "norm"])

    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col("vector").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)))
    return usable.repartition(max(1, -(-vectors.count() // rows))).mapInArrow(pack, _BLOCK)


def _score(pair: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a pair's queries and candidates, and the scores, minus infinity for a query's own rows."""
    queries, candidates = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["c_ids"], np.int64)
    table = lambda data, ids: np.frombuffer(data, np.float64).reshape(len(ids), pair["dims"])
    scores = table(pair["vectors"], queries) @ table(pair["c_vectors"], candidates).T
    scores[queries[:, None] == candidates] = -np.inf
    return queries, candidates, scores


def _rows(pairs: DataFrame, find, schema: str) -> DataFrame:
    """What ``find`` makes of each pair of blocks: columns of numbers, in the order of ``schema``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in find(batch.slice(i, 1).to_pylist()[0])], names)

    return pairs.mapInArrow(run, schema)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best candidates of each query.

    ``vectors`` needs ``id`` and ``vector``; rows where ``is_query`` holds are the queries, and every row
    but the query's own is a candidate. The score is the inner product of floor(``scale`` * x), an integer.
    Vectors that are null, hold a null or non-finite component, or differ from the query in length take no
    part. With fewer than ``k`` candidates all are returned. Rows that repeat an id are candidates each,
    while as a query the id counts once, with its smallest vector. An empty table gives an empty result.
    """
    asked = vectors.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = stored(blocks(asked, QUERIES, scale).withColumn("block", F.monotonically_increasing_id()), "queries")
    candidates = stored(blocks(vectors.select("id", "vector"), CANDIDATES, scale), "candidates")
    # no score is larger than the largest squared length
    bound = int(candidates.agg(F.max("norm")).first()[0] or 0)
    others = candidates.select(F.col("dims").alias("c_dims"), F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"))

    def pairs(state: DataFrame | None) -> DataFrame:
        """Blocks of queries, each with where its queries' ranges start, beside all blocks of candidates."""
        if state is None:
            begun = queries.withColumn("state", F.array().cast("array<struct<query_id:bigint,low:bigint,above:bigint>>"))
        else:
            begun = queries.join(state.groupBy("block").agg(F.collect_list(F.struct("query_id", "low", "above")).alias("state")), "block")
        return begun.crossJoin(others).where("dims = c_dims")

    def starts(pair: dict, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = {s["query_id"]: (s["low"], s["above"]) for s in pair["state"]}
        found = [known.get(i, (np.inf, 0) if known else (-bound, 0)) for i in ids.tolist()]
        return np.array([x[0] for x in found], np.float64), np.array([x[1] for x in found], np.int64)

    def count(width: int, step: int):
        def find(pair: dict) -> list[np.ndarray]:
            ids, _, scores = _score(pair)
            low, above = starts(pair, ids)
            bins = np.floor((scores - low[:, None]) / step)
            bins[(scores >= low[:, None] + width) | ~(bins >= 0)] = -1
            # what lies below a block's own k best can't hold the k-th best of all
            best = np.partition(bins, -k, axis=1)[:, -k:] if bins.shape[1] > k else bins
            at = np.broadcast_to(np.arange(len(ids))[:, None], best.shape)[best >= 0]
            (at, found), n = np.unique(np.stack([at, best[best >= 0].astype(np.int64)]), axis=1, return_counts=True)
            short = np.flatnonzero(above < 0)  # queries with too few candidates stay in, at the bottom
            at, found, n = (np.concatenate(x) for x in ((at, short), (found, 0 * short), (n, 0 * short)))
            low = np.where(np.isfinite(low), low, 0)
            return [np.full(len(at), pair["block"]), ids[at], low[at], above[at], found, n]

        return find

    state, width = None, 2 * bound + 1
    while width > 1:
        step = -(-width // BINS)
        counts = _rows(pairs(state), count(width, step), "block long, query_id long, low long, above long, bin long, n long")
        by_query = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        summed = counts.groupBy("block", "query_id", "low", "above", "bin").agg(F.sum("n").alias("n"))
        summed = summed.withColumn("reached", F.col("above") + F.sum("n").over(by_query))
        state = summed.groupBy("block", "query_id").agg(
            F.max(F.when(F.col("reached") >= k, F.col("low") + F.col("bin") * step)).alias("at"),
            F.max(F.when(F.col("reached") < k, F.col("reached"))).alias("short"), F.first("above").alias("above"),
        )
        # with fewer than k candidates the range stays at the bottom, and nothing ever reaches k
        state = state.select(
            "block", "query_id", F.coalesce("at", F.lit(-bound)).alias("low"),
            F.when(F.col("at").isNull(), F.lit(-(2**60))).otherwise(F.coalesce("short", "above")).alias("above"),
        )
        state, width = stored(state, "ranges"), step

    def keep(pair: dict) -> list[np.ndarray]:
        ids, others, scores = _score(pair)
        low, _ = starts(pair, ids)
        out = []
        for q in range(len(ids)):
            at = np.flatnonzero((scores[q] >= low[q]) & np.isfinite(scores[q]))
            at = at[np.lexsort((others[at], -scores[q][at]))[:k]]
            out.append(np.stack([np.full(len(at), ids[q]), others[at], scores[q][at].astype(np.int64)]))
        return list(np.concatenate(out, axis=1))

    found = _rows(pairs(state), keep, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
