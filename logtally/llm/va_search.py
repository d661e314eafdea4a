"""Exact nearest vectors by inner product, with a vector-approximation file.

The file stores, beside the exact vectors, a coarse one: for each dimension the number
of the cell that the value falls into.  A search scans the cells only.  A cell's edges
bound every inner product from below and from above; the exact vectors are read in the
order of their upper bounds, until none that is left can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.llm.common import written

# Vectors in a block of the file, and queries that scan a block together.
BLOCK, QUERIES = 4096, 512
CELL_BITS = 6
_FILE = "dim int, block long, n int, ids binary, low binary, width binary, cells binary, exact binary"
_FOUND = "query_id long, dim int, block long, query binary, at binary, upper binary, top double, lower array<double>"


def usable(vector: Column) -> Column:
    """True for a vector of finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def _blocks(vectors: DataFrame, vec_id: str, vector: str, scale: int, size: int, name: str) -> DataFrame:
    """Store the scaled vectors in blocks of equal length, each with its grid and cells."""
    rows = vectors.where(F.col(vec_id).isNotNull() & usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)])
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                for start in range(0, len(own), size):
                    at = own[start : start + size]
                    x = np.array(batch.column(1).take(pa.array(at)).to_pylist())
                    x = np.floor(scale * x).astype(np.int64)
                    low = x.min(axis=0)
                    width = (x.max(axis=0) - low) // (1 << CELL_BITS) + 1
                    cells = ((x - low) // width).astype(np.uint8)
                    row = {"dim": int(dim), "block": block, "n": len(at), "ids": ids[at].tobytes()}
                    row |= {"low": low.tobytes(), "width": width.tobytes(), "cells": cells.tobytes()}
                    yield pa.RecordBatch.from_pylist([row | {"exact": x.tobytes()}], _arrow(_FILE))
                    block += 1

    return written(rows.mapInArrow(build, _FILE), name)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    kinds["array<double>"] = pa.list_(pa.float64())
    return pa.schema([(n, kinds[k]) for n, k in (f.split(" ") for f in ddl.split(", "))])


def _longs(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, dtype=np.int64)


def _scan(k: int):
    """Bound the products of a block of queries with a block of cells; keep what can be among the best."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                dim, ids, own = r["dim"], _longs(r["ids"]), _longs(r["query_ids"])
                queries = _longs(r["queries"]).reshape(-1, dim).astype(float)
                cells = np.frombuffer(r["cells"], dtype=np.uint8).reshape(-1, dim)
                width = _longs(r["width"])
                edge = (_longs(r["low"]) + cells * width).astype(float)
                base = queries @ edge.T
                lower = base + (np.minimum(queries, 0) @ (width - 1.0))[:, None]
                upper = base + (np.maximum(queries, 0) @ (width - 1.0))[:, None]
                same = own[:, None] == ids
                lower[same], upper[same] = -np.inf, -np.inf
                best = -np.sort(-lower, axis=1)[:, :k]
                found = []
                for i, query in enumerate(own):
                    least = best[i, -1] if len(ids) >= k else -np.inf
                    at = np.flatnonzero((upper[i] >= least) & ~same[i])
                    if len(at):
                        row = {"query_id": int(query), "dim": dim, "block": r["block"], "query": queries[i].astype(np.int64).tobytes()}
                        row |= {"at": at.tobytes(), "upper": upper[i, at].tobytes(), "top": float(upper[i, at].max())}
                        found.append(row | {"lower": [float(x) for x in best[i] if np.isfinite(x)]})
                yield pa.RecordBatch.from_pylist(found, _arrow(_FOUND))

    return scan


def _read_exact(k: int):
    """Score the candidates of one block exactly, best upper bound first, until the kth is certain."""

    def read(found: pa.Table, block: pa.Table) -> pa.Table:
        out: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
        if found.num_rows and block.num_rows:
            (b,) = block.slice(0, 1).to_pylist()
            exact, ids = _longs(b["exact"]).reshape(b["n"], -1), _longs(b["ids"])
            for r in found.to_pylist():
                at, upper, query = _longs(r["at"]), np.frombuffer(r["upper"]), _longs(r["query"])
                order = np.argsort(-upper, kind="stable")
                least, scores = r["least"], np.zeros(0, dtype=np.int64)
                for start in range(0, len(order), 64):
                    part = order[start : start + 64]
                    if upper[part[0]] < least:
                        break
                    scores = np.append(scores, exact[at[part]] @ query)
                    if len(scores) >= k:
                        least = max(least, np.partition(scores, -k)[-k])
                rows = ids[at[order[: len(scores)]]]
                best = np.lexsort((rows, -scores))[:k]
                out["query_id"] += [r["query_id"]] * len(best)
                out["vec_id"] += rows[best].tolist()
                out["score"] += scores[best].tolist()
        return pa.table(out, _arrow("query_id long, vec_id long, score long"))

    return read


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Components are compared as ``floor(scale * x)``, so scores are whole numbers.
    One row per match: ``query_id``, ``rank`` (int, from 1), ``vec_id`` and ``score``
    (long).  Ties go to the smaller id.  A vector is no match of a query with the same
    id; a query with fewer than ``k`` others gets them all.

    Vectors that are null, empty or hold a null or non-finite component take no part,
    nor do rows without an id.  Vectors meet queries of their own length only.  Each
    repeated row is a match of its own.
    """
    spark = vectors.sparkSession
    data = _blocks(vectors, vec_id, vector, scale, BLOCK, "va-file")
    asked = _blocks(queries, vec_id, vector, scale, QUERIES, "va-queries")
    # Every block of cells meets every block of queries.  Each pair is a key of its own, so the
    # work spreads over all tasks; only cells and queries travel, never the exact vectors.
    asked = asked.select("dim", F.col("block").alias("_q"), F.col("ids").alias("query_ids"), F.col("exact").alias("queries"))
    meet = data.select("dim", "block").join(asked.select("dim", "_q"), "dim")
    pairs = meet.join(asked, ["dim", "_q"]).repartition(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), "block", "_q"
    )
    cells = data.select("dim", "block", "ids", "low", "width", "cells")
    found = written(pairs.join(cells, ["dim", "block"]).mapInArrow(_scan(k), _FOUND), "va-candidates")
    part = F.pmod(F.xxhash64("block"), F.lit(64))
    kept = F.slice(F.sort_array(F.flatten(F.collect_list("lower")), asc=False), 1, k)
    least = found.groupBy("query_id", part.alias("_part")).agg(kept.alias("lower"))
    least = least.groupBy("query_id").agg(kept.alias("lower")).select(
        F.col("query_id"), F.coalesce(F.try_element_at("lower", F.lit(k)), F.lit(float("-inf"))).alias("least")
    )
    left = found.drop("lower").join(least, "query_id").where(F.col("top") >= F.col("least"))
    exact = data.select("block", "n", "ids", "exact")
    scored = left.groupBy("block").cogroup(exact.groupBy("block")).applyInArrow(
        _read_exact(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
