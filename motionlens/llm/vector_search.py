"""Exact top-k search by inner product over paged metric trees.

Vectors are dealt to trees of bounded size.  A tree groups its vectors into
pages around centres and keeps each page's covering radius, each vector's
distance from its centre and each centre's distance from the root.  By the
triangle inequality these distances bound any inner product from above, so a
search takes the most promising pages first and leaves out pages and vectors
that cannot reach the scores it already has.  What remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlens.llm.shared import settle, table

TREE_VECTORS = 4096
PAGE_VECTORS = 64
#: Queries searched in one pass over the trees; what a pass sends to each task.
QUERY_BLOCK = 4096
TREE = ("size int, root binary, centres binary, root_distance binary, radius binary, "
        "page binary, ids binary, vectors binary, centre_distance binary")


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector``: each component times ``scale``, rounded down.

    Left out are rows with a null id or vector and vectors that hold a null or a
    value that is not finite."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def build_trees(vectors: DataFrame) -> DataFrame:
    """One row per tree over ``vec_id, vector``; vectors of one length share trees."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        rows = np.stack(group["vector"].to_numpy()).astype(np.int64)
        points = rows.astype(np.float64)
        chosen = np.random.default_rng(0).permutation(len(rows))[:max(1, len(rows) // PAGE_VECTORS)]
        centres = points[np.sort(chosen)]
        squares = (centres**2).sum(1) - 2 * points @ centres.T
        page = squares.argmin(1)
        order = np.argsort(page, kind="stable")
        page, rows, points = page[order], rows[order], points[order]
        away = np.linalg.norm(points - centres[page], axis=1)
        radius = np.zeros(len(centres))
        np.maximum.at(radius, page, away)
        root = centres.mean(0)
        arrays = (root, centres, np.linalg.norm(centres - root, axis=1), radius, page.astype(np.int64),
                  group["vec_id"].to_numpy(np.int64)[order], rows, away)
        return pd.DataFrame([[rows.shape[1], *(a.tobytes() for a in arrays)]],
                            columns=[c.split()[0] for c in TREE.split(", ")])

    trees = -(-vectors.count() // TREE_VECTORS)
    dealt = vectors.withColumns({"length": F.size("vector"), "tree": F.pmod(
        F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(max(trees, 1)))})
    return settle(dealt.groupBy("length", "tree").applyInPandas(build, TREE), "vector-trees")


class Search:
    """The best scores so far of a block of queries of one length."""

    def __init__(self, queries: np.ndarray, keep: int):
        self.queries = queries
        self.norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        self.scores = np.full((len(queries), keep), np.iinfo(np.int64).min)
        self.ids = np.full((len(queries), keep), np.iinfo(np.int64).max)

    def visit(self, tree: pd.Series) -> None:
        """Searches one tree, a query's most promising pages first."""
        real = lambda name: np.frombuffer(tree[name], np.float64)
        whole = lambda name: np.frombuffer(tree[name], np.int64)
        width = tree["size"]
        centres, page = real("centres").reshape(-1, width), whole("page")
        vectors, ids, away = whole("vectors").reshape(-1, width), whole("ids"), real("centre_distance")
        reach = real("root_distance") + real("radius")
        far = (self.queries @ real("root"))[:, None] + self.norms[:, None] * reach
        if not self._reaches(far, slice(None)).any():
            return
        near = self.queries @ centres.T
        bound = np.minimum(far, near + self.norms[:, None] * real("radius"))
        ranked = np.argsort(-bound, axis=1, kind="stable")
        starts = np.searchsorted(page, np.arange(len(centres) + 1))
        low, step = 0, 1
        while low < len(centres):
            turn = ranked[:, low:low + step]
            wanted = self._reaches(np.take_along_axis(bound, turn, 1), slice(None))
            if not wanted.any():
                break
            asking, column = np.nonzero(wanted)
            asked = turn[asking, column]
            for one in np.unique(asked):
                who = asking[asked == one]
                part = slice(starts[one], starts[one + 1])
                hopes = near[who, one, None] + self.norms[who, None] * away[part]
                some = self._reaches(hopes, who).any(0)
                if some.any():
                    self._keep(who, ids[part][some], products(self.queries[who], vectors[part][some]))
            low, step = low + step, step * 2

    def _reaches(self, bounds: np.ndarray, who) -> np.ndarray:
        slack = 1e-9 * np.abs(bounds) + 1e-6
        return bounds + slack >= self.scores[who, -1].astype(np.float64)[:, None]

    def _keep(self, who: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.hstack([self.scores[who], scores])
        ids = np.hstack([self.ids[who], np.broadcast_to(ids, (len(who), len(ids)))])
        best = np.lexsort((ids, ~scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[who] = np.take_along_axis(scores, best, 1)
        self.ids[who] = np.take_along_axis(ids, best, 1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond a long's range become its limits."""
    most = [float(np.abs(a.astype(np.float64)).max(initial=0)) for a in (left, right)]
    if most[0] * most[1] * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    limits = np.iinfo(np.int64)
    exact = left.astype(object) @ right.T.astype(object)
    return np.clip(exact, limits.min, limits.max).astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the highest inner product.

    Both inputs hold ``vec_id, vector`` with integer components, and queries are
    rows of ``vectors`` too: a query's own row is not its neighbour, another row
    with the same id is.  Ties go to the smaller id.  Only vectors of the query's
    length are compared."""
    trees = build_trees(vectors)
    spark, found = vectors.sparkSession, None
    for number, block in enumerate(batched(queries.toLocalIterator(), QUERY_BLOCK)):
        part = _search(trees, number, [(q["vec_id"], q["vector"]) for q in block], k + 1)
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = settle(found, "neighbours")
    order = [F.desc("score"), F.col("vec_id")]
    query = Window.partitionBy("query")
    best = found.withColumn("place", F.row_number().over(query.orderBy(*order))).where(f"place <= {k + 1}")
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score"))
    first_own = F.min(F.when(own, F.col("place"))).over(query)
    others = best.withColumn("first_own", first_own).where("first_own is null or place != first_own")
    rank = F.when(F.col("place") > F.col("first_own"), F.col("place") - 1).otherwise(F.col("place"))
    return (others.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score")
            .where(f"rank <= {k}"))


def _search(trees: DataFrame, number: int, block: list[tuple], keep: int) -> DataFrame:
    by_width: dict[int, list[int]] = {}
    for at, (_, vector) in enumerate(block):
        by_width.setdefault(len(vector), []).append(at)
    parts = {width: (np.array([block[at][1] for at in rows], np.int64).reshape(len(rows), width),
                     np.array(rows)) for width, rows in by_width.items()}
    ids = np.array([q[0] for q in block], np.int64)
    shared = trees.sparkSession.sparkContext.broadcast((parts, ids))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, ids = shared.value
        searches: dict[int, Search] = {}
        for batch in batches:
            for _, tree in batch.iterrows():
                width = tree["size"]
                if width in parts:
                    if width not in searches:
                        searches[width] = Search(parts[width][0], keep)
                    searches[width].visit(tree)
        for width, done in searches.items():
            queries, rows = parts[width]
            own = np.array([products(q[None], q[None])[0, 0] for q in queries])
            who, column = np.nonzero(done.ids != np.iinfo(np.int64).max)
            yield pd.DataFrame({
                "query": number * QUERY_BLOCK + rows[who], "query_id": ids[rows[who]], "own_score": own[who],
                "vec_id": done.ids[who, column], "score": done.scores[who, column]})

    return trees.mapInPandas(
        search, "query long, query_id long, own_score long, vec_id long, score long")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = settle(integer_vectors(table(spark, folder, "embeddings")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
