"""Nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors are dealt to lists around centres that a bounded sample fits, and a
query reads only the lists with the nearest centres. One extra component turns
the largest inner product into the smallest distance. A random rotation spreads
the distance evenly over all components, so the distance over the first few
estimates the whole: candidates are read in blocks of columns and given up as
soon as a test says that they can hardly be among the nearest. Survivors are
ranked by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import checkpointed

SAMPLE_ROWS = 20_000
MOST_LISTS = 1_000
PROBED_SHARE = 0.6
LEAST_PROBES = 64
LISTS_PER_TASK = 32
COLUMNS_AT_ONCE = 16
PAIRS_AT_ONCE = 4_000_000
# Standard errors by which an estimated distance must exceed the limit.
CONFIDENCE = 2.1
CANDIDATES_PER_TASK = 20_000
QUERIES_PER_TASK = 5_000
ROUNDS = 10


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class ListIndex:
    """Centres of the lists in rotated space, fitted on a sample; ``longest`` bounds the length of all vectors."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
        points = self.points = self.stored(sample)
        self.centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(ROUNDS):
            nearest = self.nearest_lists(points, 1)[:, 0]
            counts = np.bincount(nearest, minlength=len(self.centres))
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, points)
            self.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], self.centres)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated vectors, all brought to the same length by one more component."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0.0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated queries at the same length, with nothing in the extra component."""
        scaled = vectors * (self.longest / np.linalg.norm(vectors, axis=1))[:, None]
        return np.column_stack([scaled, np.zeros(len(vectors))]) @ self.rotation

    def limits(self, asked: np.ndarray, probes: int, n: int) -> np.ndarray:
        """Squared distance of each query to its n-th nearest point of the sample in the probed lists.

        The n-th nearest of all points in those lists is no farther away.
        """
        lengths, found = (self.points**2).sum(axis=1), [np.zeros(0)]
        own = self.nearest_lists(self.points, 1)[:, 0]
        for start in range(0, len(asked), 128):
            block = asked[start : start + 128]
            probed = np.zeros((len(block), len(self.centres)), dtype=bool)
            np.put_along_axis(probed, self.nearest_lists(block, probes), True, axis=1)
            distance = (block**2).sum(axis=1)[:, None] + lengths - 2 * block @ self.points.T
            distance[~probed[:, own]] = np.inf
            found.append(np.partition(distance, n - 1, axis=1)[:, n - 1] if n <= len(lengths) else np.full(len(block), np.inf))
        return np.concatenate(found)

    def nearest_lists(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists with the nearest centres for every point."""
        n, found = min(n, len(self.centres)), []
        for start in range(0, len(points), 4096):
            block = points[start : start + 4096]
            distance = (self.centres**2).sum(axis=1) - 2 * block @ self.centres.T
            found.append(np.argsort(distance, axis=1, kind="stable")[:, :n])
        return np.concatenate(found)


def scan_candidates(stored: np.ndarray, asked: np.ndarray, limits: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) places that survive the scan of columns, for allowed pairs only.

    A pair is given up once its distance over the columns read so far, scaled
    to all columns, exceeds the query's limit by more than chance explains.
    """
    width, stop = stored.shape[1], min(2 * COLUMNS_AT_ONCE, stored.shape[1])

    def most(read: int) -> np.ndarray:
        return limits * (1.0 + 1e-9 if read == width else (1 + CONFIDENCE / np.sqrt(read)) ** 2 * read / width) + 1e-9

    partial = (asked[:, :stop] ** 2).sum(axis=1)[:, None] + (stored[:, :stop] ** 2).sum(axis=1) - 2 * asked[:, :stop] @ stored[:, :stop].T
    query, candidate = np.nonzero((partial <= most(stop)[:, None]) & allowed)
    partial = partial[query, candidate]
    while stop < width:
        start, stop = stop, min(stop + COLUMNS_AT_ONCE, width)
        partial = partial + ((stored[candidate, start:stop] - asked[query, start:stop]) ** 2).sum(axis=1)
        near = partial <= most(stop)[query]
        query, candidate, partial = query[near], candidate[near], partial[near]
    return query, candidate


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                       sample_rows: int = SAMPLE_ROWS, probed_share: float = PROBED_SHARE) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row: (query_id, rank, id, score).

    All rows but the query's own id are candidates. Ties go to the smaller id,
    and with fewer candidates all found are returned. Vectors that are null, zero or hold a
    null or non-finite component take no part, nor do those whose number of
    components is not the most frequent one.

    Only the centres are fitted on a sample (``sample_rows``); every vector is
    stored. Equal vectors are one candidate that carries its ``k + 1``
    smallest ids, which is all that any query can return. Long lists and lists
    that many queries probe are split over tasks.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(usable(F.col("v")))
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    id_type = rows.schema["id"].dataType.simpleString()
    if size is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, `{id_col}` {id_type}, score double")
    rows = rows.where(F.size("v") == size[0])
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = checkpointed(distinct)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    n, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    sample = distinct.select("v").orderBy(F.xxhash64("v")).limit(sample_rows).toArrow()["v"].combine_chunks()
    sample = sample.flatten().to_numpy().reshape(len(sample), -1)
    index = ListIndex(sample, longest, max(1, min(MOST_LISTS, int(n**0.5))))
    probes = max(LEAST_PROBES, int(len(index.centres) * probed_share))

    packs = -(-len(index.centres) // LISTS_PER_TASK)

    def own_list(v: pd.Series) -> pd.Series:
        return pd.Series(index.nearest_lists(index.stored(np.stack(v)), 1)[:, 0] if len(v) else [], dtype="int64")

    def wanted_packs(v: pd.Series) -> pd.Series:
        lists = index.nearest_lists(index.asked(np.stack(v)), probes) if len(v) else []
        return pd.Series([np.unique(own % packs) for own in lists], dtype="object")

    def limit(v: pd.Series) -> pd.Series:
        return pd.Series(index.limits(index.asked(np.stack(v)), probes, 2 * (k + 1)) if len(v) else [], dtype="float64")

    stored = distinct.withColumn("list", F.pandas_udf(own_list, "long")("v")).withColumn("pack", F.col("list") % packs)
    stored = checkpointed(stored)
    queries = rows.where("asks").groupBy("v").agg(F.min("id").alias("key"))
    queries = checkpointed(queries.select("v", "key", F.pandas_udf(limit, "double")("v").alias("limit"),
                                          F.pandas_udf(wanted_packs, "array<long>")("v").alias("packs")))
    probing = queries.select("v", "key", "limit", F.explode("packs").alias("pack"))

    def parts(df: DataFrame, most: int, name: str) -> DataFrame:
        return df.groupBy("pack").agg(F.ceil(F.count("*") / most).alias(name))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    # One row per pack of lists.
    split = F.broadcast(parts(stored, CANDIDATES_PER_TASK, "parts").join(parts(probing, QUERIES_PER_TASK, "blocks"), "pack"))
    task = ["pack", "part", "block"]
    candidates = stored.join(split, "pack").withColumn("part", F.pmod(F.xxhash64("v"), "parts")).withColumn("block", every("blocks"))
    candidates = candidates.select(*task, "v", "ids", "list")
    asking = probing.join(split, "pack").withColumn("block", F.pmod(F.xxhash64("v"), "blocks")).withColumn("part", every("parts"))
    asking = asking.select(*[F.col(c).alias(f"asked_{c}") for c in task], F.col("v").alias("query"), "key", "limit")

    def scan(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"key": [], "ids": [], "score": []})]
        if len(held) and len(wanted):
            vectors, lists = np.stack(held["v"]), held["list"].to_numpy()
            points, firsts = index.stored(vectors), held["ids"].map(lambda ids: ids[0]).to_numpy()
            step = max(1, PAIRS_AT_ONCE // len(held))
            for start in range(0, len(wanted), step):
                own = wanted.iloc[start : start + step]
                exact = np.stack(own["query"])
                asked = index.asked(exact)
                probed = np.zeros((len(own), len(index.centres)), dtype=bool)
                np.put_along_axis(probed, index.nearest_lists(asked, probes), True, axis=1)
                query, near = scan_candidates(points, asked, own["limit"].to_numpy(), probed[:, lists])
                scores = (vectors[near] * exact[query]).sum(axis=1)
                order = np.lexsort((firsts[near], -scores, query))
                query, near, scores = query[order], near[order], scores[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) <= k
                found.append(pd.DataFrame({"key": own["key"].to_numpy()[query[best]], "ids": held["ids"].to_numpy()[near[best]], "score": scores[best]}))
        return pd.concat(found[1:] or found, ignore_index=True)

    near = candidates.groupBy(*task).cogroup(asking.groupBy(*asking.columns[:3])).applyInPandas(
        scan, f"key {id_type}, ids array<{id_type}>, score double")
    near = near.select("key", "score", F.explode("ids").alias("near"))
    best = Window.partitionBy("key").orderBy(F.desc("score"), "near")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    keys = queries.select("v", "key")
    everyone = rows.where("asks").select("v", F.col("id").alias("query_id")).distinct().join(keys, "v").select("query_id", "key")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "near")
    return everyone.join(near, "key").where("near <> query_id").withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("near").alias(id_col), "score")
