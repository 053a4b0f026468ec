"""Exact search for the vectors with the greatest inner products, in metric trees.

An M-tree (Ciaccia, Patella & Zezula, 1997) keeps vectors in pages. Every page has a centre
and a covering radius, and every entry stores its distance from the centre of its page.
A search opens the most promising page first. By the triangle inequality the stored distances
tell, without computing new ones, which entries and pages can't hold a better result.

Inner products become distances by one more component: with x' = (x, sqrt(m^2 - |x|^2)), m the
greatest length of all vectors, and q' = (q, 0), the square of |q' - x'| is |q|^2 + m^2 - 2 qx.
The nearest vectors so have the greatest products.

All vectors are dealt to regions around sampled vectors, and large regions are cut into
trees of bounded size. A query first searches one tree of its own region; the score found
there tells which other regions it must visit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.groups import checkpointed, whole_groups

# Vectors in a page and in a tree, pages below one page, and queries that share a copy of a tree.
PAGE, TREE, BRANCHES, QUERIES = 256, 8192, 32, 65_536

_PAGES = "tree bigint, page int, above int, centre array<double>, radius double, to_above double, ids array<bigint>, to_centre array<double>, points array<double>"


def lifted(vectors: Sequence[np.ndarray], size: int, longest: float | None = None) -> np.ndarray:
    """Vectors as rows with one more component, which gives all the same length; 0 if none is asked for."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    rows = np.zeros((len(vectors), size + 1))
    rows[np.arange(size + 1) < lengths[:, None]] = np.concatenate([*vectors, []])
    if longest is not None:
        rows[:, size] = np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))
    return rows


def _apart(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def grown_pages(ids: np.ndarray, points: np.ndarray) -> Iterator[tuple]:
    """Pages of one tree, from the top: (page, above, centre, radius, to_above, ids, to_centre, points).

    Only the lowest pages hold vectors, in order of their distance from the centre. A set that
    is too large for a page is dealt to the nearest of some of its vectors; where these don't
    tell it apart, by position.
    """
    waiting, made = [(np.arange(len(ids)), -1, points[:1].sum(axis=0))], 0
    while waiting:
        members, above, centre = waiting.pop()
        to_centre = _apart(points[members], centre)
        to_above = 0.0 if above < 0 else float(_apart(centre[None], centres[above])[0])
        centres = {made: centre} if above < 0 else centres | {made: centre} if len(members) > PAGE else centres
        leaf = len(members) <= PAGE
        order = np.argsort(to_centre) if leaf else np.arange(0)
        own = members[order]
        yield made, above, centre, float(to_centre.max(initial=0)), to_above, ids[own], to_centre[order], points[own]
        if not leaf:
            count = min(BRANCHES, -(-2 * len(members) // PAGE))
            picked = points[members[np.random.default_rng(made).choice(len(members), count, replace=False)]]
            near = np.argmin((picked**2).sum(axis=1) - 2 * points[members] @ picked.T, axis=1)
            if np.bincount(near).max() > 0.9 * len(members):
                near = np.arange(len(members)) * count // len(members)
            waiting += [(members[near == i], made, picked[i]) for i in range(count) if (near == i).any()]
        made += 1


class MetricTree:
    """The pages of one tree, ready to be searched."""

    def __init__(self, pages: pd.DataFrame, longest: float) -> None:
        self.longest = longest
        self.pages, below = {}, {}
        for page in pages.itertuples():
            centre = np.array(page.centre)
            self.pages[page.page] = np.array(page.ids), np.array(page.to_centre), np.reshape(page.points, (-1, len(centre)))
            below.setdefault(page.above, []).append((page.page, centre, page.radius, page.to_above))
        self.below = {above: tuple(map(np.array, zip(*entries))) for above, entries in below.items()}

    def nearest(self, query_id: int, query: np.ndarray, count: int, least: float) -> list[tuple[int, int]]:
        """(score, id) of the ``count`` greatest inner products of at least ``least``, ties to smaller ids; the query's own id takes no part."""
        reach = query @ query + self.longest**2
        slack = 1e-9 * reach + 1e-9

        def limit(score: float) -> float:
            return np.sqrt(max(0.0, reach - 2 * score + slack)) if score > -np.inf else np.inf

        best: list[tuple[int, int]] = []
        within = limit(least)
        root = _apart(self.below[-1][1], query)[0]
        waiting = [(max(0.0, root - self.below[-1][2][0]), int(self.below[-1][0][0]), root)]
        while waiting:
            nearest, page, away = heapq.heappop(waiting)
            if nearest > within:
                break
            if page in self.below:
                pages, centres, radii, to_above = self.below[page]
                open_pages = np.flatnonzero(np.abs(away - to_above) - radii <= within)
                distances = _apart(centres[open_pages], query)
                for i, distance in zip(open_pages, distances):
                    if distance - radii[i] <= within:
                        heapq.heappush(waiting, (max(0.0, distance - radii[i]), int(pages[i]), distance))
                continue
            ids, to_centre, points = self.pages[page]
            near = slice(to_centre.searchsorted(away - within), to_centre.searchsorted(away + within, "right"))  # a view, not a copy
            scores = _products(points[near], query, reach)
            open_rows = np.flatnonzero(scores >= (best[-1][0] if len(best) == count else least))
            if len(open_rows):
                ids, scores = ids[near][open_rows], scores[open_rows]
                others = ids != query_id
                ids, scores = ids[others], scores[others]
                if len(scores) > count:
                    greatest = scores >= np.partition(scores, -count)[-count]
                    ids, scores = ids[greatest], scores[greatest]
                best = sorted([*best, *zip(map(int, scores), map(int, ids))], key=lambda r: (-r[0], r[1]))[:count]
                if len(best) == count:
                    within = limit(best[-1][0])
        return best


def _products(points: np.ndarray, query: np.ndarray, reach: float) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    if reach < 2.0**52:
        return points[:, :-1] @ query[:-1]
    whole = [int(x) for x in query[:-1]]
    return np.array([sum(int(x) * y for x, y in zip(point, whole)) for point in points[:, :-1]], object)


def _in_regions(vectors: DataFrame, centres: np.ndarray, size: int, longest: float) -> DataFrame:
    """Vectors with the region of their nearest centre and their distance from it."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            vectors = np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy()))[:-1]
            points = lifted(vectors, size, longest)
            region = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
            away = _apart(points, centres[region])
            yield batch.append_column("region", pa.array(region, pa.int32())).append_column("away", pa.array(away))

    return vectors.mapInArrow(deal, "vec_id bigint, vector array<double>, _asked boolean, region int, away double")


def top_products(vectors: DataFrame, queries: Column, count: int = 5, learn_from: int = 10_000, regions: int = 256) -> DataFrame:
    """The ``count`` vectors with the greatest inner products for each query: (query_id, rank, vec_id, score).

    ``vectors`` has (vec_id, vector), vectors being arrays of whole numbers; other columns are
    ignored. ``queries`` tells which rows are searched for, among all others. Ranks start at 1,
    ties go to the smaller vec_id. A query has fewer rows only where there are fewer vectors.
    Rows without an id, and vectors that are null or hold a null component, take no part; a
    shorter vector counts as filled up with zeros. Rows that repeat an id are no results of
    each other's search, but each is one for other queries; the greatest of their vectors is
    searched for. At most ``regions`` centres are drawn from ``learn_from`` vectors, those with
    the smallest hashes; they shape the trees and have no influence on the results.
    """
    used = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("_asked"))
    used = used.filter(F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))
    used = checkpointed(used)  # read several times
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, size, longest = used.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(length), F.lit(0.0))).first()
    longest *= 1 + 1e-12
    sample = used.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(learn_from, regions, -(-total // TREE)) or 1).select("vector").collect()
    centres = lifted([np.array(r[0]) for r in sample] or [np.zeros(0)], size, longest)

    dealt = checkpointed(_in_regions(used, centres, size, longest))
    held = {r["region"]: (r["trees"], r["radius"]) for r in dealt.groupBy("region").agg(F.ceil(F.count("*") / TREE).alias("trees"), F.max("away").alias("radius")).collect()}  # one row for each region
    trees = np.array([held.get(region, (0, 0.0))[0] for region in range(len(centres))], np.int64)
    radii = np.array([held.get(region, (0, 0.0))[1] for region in range(len(centres))])
    starts = np.cumsum(trees) - trees
    own = F.element_at(F.array(*map(F.lit, starts.tolist())), F.col("region") + 1) + F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, np.maximum(trees, 1).tolist())), F.col("region") + 1))

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_groups(frames, ["tree"]):
            points = lifted(frame["vector"].tolist(), size, longest)
            for lo, hi in zip(bounds, [*bounds[1:], len(frame)]):
                pages = grown_pages(frame["vec_id"].to_numpy()[lo:hi], points[lo:hi])
                rows = [(frame["tree"].iloc[lo], n, above, c, radius, away, ids, to, held.ravel()) for n, above, c, radius, away, ids, to, held in pages]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PAGES.split(", ")])

    pages = checkpointed(dealt.select(own.alias("tree"), "vec_id", "vector").repartition("tree").sortWithinPartitions("tree", "vec_id").mapInPandas(build, _PAGES))
    asked = checkpointed(used.filter("_asked").groupBy("vec_id").agg(F.max("vector").alias("vector")))
    parts = -(-asked.count() // QUERIES) or 1

    def visits(known: bool):
        """Queries with each tree that they search: first one near them, then all others that may hold a better result."""

        def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                points = lifted(frame["vector"].tolist(), size)
                away = np.sqrt(np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1), 0))
                home = np.argmin(np.where(trees > 0, away, np.inf), axis=1)
                first = starts[home] + frame["vec_id"].to_numpy() % trees[home]
                if not known:
                    yield frame.assign(tree=first, least=np.nan)
                    continue
                reach = (points**2).sum(axis=1) + longest**2
                within = np.sqrt(np.maximum(reach * (1 + 1e-9) + 1e-9 - 2 * frame["least"].fillna(-np.inf).to_numpy(), 0))
                for region in np.flatnonzero(trees):
                    near = away[:, region] - radii[region] <= within * (1 + 1e-9) + 1e-6
                    for tree in range(starts[region], starts[region] + trees[region]):
                        yield frame[near & (first != tree)].assign(tree=tree)

        return plan

    def searched(asking: DataFrame) -> DataFrame:
        """The best results of each query in each tree that it visits."""
        part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")
        rows = asking.select("tree", part.alias("part"), "query_id", "vector", "least")
        copies = pages.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        both = copies.unionByName(rows, allowMissingColumns=True).repartition("tree", "part").sortWithinPartitions("tree", "part", F.col("query_id").asc_nulls_first())

        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tree, key, loaded = None, None, []
            for frame in frames:
                found = []
                for own, rows in frame.groupby(["tree", "part"], sort=True):
                    new = rows[rows["query_id"].isna()]
                    if own != key:
                        key, loaded, tree = own, [], None
                    if len(new):
                        loaded.append(new)
                    for row in rows[rows["query_id"].notna()].itertuples():
                        tree = tree or MetricTree(pd.concat(loaded), longest)
                        least = -np.inf if np.isnan(row.least) else row.least
                        query = lifted([row.vector], size)[0]
                        found += [(row.query_id, vec_id, score) for score, vec_id in tree.nearest(row.query_id, query, count, least)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

        return both.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")

    named = asked.select(F.col("vec_id"), "vector", F.lit(None).cast("double").alias("least"))
    columns = "vec_id bigint, vector array<double>, least double, tree bigint"
    first = checkpointed(searched(named.mapInPandas(visits(False), columns).withColumnRenamed("vec_id", "query_id")))
    bound = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == count, F.min("score").cast("double")).alias("least"))
    rest = searched(named.drop("least").join(bound, "vec_id", "left").mapInPandas(visits(True), columns).withColumnRenamed("vec_id", "query_id"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
