"""Link vectors of nearly equal direction, by an inverted multi-index.

Vectors are cut into halves, and each half has its own codebook. The pairs of one centroid
from each form a grid of cells that is far finer than the codebooks. A vector lies in one
cell and looks for neighbours in the cells nearest to it, in order of distance, until the
target recall is reached; cosines of the full vectors decide.

Equal vectors are compared once. Crowded cells are compared block by block, and each
block passes on counts and a spanning set of links, not its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.llm.components import connected_components
from issuepulse.sources.tables import read_table
from issuepulse.session import saved

MIN_COSINE = 0.93
# Vectors that the codebooks and the reach of a search are fitted on, at most.
SAMPLE_VECTORS = 8000
TARGET_RECALL = 0.99
CELL_VECTORS = 50
BLOCK_VECTORS = 1000


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (y**2).sum(1)[None, :] - 2 * x @ y.T, 0)


class MultiIndex:
    """Codebooks for both halves of unit vectors, and how far a search goes."""

    def __init__(self, sample: np.ndarray, groups: np.ndarray, n_centroids: int, min_cosine: float,
                 target_recall: float, seed: int = 5):
        self.cut = sample.shape[1] // 2
        rng = np.random.default_rng(seed)
        self.books = []
        for half in (sample[:, :self.cut], sample[:, self.cut:]):
            book = half[rng.choice(len(half), min(n_centroids, len(half)), replace=False)]
            for _ in range(10):
                nearest = _distances(half, book).argmin(axis=1)
                n = np.bincount(nearest, minlength=len(book))
                sums = np.stack([np.bincount(nearest, half[:, d], len(book)) for d in range(half.shape[1])], axis=1)
                book = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], book)
            self.books.append(book)
        # Neighbours are this far off at most; a share of it lies in the direction of any one
        # cell. The whole distance finds all of them, a part of it nearly all in fewer cells.
        reach = np.sqrt(2 - 2 * min_cosine)
        near = []
        for group in np.unique(groups):
            mine = np.flatnonzero(groups == group)
            for start in range(0, len(mine), 1000):
                a, b = np.nonzero(sample[mine[start:start + 1000]] @ sample[mine].T >= min_cosine)
                different = mine[start + a] != mine[b]
                near.append(np.stack([mine[start + a], mine[b]])[:, different])
        a, b = np.concatenate([*near, np.zeros((2, 0), int)], axis=1)
        bounds, cell = self._bounds(sample), self.cells(sample)
        ends = cell[b]
        needed = np.sqrt(bounds[0][a, ends // len(self.books[1])] + bounds[1][a, ends % len(self.books[1])])
        # With few neighbours to learn from, half the distance: four deviations of a random direction in 64.
        self.reach = min(reach, max(reach / 2, float(np.quantile(needed, target_recall)) if len(needed) else 0))

    def _bounds(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distance from each half to each centroid's cell, at least."""
        out = []
        for half, book in zip((x[:, :self.cut], x[:, self.cut:]), self.books):
            to = _distances(half, book)
            nearest = to.argmin(axis=1)
            apart = np.sqrt(_distances(book, book))[nearest]
            gap = to - to[np.arange(len(x)), nearest][:, None]
            out.append(np.where(apart > 1e-12, gap / np.maximum(2 * apart, 1e-12), 0.0)**2)
        return out

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell that each vector lies in."""
        first, second = (_distances(h, b).argmin(axis=1) for h, b in zip((x[:, :self.cut], x[:, self.cut:]), self.books))
        return first * len(self.books[1]) + second

    def visited(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector number and cell for every cell within reach, nearest first for each vector.

        Both halves' centroids are sorted by distance, so only those that can still be
        part of a cell within reach are paired.
        """
        limit, (a, b) = self.reach**2, self._bounds(x)
        rows, cells, far = [], [], []
        for i in range(len(x)):
            first, second = np.argsort(a[i], kind="stable"), np.argsort(b[i], kind="stable")
            near_a = a[i][first]
            near_b = b[i][second]
            n = np.searchsorted(near_b, limit - near_a[near_a <= limit], "right")
            left = np.repeat(np.arange(len(n)), n)
            right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            far.append(near_a[left] + near_b[right])
            cells.append(first[left] * len(self.books[1]) + second[right])
            rows.append(np.full(len(left), i))
        row, cell, distance = (np.concatenate([*part, np.zeros(0)]) for part in (rows, cells, far))
        order = np.lexsort((distance, row))
        return row[order].astype(np.int64), cell[order].astype(np.int64)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very small or large values in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(index: MultiIndex) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start:start + 2000]
                x = _unit(part["embedding"])
                row, cell = index.visited(x)
                packed = np.array([v.tobytes() for v in x], dtype=object)
                kept = part[["vec_key", "label", "copies"]].assign(vector=packed)
                yield kept.assign(cell=index.cells(x), searching=False)
                yield kept.iloc[row].assign(cell=cell, searching=True)
    return place


def _compare(min_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ask, have = block[block["searching"]], block[~block["searching"]]
        if not len(ask) or not len(have):
            return pd.DataFrame({"vec_key": [], "linked": [], "near": []})
        x, y = (np.frombuffer(b"".join(part["vector"])).reshape(len(part), -1) for part in (ask, have))
        a, b = ask["vec_key"].to_numpy(), have["vec_key"].to_numpy()
        linked = (x @ y.T >= min_cosine) & (a[:, None] != b[None, :])
        # The smallest key reached within the block stands for all links that lead there.
        own = np.where(linked.any(axis=1), a, np.iinfo(np.int64).max)
        while True:
            other = np.minimum(b, np.where(linked, own[:, None], np.iinfo(np.int64).max).min(axis=0))
            new = np.minimum(own, np.where(linked, other[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (new == own).all():
                break
            own = new
        some, found = linked.any(axis=1), linked.any(axis=0)
        return pd.DataFrame({
            "vec_key": np.concatenate([a[some], b[found]]),
            "linked": np.concatenate([(linked @ have["copies"].to_numpy())[some], np.zeros(found.sum(), np.int64)]),
            "near": np.concatenate([own[some], other[found]])})
    return compare


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row for each vector: ``vec_id, n_links, component_id, kept``.

    Vectors of one label whose cosine is ``min_cosine`` or more are linked. Vectors that
    are null or zero, hold null or non-finite components, or have no label are linked
    with nothing; vectors of different lengths are never compared.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    usable = F.coalesce(F.col(label_col).isNotNull() & finite & F.exists(vector, lambda v: v != 0), F.lit(False))
    label = F.concat_ws(":", F.col(label_col).cast("string"), F.size(vector))
    rows = saved(vectors.select(
        F.col(id_col).alias("vec_id"), F.when(usable, F.xxhash64(label, vector)).alias("vec_key"),
        label.alias("label"), vector.alias("embedding")), "vector_rows")
    distinct = saved(rows.where("vec_key is not null").groupBy("vec_key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")), "vector_keys")
    found = []
    for (size,) in distinct.select(F.size("embedding")).distinct().collect():
        found.append(_links(distinct.where(F.size("embedding") == size), min_cosine))
    none = distinct.where("false").select("vec_key", F.lit(0).cast("long").alias("linked"), F.col("vec_key").alias("near"))
    for links in found:
        none = none.union(links)
    links = saved(none, "vector_links")
    groups = connected_components(links.where("vec_key <> near").select(F.col("vec_key").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("vec_key").agg(F.sum("linked").alias("linked"))
    keys = (distinct.select("vec_key", "copies", "first_id").join(counts, "vec_key", "left")
            .join(groups.withColumnRenamed("node", "vec_key"), "vec_key", "left")
            .withColumn("component", F.coalesce("component", "vec_key")))
    firsts = keys.groupBy("component").agg(F.min("first_id").alias("component_id"))
    keys = keys.join(firsts, "component").select(
        "vec_key", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("vec_id", "vec_key").join(keys, "vec_key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``vec_key, linked, near``: how many vectors it is linked with, and one key on the way to all of them."""
    by_label = distinct.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    share = min(1.0, SAMPLE_VECTORS / by_label[0])
    sample = distinct.where(F.pmod("vec_key", F.lit(1_000_000)) < int(share * 1_000_000) + 1).orderBy("vec_key")
    sample = sample.select("label", "embedding").toPandas()
    n_centroids = max(1, round((by_label[1] / CELL_VECTORS) ** 0.5))
    index = MultiIndex(_unit(sample["embedding"]), sample["label"].to_numpy(), n_centroids, min_cosine, TARGET_RECALL)
    placed = saved(distinct.select("vec_key", "label", "copies", "embedding").mapInPandas(
        _place(index), "vec_key long, label string, copies long, vector binary, cell long, searching boolean"),
        "vector_cells")
    blocks = placed.groupBy("label", "cell").agg(*[
        F.ceil(F.sum(F.when(F.col("searching") == side, 1).otherwise(0)) / BLOCK_VECTORS).alias(name)
        for side, name in ((True, "asking"), (False, "held"))]).where("asking > 0 and held > 0")
    own = F.pmod(F.xxhash64("vec_key"), F.when(F.col("searching"), F.col("asking")).otherwise(F.col("held")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("searching"), F.col("held")).otherwise(F.col("asking")) - 1))
    pairs = placed.join(blocks, ["label", "cell"]).select(
        "vec_key", "copies", "vector", "searching", "label", "cell", own.alias("own"), other.alias("other"))
    pairs = pairs.withColumn("ask", F.when(F.col("searching"), F.col("own")).otherwise(F.col("other")))
    pairs = pairs.withColumn("have", F.when(F.col("searching"), F.col("other")).otherwise(F.col("own")))
    return pairs.groupBy("label", "cell", "ask", "have").applyInPandas(
        _compare(min_cosine), "vec_key long, linked long, near long")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of 0.93 or more."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
