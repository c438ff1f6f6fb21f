"""Hard negatives: rows of another label that resemble an anchor, but less than its positives do.

A tree parts the vectors by their nearest split point, over and over.  Each
split point keeps the range of its distances to the rows of every sibling
subtree.  A band of scores is a ring of distances around the anchor, and a
subtree is left out if some split point's range to it cannot meet the ring.
What is left is compared exactly, leaf by leaf.

The result is exact: a first look into the anchor's own leaf only narrows the
ring, and all other leaves that may hold a better row are opened after that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import bounded_sample, staged

#: Rows that split points are chosen from, at most, and split points of a node.
SAMPLE_ROWS, SPLIT_POINTS = 20_000, 16
#: Rows that a leaf should hold, rows of a leaf that are compared at once, and queries sent together.
LEAF_ROWS, PAGE_ROWS, BLOCK_QUERIES = 8192, 16_384, 256


@dataclass
class Split:
    """``children`` are numbers of other splits, or ``~leaf``.

    ``nearest[i, j]`` and ``farthest[i, j]`` bound the distances from split
    point ``i`` to the rows below child ``j``.
    """

    points: np.ndarray
    children: list[int]
    nearest: np.ndarray
    farthest: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct points that lie far from one another."""
    candidates, chosen = points[: 3 * count], [0]
    gap = _distances(candidates, candidates[:1])[:, 0]
    while len(chosen) < count and gap.max() > 1e-6 * np.abs(candidates).max():
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(candidates, candidates[chosen[-1:]])[:, 0])
    return candidates[chosen]


def plant(sample: np.ndarray, rows: int, leaf_rows: int) -> list[Split]:
    """Splits of a tree for ``rows`` rows, of which ``sample`` are some in random order."""
    splits: list[Split] = []
    leaves = 0
    waiting: list[tuple[np.ndarray, list[int], int]] = [(sample, [0], 0)]
    while waiting:
        points, siblings, place = waiting.pop()
        chosen = _spread(points, SPLIT_POINTS) if len(points) * rows > leaf_rows * len(sample) else points[:1]
        if len(chosen) < 2:
            siblings[place] = ~leaves
            leaves += 1
            continue
        siblings[place], size = len(splits), len(chosen)
        splits.append(Split(chosen, [0] * size, np.full((size, size), np.inf), np.full((size, size), -np.inf)))
        own = _distances(points, chosen).argmin(axis=1)
        waiting += [(points[own == i], splits[-1].children, i) for i in range(size)]
    return splits


def route(splits: list[Split], vectors: np.ndarray, visit: Callable[[int, int, np.ndarray], None] | None = None) -> np.ndarray:
    """Leaf of each vector.  ``visit`` gets split, child and the distances to its split points."""
    leaf = np.zeros(len(vectors), np.int64)
    waiting = [(0, np.arange(len(vectors)))] if splits else []
    while waiting:
        number, rows = waiting.pop()
        far = _distances(vectors[rows], splits[number].points)
        own = far.argmin(axis=1)
        for i in np.unique(own):
            child, inside = splits[number].children[i], own == i
            if visit:
                visit(number, int(i), far[inside])
            if child < 0:
                leaf[rows[inside]] = ~child
            else:
                waiting.append((child, rows[inside]))
    return leaf


def reachable(splits: list[Split], queries: np.ndarray, inner: np.ndarray, outer: np.ndarray, slack: float) -> Iterator[tuple[int, int]]:
    """``(query, leaf)`` for each leaf that one of the query's rings may reach.

    ``inner`` and ``outer`` hold the radii of each query's rings.
    """
    waiting = [(0 if splits else ~0, np.arange(len(queries)))]
    while waiting:
        number, rows = waiting.pop()
        if number < 0:
            yield from ((int(q), ~number) for q in rows)
            continue
        split = splits[number]
        far = _distances(queries[rows], split.points)[:, None]
        low = np.maximum(far - outer[rows][:, :, None], inner[rows][:, :, None] - far) - slack
        high = far + outer[rows][:, :, None] + slack
        meets = (low[..., None] <= split.farthest) & (high[..., None] >= split.nearest)
        open_ = meets.all(axis=2).any(axis=1)
        waiting += [(child, rows[open_[:, i]]) for i, child in enumerate(split.children) if open_[:, i].any()]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _levelled(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with one more component that gives all the squared length ``square``.

    Their distance to a query that has 0 there depends on the inner product alone.
    """
    return np.column_stack([vectors, np.sqrt(np.maximum(square - np.einsum("ij,ij->i", vectors, vectors), 0))])


def _ranges(rows: DataFrame, splits: list[Split], square: float) -> None:
    """Set the splits' distance ranges to those of all ``rows``."""
    width = SPLIT_POINTS

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (np.full((len(splits), width, width), x) for x in (np.inf, -np.inf))

        def visit(split: int, child: int, far: np.ndarray) -> None:
            n = far.shape[1]
            low[split, :n, child] = np.minimum(low[split, :n, child], far.min(axis=0))
            high[split, :n, child] = np.maximum(high[split, :n, child], far.max(axis=0))

        for batch in batches:
            route(splits, _levelled(_matrix(batch.column(0)), square), visit)
        met = np.flatnonzero(np.isfinite(low))
        yield pa.RecordBatch.from_pydict({"place": met, "low": low.ravel()[met], "high": high.ravel()[met]})

    found = rows.select("vector").mapInArrow(measure, "place long, low double, high double")
    # As many rows as the tree has ranges, which the sample's size bounds.
    for place, low, high in found.groupBy("place").agg(F.min("low"), F.max("high")).collect():
        split, i, j = np.unravel_index(place, (len(splits), width, width))
        splits[split].nearest[i, j], splits[split].farthest[i, j] = low, high


def _compare(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of a page in each band of each query sent to it."""
    for batch in batches:
        for members, queries in zip(batch.column(0), batch.column(1)):
            members, queries = members.values, queries.values
            ids, labels = members.field("id").to_numpy(), members.field("label").dictionary_encode()
            number = {name: i for i, name in enumerate(labels.dictionary.to_pylist())}
            labels = labels.indices.to_numpy()
            scores = _matrix(queries.field("vector")) @ _matrix(members.field("vector")).T
            found = []
            for own, label, bands, score in zip(
                queries.field("query_id").to_pylist(), queries.field("label").to_pylist(), queries.field("bands").to_pylist(), scores
            ):
                fits = ((labels == number.get(label, -1)) == same_label) & (ids != own)
                for band in bands:
                    best = np.flatnonzero(fits & (score >= band["low"]) & (score <= band["high"]))
                    if len(best) > k:
                        best = best[score[best] >= np.partition(score[best], -k)[-k]]
                    best = best[np.lexsort((ids[best], -score[best]))][:k]
                    found += [(own, band["band"], int(ids[i]), float(score[i])) for i in best]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], ["query_id", "band", "id", "score"])


class _Index:
    """Pages of all rows by leaf, and the tree that leads to them."""

    def __init__(self, rows: DataFrame, count: int, square: float) -> None:
        sample = bounded_sample(rows.select("id", "vector"), "id", SAMPLE_ROWS).orderBy(F.xxhash64("id"), "id").select("vector")
        self.square = square
        self.splits = splits = plant(_levelled(_matrix(sample.toArrow().column(0).combine_chunks()), square), count, LEAF_ROWS)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(route(splits, _levelled(_matrix(batch.column("vector")), square))))

        schema = "id long, label string, vector array<double>, asks boolean, leaf long"
        self.rows = staged(rows.mapInArrow(deal, schema), "leaves")
        _ranges(self.rows, splits, square)
        sizes = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / PAGE_ROWS).alias("pages"))
        self.sizes = staged(sizes, "sizes")
        page = F.pmod(F.xxhash64("id"), F.col("pages")).alias("page")
        paged = self.rows.join(self.sizes, "leaf").select("leaf", page, F.struct("id", "label", "vector").alias("row"))
        self.pages = staged(paged.groupBy("leaf", "page").agg(F.collect_list("row").alias("members")), "pages")

    def best(self, queries: DataFrame, k: int, same_label: bool, own_leaf: bool) -> DataFrame:
        """``query_id``, ``band``, ``id``, ``score`` and ``rank`` of the ``k`` best rows in each band of each query.

        Looks into the query's own ``leaf`` only, or into all that can hold such rows.
        """
        splits, square = self.splits, self.square

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _matrix(batch.column("vector"))
                bands = batch.column("bands").to_pylist()
                edge = lambda name, fill: np.array([[b[name] for b in own] + [fill] * (most - len(own)) for own in bands])
                most = max(map(len, bands), default=0)
                reach = (np.einsum("ij,ij->i", vectors, vectors) + square)[:, None]
                # A ring with no inside stands for a missing band.
                inner, outer = (np.sqrt(np.maximum(reach - 2 * edge(*e), 0)) for e in (("high", -np.inf), ("low", np.inf)))
                outer[edge("low", np.inf) == np.inf] = -np.inf
                slack = 1e-6 * float(np.sqrt(reach.max(initial=0)))
                found = list(reachable(splits, np.column_stack([vectors, np.zeros(len(vectors))]), inner, outer, slack))
                leaves = [[] for _ in bands]
                for query, leaf in found:
                    leaves[query].append(leaf)
                yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

        fields = ["query_id", "label", "vector", "bands"]
        if own_leaf:
            sent = queries.select(*fields, "leaf")
        else:
            schema = "query_id long, label string, vector array<double>, bands array<struct<band: int, low: double, high: double>>, leaves array<long>"
            sent = queries.select(*fields).mapInArrow(spread, schema).select(*fields, F.explode("leaves").alias("leaf"))
        blocks = -(-queries.count() // BLOCK_QUERIES) or 1
        sent = sent.join(self.sizes, "leaf").select(
            "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)).alias("page"),
            F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), F.struct(*fields).alias("query"),
        )
        grouped = sent.groupBy("leaf", "page", "block").agg(F.collect_list("query").alias("queries"))
        met = self.pages.join(grouped, ["leaf", "page"]).select("members", "queries")
        found = met.mapInArrow(lambda batches: _compare(batches, k, same_label), "query_id long, band int, id long, score double")
        order = Window.partitionBy("query_id", "band").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _bands(*bands: Column) -> Column:
    return F.array(*bands).cast("array<struct<band: int, low: double, high: double>>").alias("bands")


def mine(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
    id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products with the anchor.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each, the best ``negatives``
    rows of another label are returned whose scores lie within ``band``, in
    hundredths of the positive's.  Ties go to the smaller id.

    Rows without an id or a label, and vectors that are null, empty or hold null or
    non-finite components, take no part.  Shorter vectors count as if zeros
    followed.  Rows that are equal in all used columns count once.  Whole-number
    vectors give exact, whole-number scores while these stay below 2**53.
    """
    whole = "double" not in (kind := dict(embeddings.dtypes)[vector]) and "float" not in kind and "decimal" not in kind
    values = F.col(f"`{vector}`").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(values) > 0)
    given = embeddings.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"), values.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"), usable.alias("usable"),
    )
    rows = given.where("usable and id is not null and label is not null").drop("usable")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, square, width = rows.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    kind = "long" if whole else "double"
    if not count:
        schema = f"anchor_id long, positive_id long, rank int, negative_id long, positive_score {kind}, negative_score {kind}"
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    index = _Index(rows.select("id", "label", "vector", "asks"), count, square)
    anchors = index.rows.where("asks").select(F.col("id").alias("query_id"), "label", "vector", "leaf").distinct()
    anchors = staged(anchors, "anchors")

    def narrowed(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best in each band, after a look into the own leaf has raised the bands' lower ends."""
        first = index.best(queries, k, same_label, own_leaf=True).where(F.col("rank") == k)
        known = first.groupBy("query_id").agg(F.map_from_entries(F.collect_list(F.struct("band", "score"))).alias("known"))
        raised = F.transform("bands", lambda b: b.withField("low", F.greatest(b["low"], F.coalesce(F.col("known")[b["band"]], b["low"]))))
        ready = staged(queries.join(known, "query_id", "left").withColumn("bands", raised).drop("known"), "queries")
        return index.best(ready, k, same_label, own_leaf=False)

    anywhere = F.struct(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    near = staged(narrowed(anchors.withColumn("bands", _bands(anywhere)), positives, True), "positives")
    edges = F.struct(F.col("rank").alias("band"), (F.col("score") * band[0] / 100).alias("low"), (F.col("score") * band[1] / 100).alias("high"))
    asked = near.where(F.col("score") >= 0).groupBy("query_id").agg(F.collect_list(edges).alias("bands"))
    hard = narrowed(anchors.join(asked, "query_id"), negatives, False)
    kept = near.select("query_id", F.col("rank").alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(kept, ["query_id", "band"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("positive_score").cast(kind).alias("positive_score"), F.col("score").cast(kind).alias("negative_score"),
    )
