"""Hard negatives for contrastive training, searched with an inverted multi-index."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Codewords of each half space; the index has this number squared of cells.
CODEWORDS = 16
FITTED_VECTORS = 10_000
ROWS_PER_BLOCK = 50_000
ANCHORS_PER_GROUP = 10_000
#: Rows whose scores an anchor gathers before it looks at its windows again.
STRIDE = 4_096
MATCH = "anchor long, window int, id long, score long"


class MultiIndex(NamedTuple):
    """Codebooks of both half spaces and, for each codeword, the distance of its farthest vector."""

    books: tuple[np.ndarray, np.ndarray]
    radii: np.ndarray

    def cells(self, vector: np.ndarray) -> Iterator[tuple[int, float]]:
        """All cells with an upper bound on the scores in them, highest bounds first.

        A half's bound is its product with the codeword plus its length times the codeword's radius. The heap walks
        the pairs of both sorted lists, and a pair enters once both pairs before it have left.
        """
        order, bounds = [], []
        for half, book, radius in zip(np.split(vector, [self.books[0].shape[1]]), self.books, self.radii):
            bound = book @ half + np.sqrt(half @ half) * radius
            order.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[order[-1]].tolist())
        (first, second), (high, low), size = (o.tolist() for o in order), bounds, len(order[0])
        taken = [0] * (size + 1)  # how many second codewords each first one has given
        taken[-1] = size
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield first[i] * size + second[j], -bound
            taken[i] = j + 1
            if i + 1 < size and taken[i + 1] == j:
                heapq.heappush(heap, (-high[i + 1] - low[j], i + 1, j))
            if j + 1 < size and taken[i - 1] > j + 1:
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ book.T + (book ** 2).sum(1)


def codebook(rows: np.ndarray, size: int) -> np.ndarray:
    """``size`` means of clusters (fewer rows repeat themselves)."""
    book = rows[np.random.default_rng(3).permutation(max(len(rows), size)) % len(rows)][:size].copy()
    for _ in range(10):
        nearest = distances(rows, book).argmin(1)
        filled = np.unique(nearest)
        book[filled] = [rows[nearest == k].mean(0) for k in filled]
    return book


def usable_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: float) -> DataFrame:
    """``row`` (a number of its own), ``id``, ``label`` and ``vector`` (floor of the scaled components) of rows that take part."""
    x = F.col("vector")
    whole = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    sizes = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return whole.where(F.size("vector") == (sizes[0]["size"] if sizes else 0)).select(
        F.monotonically_increasing_id().alias("row"), "id", "label",
        F.transform(x, lambda v: F.floor(v * F.lit(scale)).cast("double")).alias("vector"))


def coded_rows(rows: DataFrame, books: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The rows with their ``cell`` and the distances ``far0`` and ``far1`` of their halves from its codewords."""
    def code(batches):
        for batch in batches:
            if batch.num_rows:
                halves = np.split(as_matrix(batch.column("vector")), [books[0].shape[1]], axis=1)
                codes = [distances(half, book).argmin(1) for half, book in zip(halves, books)]
                far = [np.sqrt(((half - book[c]) ** 2).sum(1)) for half, book, c in zip(halves, books, codes)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array((codes[0] * CODEWORDS + codes[1]).astype(np.int32)), *map(pa.array, far)],
                    names=[*batch.schema.names, "cell", "far0", "far1"])

    return rows.mapInArrow(code, "row long, id long, label string, vector array<double>, cell int, far0 double, far1 double")


def deal(counts: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """First part and number of parts of each cell, so that no part has many more than ``size`` rows.

    Neighbouring small cells share a part; a larger cell is spread over several of its own.
    """
    first, parts, part, filled = [], [], 0, 0
    for count in counts.tolist():
        own = -(-count // size)
        if filled and filled + count > size:
            part, filled = part + 1, 0
        first.append(part)
        parts.append(max(own, 1))
        filled += count
        if own > 1:
            part, filled = part + own, 0
    return first, parts


def place(first: list[int], parts: list[int]) -> Column:
    """The part of a row, by its cell and a hash of its number."""
    at = F.col("cell") + 1
    return F.element_at(F.lit(first), at) + F.pmod(F.xxhash64("row"), F.element_at(F.lit(parts), at)).cast("int")


def best_in_windows(scores: np.ndarray, ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, best: list, k: int) -> None:
    """Merge the ``k`` best rows within each window into ``best``; equal scores go to smaller ids."""
    for w, (low, high) in enumerate(zip(lows, highs)):
        own = np.flatnonzero((scores >= low) & (scores <= high))
        if len(own):
            s, i = np.append(best[w][0], scores[own]), np.append(best[w][1], ids[own])
            order = np.lexsort((i, -s))[:k]
            best[w] = s[order], i[order]


def search_windows(index: MultiIndex, vector: np.ndarray, own_id: int, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int,
                   rows: np.ndarray, ids: np.ndarray, cells: dict[int, tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scores and ids of the ``k`` best ``allowed`` rows whose score lies in each window.

    Cells are visited from the highest bound down. A window is certified once its k-th best score, or its lower end,
    lies above the next bound; the search stops when all are.
    """
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(lows)
    lows, found, gathered = lows.copy(), [], 0
    slack = 1e-6 * (1 + np.abs(vector).sum())

    def merge() -> None:
        scores, at = np.concatenate([rows[a:b] @ vector for a, b in found]), np.concatenate([np.arange(a, b) for a, b in found])
        near = (scores >= lows.min()) & allowed[at] & (ids[at] != own_id)
        best_in_windows(scores[near], ids[at[near]], lows, highs, best, k)
        for w, (s, _) in enumerate(best):
            if len(s) == k:
                lows[w] = max(lows[w], s[-1])

    for cell, bound in index.cells(vector):
        if bound + slack < lows.min():
            break
        if cell in cells:
            found.append(cells[cell])
            gathered += cells[cell][1] - cells[cell][0]
            if gathered >= STRIDE:
                merge()
                found, gathered = [], 0
    if found:
        merge()
    return best


def nearest_in_windows(coded: DataFrame, index: MultiIndex, counts: np.ndarray, sample: dict[str, np.ndarray], anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and window, the ``k`` rows of the same or of another label with the highest scores in it.

    ``anchors`` has row, id, label, vector, cell and the windows' ends ``lows`` and ``highs``. Anchors and rows are dealt by
    cell into groups and blocks of bounded size. Sampled rows give each window a score to beat; a group is sent only
    to blocks with a cell that one of its anchors has to visit.
    """
    per_cell = np.zeros(CODEWORDS ** 2, np.int64)
    for r in anchors.groupBy("cell").count().collect():
        per_cell[r["cell"]] = r["count"]
    tasks = 2 * coded.sparkSession.sparkContext.defaultParallelism
    blocks = deal(counts, min(ROWS_PER_BLOCK, max(2_000, int(counts.sum()) // tasks)))
    anchors = anchors.withColumn("part", place(*deal(per_cell, ANCHORS_PER_GROUP)))

    def raise_lows(batches):
        for batch in batches:
            vectors, labels, ids = as_matrix(batch.column("vector")), batch.column("label").to_pylist(), batch.column("id").to_pylist()
            lows, visits = [], []
            for vector, label, own, low, high in zip(vectors, labels, ids, batch.column("lows").to_pylist(), batch.column("highs").to_pylist()):
                low, high = np.array(low), np.array(high)
                usable = ((sample["label"] == label) == same_label) & (sample["id"] != own)
                best = [(np.zeros(0), np.zeros(0, np.int64))] * len(low)
                best_in_windows(sample["vector"][usable] @ vector, sample["id"][usable], low, high, best, k)
                low = np.array([max(a, s[-1]) if len(s) == k else a for a, (s, _) in zip(low, best)])
                slack = 1e-6 * (1 + np.abs(vector).sum())
                own_cells = []
                for cell, bound in index.cells(vector):
                    if bound + slack < low.min():
                        break
                    own_cells.append(cell)
                lows.append(low.tolist())
                visits.append(own_cells)
            table = batch.drop_columns(["lows"])
            yield pa.RecordBatch.from_arrays([*table.columns, pa.array(lows, pa.list_(pa.float64())), pa.array(visits, pa.list_(pa.int32()))],
                                             names=[*table.schema.names, "lows", "visits"])

    fields = "row long, id long, label string, vector array<double>, cell int, highs array<double>, part int, lows array<double>, visits array<int>"
    ready = materialize(anchors.select("row", "id", "label", "vector", "cell", "lows", "highs", "part").mapInArrow(raise_lows, fields))
    wanted = ready.select(F.col("part").alias("group"), F.explode("visits").alias("cell")).distinct()
    at = F.col("cell") + 1
    first_block = F.element_at(F.lit(blocks[0]), at)
    routes = wanted.select("group", F.explode(F.sequence(first_block, first_block + F.element_at(F.lit(blocks[1]), at) - 1)).alias("block")).distinct()
    left = ready.drop("visits", "cell").withColumnRenamed("part", "group").join(routes, "group")
    right = coded.select("id", "label", "vector", "cell", place(*blocks).alias("block")).join(wanted, "cell")

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [], [], [], []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("cell")
            vectors, ids, cells = as_matrix(rows["vector"]), rows["id"].to_numpy(), rows["cell"].to_numpy()
            borders = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            spans = {int(cells[a]): (a, b) for a, b in zip(borders, borders[1:])}
            names, codes = np.unique(rows["label"].to_numpy(zero_copy_only=False), return_inverse=True)
            allowed = {name: (codes == i) == same_label for i, name in enumerate(names)}
            every = np.full(len(codes), not same_label)
            columns = [anchors[c].to_pylist() for c in ("row", "id", "label", "lows", "highs")]
            for vector, row, own, label, lows, highs in zip(as_matrix(anchors["vector"]), *columns):
                best = search_windows(index, vector, own, allowed.get(label, every), np.array(lows), np.array(highs), k, vectors, ids, spans)
                for w, (scores, found) in enumerate(best):
                    for column, values in zip(out, ([row] * len(found), [w] * len(found), found.tolist(), scores.astype(np.int64).tolist())):
                        column.extend(values)
        return pa.table([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["anchor", "window", "id", "score"])

    keys = ["group", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, MATCH)
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, rows of other labels that score almost as high.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Scores are integer inner
    products of the scaled vectors; equal ones go to the smaller id. A negative scores at most as high as the positive and at
    least ``least_percent`` of it. ``is_anchor`` is a condition on the id, named ``id``.

    The codebooks are fitted on a bounded sample of rows; they decide how much is skipped, never the result.
    Rows whose id, label or vector is null, or whose vector has a null, NaN or infinite component or another length than most,
    take no part. Rows that repeat an id are rows of their own, but never match their own id. Anchors without a positive,
    and positives without a negative, give no rows, nor does an empty table; other columns are ignored. Scores must be below 2**53.
    """
    spark = vectors.sparkSession
    rows = usable_rows(vectors, id_col, vector_col, label_col, scale)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FITTED_VECTORS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    fitted = as_matrix(sample["vector"])
    books = tuple(codebook(half, CODEWORDS) for half in np.split(fitted, [fitted.shape[1] // 2], axis=1))
    known = {"vector": fitted, "id": sample["id"].to_numpy(), "label": sample["label"].to_numpy(zero_copy_only=False)}
    coded = materialize(coded_rows(rows, books))
    counts, radii = np.zeros(CODEWORDS ** 2, np.int64), np.zeros((2, CODEWORDS))
    for r in coded.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("far0").alias("far0"), F.max("far1").alias("far1")).collect():
        counts[r["cell"]] = r["rows"]
        for half, code in enumerate(divmod(r["cell"], CODEWORDS)):
            radii[half, code] = max(radii[half, code], r[f"far{half}"])
    index = MultiIndex(books, radii)
    anchors = coded.where(is_anchor).drop("far0", "far1")
    whole = anchors.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    best = materialize(nearest_in_windows(coded, index, counts, known, whole, positives, True))
    windows = best.where("score >= 0").groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found")).select(
        F.col("anchor").alias("row"),
        F.transform("found", lambda p: F.ceil(p["score"] * least_percent / F.lit(100)).cast("double")).alias("lows"),
        F.transform("found", lambda p: p["score"].cast("double")).alias("highs"))
    hard = nearest_in_windows(coded, index, counts, known, anchors.join(windows, "row"), negatives, False)
    return (
        hard.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(best.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "place"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
