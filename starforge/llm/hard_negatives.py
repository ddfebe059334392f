"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers, found by table lookups (the "four Russians" way). For
every eight dimensions, a table holds the sums of all 256 subsets of an anchor's components. A row's
components are cut into bit planes; eight bits of a plane are one byte, which picks the subset to add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import new_run_folder

# Anchors that are broadcast at once, anchors whose tables are in memory at once, and rows scored at once.
BLOCK_ANCHORS = 8192
TABLE_ANCHORS = 256
CHUNK_ROWS = 512
# Scaled components beyond this could make a score overflow 64 bits.
LARGEST = 1 << 24

NONE = -(1 << 62)
PLACED_SCHEMA = "slot long, score long, item_id long"
RESULT_SCHEMA = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                 "negative_score long")


def scaled_vectors(column: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """floor(scale * x) of each vector's components; short vectors are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    longest = int(sizes.max()) if len(sizes) else 0
    width = longest if width is None else width
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), max(width, longest)), np.int64)
    starts = np.cumsum(sizes) - sizes
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(starts, sizes)] = flat
    return out[:, :width]


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Two's-complement bits of the components, most significant plane first, packed into a byte
    for every eight dimensions: (planes, groups, rows)."""
    low, high = (int(vectors.min()), int(vectors.max())) if vectors.size else (0, 0)
    planes = max((-low - 1).bit_length() if low < 0 else 0, high.bit_length() if high > 0 else 0) + 1
    bits = [np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little").T
            for p in range(planes - 1, -1, -1)]
    return np.stack(bits)


class SubsetSums:
    """Tables of a few anchors: for each eight dimensions, the sum of every subset of components."""

    def __init__(self, anchors: np.ndarray):
        self.reach = int(np.abs(anchors).sum(axis=1).max()) if anchors.size else 0
        self.count, self.tables = len(anchors), []
        for first in range(0, anchors.shape[1], 8):
            table = np.zeros((1, len(anchors)), np.int64)
            for component in anchors[:, first:first + 8].T:
                table = np.concatenate([table, table + component])
            self.tables.append(table)

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Inner products (rows, anchors) with the rows behind `planes`, by lookups, additions and shifts."""
        kind = np.int32 if self.reach << planes.shape[0] < 1 << 31 else np.int64
        if self.tables and self.tables[0].dtype != kind:
            self.tables = [t.astype(kind) for t in self.tables]
        total = np.zeros((planes.shape[2], self.count), kind)
        found = np.empty_like(total)
        for number, plane in enumerate(planes):
            total <<= 1
            for table, picks in zip(self.tables, plane):
                np.take(table, picks, axis=0, out=found, mode="clip")
                # The first plane holds the signs, which count negatively.
                (np.subtract if number == 0 else np.add)(total, found, out=total)
        return total


class Best:
    """The `keep` highest scores of each slot, ties by smaller id."""

    def __init__(self, slots: int, keep: int):
        self.scores = np.full((slots, keep), NONE, np.int64)
        self.ids = np.zeros((slots, keep), np.int64)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        keep, touched = self.scores.shape[1], np.unique(slots)
        slots = np.concatenate([slots, np.repeat(touched, keep)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort([ids, -scores, slots])
        slots, scores, ids = slots[order], scores[order], ids[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        first = rank < keep
        self.scores[slots[first], rank[first]], self.ids[slots[first], rank[first]] = scores[first], ids[first]

    def rows(self) -> pa.RecordBatch:
        slots, places = np.nonzero(self.scores > NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(self.scores[slots, places]), pa.array(self.ids[slots, places])],
            ["slot", "score", "item_id"])


class Anchors:
    """A block of anchors that is broadcast to all tasks."""

    def __init__(self, table: pa.Table, scale: int):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("item_id", "label"))
        self.vectors, self.scale = scaled_vectors(table.column("vector"), scale), scale

    def scored(self, batch: pa.RecordBatch, same_label: bool
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of scores: anchor numbers, row ids, scores (rows, anchors), and which of them count.
        Those are the other rows of the anchor's label or the rows of different labels."""
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        vectors = scaled_vectors(batch.column(2), self.scale, self.vectors.shape[1])
        every = np.arange(len(self.ids)), np.arange(len(ids))
        groups = ([(np.flatnonzero(self.labels == x), np.flatnonzero(labels == x))
                   for x in np.intersect1d(self.labels, labels)] if same_label else [every])
        for anchors, rows in groups:
            planes = bit_planes(vectors[rows])
            for first in range(0, len(anchors), TABLE_ANCHORS):
                own = anchors[first:first + TABLE_ANCHORS]
                sums = SubsetSums(self.vectors[own])
                for start in range(0, len(rows), CHUNK_ROWS):
                    some = rows[start:start + CHUNK_ROWS]
                    counts = (ids[some, None] != self.ids[own] if same_label else labels[some, None] != self.labels[own])
                    yield own, ids[some], sums.scores(planes[:, :, start:start + CHUNK_ROWS]), counts


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    """The best rows of each slot over all tasks, ranked from 1."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _positives(rows: DataFrame, anchors: Anchors, keep: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(shared.value.ids), keep)
        for batch in batches:
            for own, ids, scores, counts in shared.value.scored(batch, same_label=True):
                row, at = np.nonzero(counts & (scores >= best.scores[own, -1]))
                if len(row):
                    best.offer(own[at], scores[row, at].astype(np.int64), ids[row])
        yield best.rows()

    return _ranked(rows.mapInArrow(search, PLACED_SCHEMA), keep)


def _negatives(rows: DataFrame, anchors: Anchors, positives: np.ndarray, keep: int, low: int, high: int) -> DataFrame:
    """`positives` holds a score for each anchor and rank; `NONE` where there are fewer."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, positives))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = shared.value
        ranks = positives.shape[1]
        best = Best(positives.size, keep)
        missing = positives == NONE
        lowest = np.where(missing, 1, -(-low * positives // 100))
        highest = np.where(missing, 0, high * positives // 100)
        for batch in batches:
            for own, ids, scores, counts in anchors.scored(batch, same_label=False):
                for rank in range(ranks):
                    slots = own * ranks + rank
                    least = np.maximum(lowest[own, rank], best.scores[slots, -1])
                    row, at = np.nonzero((scores >= least) & (scores <= highest[own, rank]) & counts)
                    if len(row):
                        best.offer(slots[at], scores[row, at].astype(np.int64), ids[row])
        yield best.rows()

    return _ranked(rows.mapInArrow(search, PLACED_SCHEMA), keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, scale: int = 256) -> DataFrame:
    """The best negatives of every anchor and positive in `rows` (item_id, label, vector).

    An anchor's positives are the `positives` highest-scoring other rows of its label. For each, the
    result holds the `negatives` highest-scoring rows of other labels whose score is `low` to `high`
    percent of the positive's. Ties go to the smaller id. Components count as floor(scale * x).

    Rows without an id, label or vector take no part, nor do those with a component that is null, not
    finite or beyond 2**24 after scaling. Shorter vectors count as filled with zeros. Every row counts
    for itself: a repeated row can be found twice, and a repeated anchor has its results twice. Rows with
    the anchor's own id are never its positives.

    Anchors are broadcast in blocks of bounded size, and each block is scored against all rows where they
    lie, so rows are never shuffled. The work grows with anchors times rows.
    """
    spark = rows.sparkSession
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    rows = rows.select(F.col("item_id").cast("long").alias("item_id"), F.col("label").cast("long").alias("label"),
                       F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("item_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    chosen, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    folder = new_run_folder(spark, "negatives")
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    if not blocks:
        return spark.createDataFrame([], RESULT_SCHEMA)
    (chosen.repartition(blocks).withColumn("block", F.spark_partition_id())
     .write.parquet(f"{folder}/anchors"))
    staged = spark.read.parquet(f"{folder}/anchors")
    for block in range(blocks):
        anchors = Anchors(staged.where(F.col("block") == block).drop("block").toArrow(), scale)
        found = _positives(rows, anchors, positives).toArrow()
        slot, rank, score, item = (found.column(c).to_numpy() for c in ("slot", "rank", "score", "item_id"))
        scores, items = np.full((len(anchors.ids), positives), NONE, np.int64), np.zeros((len(anchors.ids), positives), np.int64)
        scores[slot, rank - 1], items[slot, rank - 1] = score, item
        names = spark.createDataFrame(pa.table({
            "slot": slot * positives + rank - 1, "anchor_id": anchors.ids[slot], "positive_id": item, "positive_score": score}))
        best = _negatives(rows, anchors, scores, negatives, low, high)
        # At most BLOCK_ANCHORS * positives names, so they can always be broadcast.
        (best.join(F.broadcast(names), "slot")
         .select("anchor_id", "positive_id", "rank", F.col("item_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.parquet(f"{folder}/found/block={block}"))
    return spark.read.schema(RESULT_SCHEMA).parquet(*[f"{folder}/found/block={b}" for b in range(blocks)])
