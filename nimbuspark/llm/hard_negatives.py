"""Mine hard negatives for contrastive training.

For each anchor the nearest vectors of its own label are its positives.  A hard
negative of an anchor and a positive has another label and scores almost as
high as the positive, but not higher than a given share of its score: a vector
above that may be a mislabelled positive, one far below teaches nothing.

All vectors are written as blocks in the order of a Hilbert curve through the
dimensions that vary most, so that a block holds vectors close to each other.
Each block has a zone map: the least and greatest value of every dimension.
Interval arithmetic on it bounds the score of an anchor with every vector of
the block.  A search first reads the most promising block of each window, which
gives a score that the best few must reach, and then exactly the blocks whose
bounds say that they may hold a better one.  The result is that of comparing
each anchor with all vectors.

A score is the inner product of the components times ``scale``, rounded down,
so it is a whole number and exact.

Odd input: rows without a label or a vector, or with a component that is NULL,
not finite or beyond 10,000, take no part; missing components count as zero; of
rows with the same id, the one with the lowest label and vector counts; without
anchors or positives the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbuspark.llm.common import stored

#: Vectors in a block, unless that made more than MOST_BLOCKS; the zone maps of so many fit any task.
BLOCK_ROWS, MOST_BLOCKS = 2048, 20_000
#: Searches compared with a block at a time, about.
SEARCHES_AT_ONCE = 4096
#: Dimensions and bits of each that the curve runs through.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
LARGEST_COMPONENT = 10_000


def usable_vectors(vectors: DataFrame, scale: int, vec_id: str, embedding: str, label: str) -> DataFrame:
    """``id``, ``label`` and whole-numbered ``vector`` of the rows that take part."""
    x = vectors[embedding]
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    rows = vectors.where(vectors[vec_id].isNotNull() & vectors[label].isNotNull() & F.forall(x, lambda v: F.abs(v) <= LARGEST_COMPONENT))
    rows = rows.select(vectors[vec_id].cast("long").alias("id"), F.struct(vectors[label].cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hilbert_rank(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (rows of numbers below 2**bits) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations of all finer levels
        for i in range(len(x)):
            turned = (x[i] & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swapped)
            x[i] ^= swapped
        bit >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    rank = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            rank = rank << 1 | (axis >> level & 1)
    return rank


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of equal width; doubles hold their inner products exactly."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def candidate_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Blocks of vectors in curve order: ``block``, the zone map ``low`` and
    ``high``, and ``ids``, ``labels`` and ``vectors``; and the width of a vector."""
    spread = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("variance")).collect()  # one row per dimension
    width = max((row["at"] for row in spread), default=-1) + 1
    chosen = sorted(spread, key=lambda row: (-row["variance"], row["at"]))[:CURVE_DIMENSIONS]
    axes, low = [row["at"] for row in chosen], np.array([row["low"] for row in chosen], float)
    step = np.array([row["high"] - row["low"] + 1 for row in chosen], float) / (1 << CURVE_BITS)

    def rank(rows: pd.Series) -> pd.Series:
        if not axes:
            return pd.Series(0, index=rows.index)
        return pd.Series(hilbert_rank(np.floor((matrix(rows, width)[:, axes] - low) / step).clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    def pack(frames):
        task, n, held = TaskContext.get().partitionId(), 0, pd.DataFrame()
        for frame in frames:
            held = pd.concat([held, frame], ignore_index=True)
            while len(held) >= block_rows:
                yield block(held[:block_rows], task << 32 | n)
                held, n = held[block_rows:], n + 1
        if len(held):
            yield block(held, task << 32 | n)

    def block(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        rows = rows.sort_values("id")
        values = matrix(rows["vector"], width)
        return pd.DataFrame({"block": [number], "low": [values.min(axis=0)], "high": [values.max(axis=0)], "ids": [rows["id"].to_numpy()],
                             "labels": [rows["label"].to_numpy()], "vectors": [values.astype(np.int32).tobytes()]})

    ranked = stored(vectors.withColumn("rank", F.pandas_udf(rank, "long")("vector")), "ranked-vectors")
    packed = ranked.repartitionByRange("rank", "id").sortWithinPartitions("rank", "id").mapInPandas(
        pack, "block long, low array<double>, high array<double>, ids array<long>, labels array<long>, vectors binary")
    return stored(packed, "vector-blocks"), width


class ZoneMaps:
    """The least and greatest components of every block."""

    def __init__(self, blocks: DataFrame, width: int):
        rows = blocks.select("block", "low", "high").collect()  # at most about MOST_BLOCKS
        self.blocks = np.array([row["block"] for row in rows], np.int64)
        self.low, self.high = (np.array([row[c] for row in rows], float).reshape(len(rows), width).T for c in ("low", "high"))
        self.width = width

    def bounds(self, vectors) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each vector can have in each block."""
        x = matrix(vectors, self.width)
        up, down = np.maximum(x, 0), np.minimum(x, 0)
        return up @ self.low + down @ self.high, up @ self.high + down @ self.low

    def to_read(self, searches: pd.DataFrame) -> list[np.ndarray]:
        """The blocks that may hold a score of each search: at first only the
        most promising, later all others that may do better than ``reached``."""
        found = []
        for start in range(0, len(searches), 256):
            part = searches[start:start + 256]
            least, most = self.bounds(part["vector"])
            for i, row in enumerate(part.itertuples(index=False)):
                may = np.flatnonzero((most[i] >= row.least) & (least[i] <= row.most))
                best = may[most[i][may].argmax()] if len(may) else -1
                found.append(self.blocks[may[may == best] if row.first else may[(may != best) & (most[i][may] >= row.reached)]])
        return found


SCORED = "anchor_id long, positive_id long, id long, score long"


def best_of_block(block: pd.DataFrame, searches: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each search."""
    if not len(block) or not len(searches):
        return pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in SCORED.split(", ")})
    ids, labels = block["ids"][0], block["labels"][0]
    values = np.frombuffer(block["vectors"][0], np.int32).reshape(len(ids), -1)
    scores = (matrix(searches["vector"], values.shape[1]) @ values.T.astype(float)).astype(np.int64)
    fits = (labels == searches["label"].to_numpy()[:, None]) == same_label
    fits &= (ids != searches["anchor_id"].to_numpy()[:, None])
    fits &= (scores >= searches["least"].to_numpy()[:, None]) & (scores <= searches["most"].to_numpy()[:, None])
    # Scores first, then the smaller id: ids ascend within a block.
    order = np.where(fits, scores * len(ids) + np.arange(len(ids))[::-1], np.iinfo(np.int64).min)
    top = np.argpartition(order, -min(k, len(ids)), axis=1)[:, -k:]
    search, place = np.nonzero(np.take_along_axis(fits, top, axis=1))
    at = top[search, place]
    return pd.DataFrame({"anchor_id": searches["anchor_id"].to_numpy()[search], "positive_id": searches["positive_id"].to_numpy()[search],
                         "id": ids[at], "score": scores[search, at]})


def best_in_window(searches: DataFrame, blocks: DataFrame, zones: ZoneMaps, k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest scores of each search with vectors of the same label
    (or of others), ties by smaller id: ``anchor_id``, ``positive_id``, ``id``,
    ``score`` and ``rank``.

    ``searches`` has ``anchor_id``, ``positive_id``, ``label``, ``vector`` and
    the window from ``least`` to ``most``.
    """
    key = ["anchor_id", "positive_id"]
    chunks = max(1, searches.count() // SEARCHES_AT_ONCE)
    searches = searches.withColumn("chunk", F.pmod(F.xxhash64(*key), F.lit(chunks)))
    to_read = F.pandas_udf(lambda rows: pd.Series(zones.to_read(rows), dtype=object), "array<long>")

    def read(wanted: DataFrame) -> DataFrame:
        chosen = to_read(F.struct("vector", "least", "most", "reached", "first"))
        requests = wanted.withColumn("block", F.explode(chosen)).select(*searches.columns, "block")
        requests = stored(requests, "block-requests")
        payload = blocks.select("block", "ids", "labels", "vectors").join(
            requests.select("block", F.col("chunk").alias("for_chunk")).distinct(), "block")
        found = payload.groupBy("block", "for_chunk").cogroup(requests.groupBy("block", "chunk")).applyInPandas(
            lambda block, wanted: best_of_block(block, wanted, k, same_label), SCORED)
        return stored(found, "block-scores")

    first = read(searches.withColumn("reached", F.lit(0.0)).withColumn("first", F.lit(True)))
    reached = first.groupBy(*key).agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("reached"))
    rest = searches.join(reached, key, "left").withColumn("reached", F.coalesce("reached", F.lit(float("-inf"))))
    best = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    both = first.unionByName(read(rest.withColumn("first", F.lit(False))))
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding",
                   label: str = "label", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its first ``positives`` vectors of the same
    label, the first ``negatives`` vectors of other labels whose score is
    within ``window`` (percent of the positive's score).

    ``is_anchor`` tells from its id whether a vector is an anchor.
    """
    usable = stored(usable_vectors(vectors, scale, vec_id, embedding, label), "usable-vectors")
    blocks, width = candidate_blocks(usable, max(block_rows, usable.count() // MOST_BLOCKS))
    zones = ZoneMaps(blocks, width)
    anchors = usable.where(is_anchor(F.col("id"))).withColumnRenamed("id", "anchor_id")
    everything = F.lit(-2 ** 62).alias("least"), F.lit(2 ** 62).alias("most")
    near = best_in_window(anchors.select("anchor_id", F.lit(-1).cast("long").alias("positive_id"), "label", "vector", *everything),
                          blocks, zones, positives, same_label=True)
    near = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    least, most = (F.col("positive_score") * percent / 100 for percent in window)
    searches = near.join(anchors, "anchor_id").select(
        "anchor_id", "positive_id", "label", "vector", F.ceil(least).alias("least"), F.floor(most).alias("most"))
    found = best_in_window(searches, blocks, zones, negatives, same_label=False)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
