"""Interleave the documents of several sources to target weights.

Each source is cut into blocks, and every block gets a release time and a
deadline from the source's weight: block j of a source with share w may run
from j / w and must have run by (j + 1) / w.  In every slot the released block
with the earliest deadline goes next.  Since the shares add up to one, all
deadlines are met, so after any number of slots a source is less than one
block away from its share.

When a source has had its share of all its blocks, the others go on with their
weights scaled up; nothing is dropped or repeated.  Times are therefore kept on
a clock that runs faster the less weight is left: on it, the release times and
deadlines of a source never change.

The choice of each slot depends on those before it, so the slots are dealt in
one pass over the blocks.  Blocks hold 64 documents, or a ten-millionth of a very
large corpus, so this pass does not grow without end.  It reads the sources in the order of their first
deadlines and holds only those that have begun and have blocks left; the slots
are written in portions and joined to the documents.

Within a source, documents are ordered by a hash of id and text.  A NULL source
is a source of its own.  Repeated rows keep places of their own; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import islice
from math import ceil, fsum, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbuspark.llm.common import identity, stored, unused_name
from nimbuspark.operators.lookups import sized_broadcast

BLOCK_DOCS = 64
#: Blocks of a corpus, beyond which they hold more documents instead.
MOST_BLOCKS = 10_000_000
#: Slots written at a time; bounds what the driver holds of the schedule.
PORTION_SLOTS = 500_000
#: Release times this close to the end of a slot count as equal to it.
ROUNDING = 1e-12

NULL_SOURCE = "null"


def stream_of(source: Column) -> Column:
    """The stream of a source; names get a prefix, so none can clash with that of NULL."""
    return F.when(source.isNull(), F.lit(NULL_SOURCE)).otherwise(F.concat(F.lit("source "), source.cast("string")))


def slots_in_turn(streams: Iterable[tuple[str, float, int]], total: float) -> Iterator[tuple[str, int]]:
    """The stream and block of each slot, earliest deadline first.

    ``streams`` gives name, weight and number of blocks, largest weight first;
    ``total`` is the sum of the weights.
    """
    streams = iter(streams)
    coming = next(streams, None)
    ready: list[tuple[float, str, int, float, int]] = []  # deadline, stream, block, weight, blocks
    waiting: list[tuple[float, str, int, float, int]] = []  # the same with the release time
    finishing: list[tuple[float, float]] = []  # when a stream's share is used up, and its weight
    active, counted = total, inf
    slot, since_slot, since = 0, 0.0, 0.0

    def begin() -> None:
        nonlocal coming
        name, weight, blocks = coming
        heappush(ready, (1 / weight, name, 0, weight, blocks))
        heappush(finishing, (blocks / weight, weight))
        coming = next(streams, None)

    while coming or ready or waiting:
        while True:  # the clock at the end of this slot
            end = since + (slot + 1 - since_slot) / active if active > 0 else inf
            while coming and 1 / coming[1] <= end:
                begin()
            if not finishing or finishing[0][0] > end:
                break
            finished, weight = heappop(finishing)
            since_slot, since = since_slot + (finished - since) * active, finished
            active -= weight
            if not coming and len(finishing) <= counted / 2:  # keeps rounding errors from adding up
                counted, active = len(finishing), fsum(weight for _, weight in finishing)
        while waiting and waiting[0][0] < end * (1 - ROUNDING):
            _, name, block, weight, blocks = heappop(waiting)
            heappush(ready, ((block + 1) / weight, name, block, weight, blocks))
        while coming and (not ready or 1 / coming[1] <= ready[0][0]):
            begin()
        _, name, block, weight, blocks = heappop(ready or waiting)
        yield name, block
        if block + 1 < blocks:
            heappush(waiting, ((block + 1) / weight, name, block + 1, weight, blocks))
        slot += 1


def docs_per_block(total: int) -> int:
    """Documents in a block, for a corpus of ``total`` documents."""
    return max(BLOCK_DOCS, ceil(total / MOST_BLOCKS))


def weighted(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """``sizes`` with the target weight of each stream.  The default grows
    slower than the sources, so that small ones are heard."""
    if weights is None:
        return sizes.withColumn("weight", F.sqrt("count"))
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive; leave out the documents of sources that are not wanted")
    given = [(NULL_SOURCE if name is None else f"source {name}", float(weight)) for name, weight in weights.items()]
    given = sizes.sparkSession.createDataFrame(given, "stream string, weight double")
    return sizes.join(given, "stream", "left").fillna(float(min(weights.values())), "weight")


def dealt_slots(spark: SparkSession, streams: DataFrame) -> DataFrame:
    """``in_stream``, ``in_block`` and ``slot`` of every block of ``streams``
    (``stream``, ``weight``, ``blocks``), marked for broadcast when small."""
    total, n_blocks = streams.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.coalesce(F.sum("blocks"), F.lit(0))).first()
    ordered = streams.select("stream", "weight", "blocks").orderBy(F.desc("weight"), "stream")
    turns = slots_in_turn(map(tuple, ordered.toLocalIterator()), total)
    portions = [spark.createDataFrame([], "in_stream string, in_block long, slot long")]
    for first in range(0, n_blocks, PORTION_SLOTS):
        names, blocks = zip(*islice(turns, PORTION_SLOTS))
        portion = pa.table({"in_stream": pa.array(names, pa.string()), "in_block": pa.array(blocks, pa.int64()),
                            "slot": pa.array(range(first, first + len(names)), pa.int64())})
        portions.append(stored(spark.createDataFrame(portion), "slots"))
    return sized_broadcast(reduce(DataFrame.union, portions), known_rows=n_blocks)


def scheduled(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int | None = None,
              source: str = "source", doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of ``stream``, ``block``, ``slot`` and
    ``position``, and the name of that column.

    ``weights`` maps sources to positive target weights; sources without one
    get the smallest.  Without it, a source weighs the square root of its size.
    ``block_docs`` is the size of a block, by default that of ``docs_per_block``.
    Positions order the documents; they skip numbers only where a source's
    last block is not full.
    """
    plan, stream, slice_, order, rank, before_ = (
        unused_name(docs, n) for n in ("_plan", "_stream", "_slice", "_order", "_rank", "_before"))
    in_stream, in_block, slot, of_stream, of_slice = (
        unused_name(docs, n) for n in ("_in_stream", "_in_block", "_slot", "_of_stream", "_of_slice"))
    sizes = stored(docs.groupBy(stream_of(docs[source]).alias("stream")).count(), "source-sizes")
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    block_docs = block_docs or docs_per_block(total)
    slots = dealt_slots(docs.sparkSession, weighted(sizes, weights).withColumn("blocks", F.ceil(F.col("count") / block_docs)))
    slots = slots.toDF(in_stream, in_block, slot)

    # Rank the documents of a source: count them by slice of their hashed order, then number them inside slices.
    # There are as many slices as documents in each, so neither step puts a large source into one task.
    placed = docs.withColumn(stream, stream_of(docs[source])).withColumn(
        order, F.xxhash64(identity(docs[doc_id], docs[text])))
    slices = max(1, round(total ** 0.5))
    placed = placed.withColumn(slice_, F.floor((F.col(order) / 2.0 ** 64 + 0.5) * slices))
    before = Window.partitionBy("of_stream").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(F.col(stream).alias("of_stream"), F.col(slice_).alias("of_slice")).agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("of_stream", "of_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).toDF(
        of_stream, of_slice, before_)
    placed = placed.withColumn(rank, F.row_number().over(Window.partitionBy(stream, slice_).orderBy(order)) - 1)

    out = placed.join(starts, (F.col(stream) == F.col(of_stream)) & (F.col(slice_) == F.col(of_slice)))
    place = F.col(before_) + F.col(rank)
    block = F.floor(place / block_docs)
    out = out.join(slots, (F.col(stream) == F.col(in_stream)) & (block == F.col(in_block)))
    position = F.col(slot) * block_docs + F.pmod(place, F.lit(block_docs))
    return out.select(*(docs[c] for c in docs.columns), F.struct(
        F.col(stream).alias("stream"), block.alias("block"), F.col(slot).alias("slot"), position.alias("position")).alias(plan)), plan


def mixing_schedule(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int | None = None,
                    source: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``source``, ``stream``, ``block``,
    ``slot`` and ``position``."""
    planned, plan = scheduled(docs, weights, block_docs, source, doc_id, text)
    return planned.select(planned[doc_id].alias("doc_id"), planned[source].alias("source"), f"{plan}.*")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int | None = None,
          source: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` in scheduled order: each partition, and each file written from
    it, is a stretch of the mixture."""
    planned, plan = scheduled(docs, weights, block_docs, source, doc_id, text)
    position = F.col(plan)["position"]
    return planned.repartitionByRange(position).sortWithinPartitions(position).drop(plan)
