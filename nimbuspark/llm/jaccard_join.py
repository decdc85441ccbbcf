"""Join documents whose word n-grams overlap, by a prefix tree of their sets.

A document is the set of its distinct word n-grams.  Two documents link when
the intersection holds at least a given percentage of the union.

The join itself runs over blocks of sets that may be similar.  A set is written
as its differences from what most sets of its block hold, so near copies are
short.  All are written in one order, the most frequent difference of the block
first, and stored in a trie, so sets that begin alike share a path.
Every set walks down the trie with its overlap so far; a path shared by many
sets is compared once.  A subtree is left when the overlap and what remains on
either side cannot reach the percentage for any set below, or when all sets
below already hang together with the one that walks.

Blocks come from a rule that misses no link.  Similar sets of n n-grams differ
in at most k of them.  The range of n-gram hashes is cut into k + 1 parts, so
on at least one part the two sets are equal.  Parts with hardly any n-grams would
bring unrelated sets together, the more the larger the table.  So there are some
spare parts, and a set leaves out its slight ones.  Two similar sets could agree
on nothing else only if both have more slight parts than spare ones; such sets
are also cut in other ways, and in the last way leave out nothing.  Sets that
agree on a part hang together, and each set goes to the one block of all sets it
hangs together with.  Only documents that are alike over much of their length share a part, so
blocks are small; a common passage does not join them.  Very large blocks are
dealt into tiles, and every two tiles are joined by a task of their own.

Equal sets are merged first, so copies are never compared.  Results are links
that connect all similar documents, not all pairs of them.

Odd input: a text with fewer words than an n-gram is one n-gram; without words
(also NULL) the set is empty and links with nothing; repeated rows link; a NULL
id never names a component that has another id; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbuspark.llm.common import identity, limit_text_batches, stored
from nimbuspark.llm.components import connected_components
from nimbuspark.llm.simhash import merge
from nimbuspark.operators.lookups import sized_broadcast

# --- sets and signatures -----------------------------------------------------------

MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose every bit depends on all bits of ``x``."""
    for multiplier in MULTIPLIERS[:2]:
        x = (x ^ (x >> np.uint64(32))) * multiplier
    return x ^ (x >> np.uint64(29))


def ngram_sets(texts: pd.Series, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of the distinct n-grams of each text, A-Z in lower
    case, one text after the other, and how many each text has."""
    found = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]  # ASCII letters and white space only
    # No word is empty, so a text filled up to one n-gram equals no longer one.
    found = [f + [b""] * (words - len(f)) if 0 < len(f) < words else f for f in found]
    count = np.array([max(0, len(f) - words + 1) for f in found], np.int64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, chain.from_iterable(found))), np.uint64)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        grams = mixed(grams + hashes[i:i + len(grams)])
    first = np.cumsum([0, *map(len, found)])[:-1]
    grams = grams[np.repeat(first, count) + places(count)]
    ends = np.cumsum(count)
    for start, end in zip((ends - count).tolist(), ends.tolist()):
        grams[start:end].sort()
    of_text = np.repeat(np.arange(len(count)), count)
    new = np.append(True, (grams[1:] != grams[:-1]) | (of_text[1:] != of_text[:-1]))[:len(grams)]
    return grams[new], np.bincount(of_text[new], minlength=len(count))


@lru_cache(maxsize=1000)
def size_classes(percent: int, size: int) -> list[int]:
    """Lower bounds of the classes of set sizes up to that of ``size`` and the
    next; sets link only within a class or with a neighbouring one."""
    bounds = [1]
    while bounds[-1] <= size:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return [*bounds, bounds[-1] * 100 // percent + 1]


#: N-grams that a part needs to tell sets apart.
TELLING = 2
#: Ways to cut the hash range that are tried for a set with too many parts below that.
CUTS = 4


@lru_cache(maxsize=100)
def slight_share(percent: int) -> float:
    """Share of parts with fewer than ``TELLING`` n-grams to expect in the smallest sets of a class."""
    mean, share = (percent / 100) ** 2 * (100 + percent) / (200 - 2 * percent) if percent < 100 else 100.0, 0.0
    for _ in range(50):
        held = mean / (1 + share)
        share = (1 + held) * math.exp(-held)
    return share


def part_signatures(grams: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what each set holds in the parts of the hash range, for the
    parts used by its own size class and by the next, and the set of each hash.

    Similar sets that are not equal have a hash in common."""
    bounds = np.array(size_classes(percent, 1 << int(sizes.max(initial=1)).bit_length()))
    own = np.searchsorted(bounds, sizes, side="right")
    starts = np.cumsum(sizes) - sizes
    found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for upper in (own, own + 1):
        # Two sets of less than this size differ in at most so many n-grams; if in none, they are equal.
        differ = 2 * (bounds[upper] - 1) * (100 - percent) // (100 + percent)
        slight = (differ + 1) * slight_share(percent)
        spare = (slight + 2 * np.sqrt(slight)).astype(np.int64)
        sets = np.flatnonzero((sizes > 0) & (differ > 0))
        for cut in range(CUTS):
            if not len(sets):
                break
            parts = (differ + 1 + spare)[sets]
            held = grams[np.repeat(starts[sets], sizes[sets]) + places(sizes[sets])]
            mix = mixed(held + np.uint64(cut))
            where = mix if cut else held
            where = (where >> np.uint64(32)) * np.repeat(parts, sizes[sets]).astype(np.uint64) >> np.uint64(32)
            where = np.repeat(np.cumsum(parts) - parts, sizes[sets]) + where.astype(np.int64)
            order = np.argsort(where, kind="stable")
            opens = np.flatnonzero(np.append(True, np.diff(where[order]) != 0))
            sums = np.zeros(int(parts.sum()), np.uint64)
            sums[where[order][opens]] = np.add.reduceat(mix[order], opens)
            telling = np.bincount(where, minlength=len(sums)) >= TELLING
            owner = np.repeat(np.arange(len(sets)), parts)
            again = parts - np.bincount(owner[telling], minlength=len(sets)) > spare[sets]
            kept = telling | again[owner] if cut == CUTS - 1 else telling
            salt = np.repeat(upper[sets] * CUTS + cut, parts).astype(np.uint64)
            found.append(mixed(mixed(sums + salt) + places(parts).astype(np.uint64))[kept])
            owners.append(sets[owner[kept]])
            sets = sets[again]
    return np.concatenate(found).view(np.int64), np.concatenate(owners)


#: Texts whose sets are made together.
TOGETHER = 50


def described(text: Column, words: int, percent: int) -> Column:
    """Size, 128-bit hash and part signatures of a text's set."""
    def describe_some(texts: pd.Series) -> pd.DataFrame:
        grams, sizes = ngram_sets(texts, words)
        signatures, owners = part_signatures(grams, sizes, percent)
        signatures = signatures[np.argsort(owners, kind="stable")]
        return pd.DataFrame({"n": sizes, "key": [xxhash.xxh3_128_digest(s) for s in split(grams, sizes)],
                             "signatures": split(signatures, np.bincount(owners, minlength=len(sizes)))})

    def describe(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([describe_some(texts[i:i + TOGETHER]) for i in range(0, max(1, len(texts)), TOGETHER)], ignore_index=True)
    return F.pandas_udf(describe, "n long, key binary, signatures array<long>")(text)


def places(count: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the runs whose lengths are given."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def split(values: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """The runs of ``values`` whose lengths are given."""
    ends = np.cumsum(count)
    return [values[start:end] for start, end in zip((ends - count).tolist(), ends.tolist())]


# --- the trie of a task's blocks ------------------------------------------------------

#: N-grams on trie edges that are looked at together; bounds the memory of a search.
LOOKED_AT = 8_000_000


def unusual(blocks: np.ndarray, sizes: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How each set differs from what is usual in its block, as numbers of
    n-grams, and how many each set has.

    An n-gram is usual when more than half of the block's sets hold it.  A set
    differs by the usual n-grams it lacks and by the others it holds; two sets
    differ from each other exactly where these differences do.  One more number
    that all sets of a block share keeps every set from being empty.
    """
    block = np.unique(blocks, return_inverse=True)[1]
    of_set = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((grams, block[of_set]))
    opens = np.append(True, (np.diff(grams[order]) != 0) | (np.diff(block[of_set][order]) != 0))
    kind = np.empty(len(grams), np.int64)
    kind[order] = np.cumsum(opens) - 1
    of_kind = block[of_set][order][opens]
    usual = 2 * np.bincount(kind) > np.bincount(block)[of_kind]
    # A field for each set and usual n-gram of its block, set by set.
    n_usual = np.bincount(of_kind[usual], minlength=int(block.max()) + 1)
    first = np.cumsum(n_usual) - n_usual
    width = n_usual[block]
    row = np.cumsum(width) - width
    lacks = np.ones(int(width.sum()), bool)
    common = usual[kind]
    lacks[row[of_set[common]] + (np.cumsum(usual) - 1)[kind[common]] - first[block[of_set[common]]]] = False
    lacking = np.repeat(np.arange(len(sizes)), width)[lacks]
    lacked = np.flatnonzero(usual)[first[block[lacking]] + places(width)[lacks]]
    sets = np.concatenate((of_set[~common], lacking, np.arange(len(sizes))))
    kinds = np.concatenate((kind[~common], lacked, len(usual) + block))
    return kinds[np.argsort(sets, kind="stable")], np.bincount(sets)


class SetTrie:
    """The sets of several blocks in one compacted trie, sorted by path.

    A set is written as its differences from what is usual in its block
    (:func:`unusual`), so near copies have short paths.  ``path`` holds those of
    all sets in order, as ranks; a block's ranks follow those of the block before.  Nodes are sorted by level, then path:
    node i covers the sets ``first[i]`` to ``last[i]`` (exclusive) and the
    places ``low[i]`` to ``high[i]`` of their common path.
    """

    def __init__(self, blocks: np.ndarray, sizes: np.ndarray, grams: np.ndarray):
        held = sizes
        grams, sizes = unusual(blocks, sizes, grams)
        of_set = np.repeat(np.arange(len(sizes)), sizes)
        # Rank n-grams by block, then frequency, then hash.
        order = np.lexsort((grams, blocks[of_set]))
        opens = np.append(True, (np.diff(grams[order]) != 0) | (np.diff(blocks[of_set][order]) != 0))
        kind = np.cumsum(opens) - 1
        count = np.bincount(kind)
        rank = np.empty(len(count), np.int64)
        rank[np.lexsort((np.arange(len(count)), -count, blocks[of_set][order][opens]))] = np.arange(len(count))
        ranks = np.empty(len(grams), np.int64)
        ranks[order] = rank[kind]
        ranks = ranks[np.lexsort((ranks, of_set))]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        written = ranks.astype(">u4")
        self.original = np.array(sorted(range(len(sizes)), key=lambda i: written[starts[i]:starts[i + 1]].tobytes()))
        self.sizes, self.held = sizes[self.original], held[self.original]
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.path = np.concatenate([ranks[starts[i]:starts[i + 1]] for i in self.original])
        block = blocks[self.original]
        self.block_first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        self.block_of = np.cumsum(np.append(True, block[1:] != block[:-1])) - 1
        self.first_rank = np.minimum.reduceat(self.path, self.starts[self.block_first])
        self.n_ranks = np.maximum.reduceat(self.path, self.starts[self.block_first]) + 1 - self.first_rank
        self.build()

    def shared_with_next(self) -> list[int]:
        shared = []
        for i in range(len(self.sizes) - 1):
            n = min(self.sizes[i], self.sizes[i + 1])
            a, b = self.starts[i], self.starts[i + 1]
            differ = self.path[a:a + n] != self.path[b:b + n]
            at = int(differ.argmax()) if n else 0
            shared.append(at if n and differ[at] else int(n))
        return shared

    def build(self) -> None:
        nodes: list[list[int]] = []  # first, last, low, high, parent
        open_nodes: list[int] = []
        sizes = self.sizes.tolist()
        for i, shared in enumerate([*self.shared_with_next(), 0]):
            below = len(nodes)
            nodes.append([i, i + 1, 0, sizes[i], -1])
            while open_nodes and nodes[open_nodes[-1]][3] > shared:  # these end with set i
                node = open_nodes.pop()
                nodes[below][4], nodes[below][2], nodes[node][1] = node, nodes[node][3], i + 1
                below = node
            if shared:
                if not open_nodes or nodes[open_nodes[-1]][3] < shared:
                    nodes.append([nodes[below][0], i + 1, 0, shared, -1])
                    open_nodes.append(len(nodes) - 1)
                top = open_nodes[-1]
                nodes[below][4], nodes[below][2] = top, nodes[top][3]
        table = np.array(nodes, np.int64)
        level = np.full(len(table), -1)
        level[table[:, 4] < 0] = 0
        while (level < 0).any():
            above = level[table[:, 4]]
            level = np.where((level < 0) & (above >= 0), above + 1, level)
        order = np.lexsort((table[:, 0], level))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.first, self.last, self.low, self.high, parent = table[order].T
        parent = np.where(parent < 0, -1, place[parent])
        self.n_children = np.bincount(parent[parent >= 0], minlength=len(order))
        top = int((parent < 0).sum())
        self.child = top + np.cumsum(self.n_children) - self.n_children
        self.top_first = self.first[:top]
        self.is_set = self.n_children == 0
        self.span = np.ravel(np.column_stack((self.first, self.last)))
        self.largest = self.over(np.maximum, self.sizes)

    def over(self, best: np.ufunc, values: np.ndarray) -> np.ndarray:
        """The least or greatest value among the sets of each node."""
        return best.reduceat(np.append(values, values[-1]), self.span)[::2]

    def linked_labels(self, percent: int) -> np.ndarray:
        """For each set the first one that links to it, directly or through others."""
        edge = np.add.reduceat(np.bincount(self.first, self.high - self.low, len(self.sizes)), self.block_first).astype(np.int64)
        cost = np.cumsum((edge + 1)[self.block_of])
        # Sets link when what their paths share outweighs the sum of their weights.
        weight = (100 + percent) * self.sizes - (100 - percent) * self.held
        worth = 2 * (100 + percent)
        # All paths share one place.  Sets that need no more hang together through the lightest of their block.
        lightest = np.lexsort((weight, self.block_of))[self.block_first][self.block_of]
        near = np.flatnonzero(weight + weight[lightest] <= worth)
        labels = merge(np.arange(len(self.sizes)), near, lightest[near])
        start = 0
        while start < len(self.sizes):
            stop = max(start + 1, int(np.searchsorted(cost, (cost[start - 1] if start else 0) + LOOKED_AT, side="right")))
            labels = self.search(np.arange(start, stop), labels, weight, worth)
            start = stop
        return labels

    def search(self, sets: np.ndarray, labels: np.ndarray, weight: np.ndarray, worth: int) -> np.ndarray:
        """Links of ``sets`` with those after them in their blocks."""
        blocks = self.block_of[sets]
        ends = np.append(self.block_first[1:], len(self.sizes))
        # For each set and rank of its block: how many places of the set's path come before it.
        width = self.n_ranks[blocks] + 1
        row = np.cumsum(width) - width
        offset = row - self.first_rank[blocks]
        marks = np.zeros(int(width.sum()), np.int32)
        held = np.repeat(offset, self.sizes[sets]) + self.path[self.starts[sets[0]]:self.starts[sets[-1] + 1]]
        marks[held + 1] = 1
        before = np.cumsum(marks, dtype=np.int32)

        low = np.searchsorted(self.top_first, self.block_first[blocks])
        count = np.searchsorted(self.top_first, ends[blocks]) - low
        who, node = np.repeat(np.arange(len(sets)), count), np.repeat(low, count) + places(count)
        overlap = np.zeros(len(who), np.int64)
        lowest, highest = self.over(np.minimum, labels), self.over(np.maximum, labels)
        least = self.over(np.minimum, weight)
        while len(who):
            own = labels[sets[who]]
            apart = (self.last[node] > sets[who] + 1) & ~((lowest[node] == own) & (highest[node] == own))
            who, node, overlap = who[apart], node[apart], overlap[apart]
            length = self.high[node] - self.low[node]
            at = np.repeat(self.starts[self.first[node]] + self.low[node], length) + places(length)
            at = np.repeat(offset[who], length) + self.path[at]
            hits = np.concatenate(([0], np.cumsum(before[at + 1] - before[at])))
            end = np.cumsum(length)
            overlap = overlap + hits[end] - hits[end - length]
            size = self.sizes[sets[who]]
            # What the set has beyond the last place of the edge.
            final = self.path[self.starts[self.first[node]] + self.high[node] - 1]
            passed = before[offset[who] + final + 1] - before[row[who]]
            most = overlap + np.minimum(size - passed, self.largest[node] - self.high[node])
            may = worth * most >= weight[sets[who]] + least[node]
            found = may & self.is_set[node] & (self.first[node] > sets[who])
            labels = merge(labels, sets[who[found]], self.first[node[found]])
            go = may & ~self.is_set[node]
            who, node, overlap = who[go], node[go], overlap[go]
            count = self.n_children[node]
            who, overlap, node = np.repeat(who, count), np.repeat(overlap, count), np.repeat(self.child[node], count) + places(count)
        return labels


def links_of_blocks(frames: Iterator[pd.DataFrame], percent: int, grams_at_once: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Links between the sets of whole blocks, which arrive in order."""
    def join(frame: pd.DataFrame) -> pd.DataFrame:
        grams = np.concatenate(frame["grams"].to_list()).view(np.uint64)
        trie = SetTrie(frame["block"].to_numpy(), frame["grams"].map(len).to_numpy(), grams)
        labels = trie.linked_labels(percent)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        keys = frame["key"].to_numpy()[trie.original]
        return pd.DataFrame({"a": keys[linked], "b": keys[labels[linked]]})

    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += int(frame["grams"].map(len).sum())
        if size >= grams_at_once and held[0]["block"].iloc[0] != frame["block"].iloc[-1]:
            together = pd.concat(held, ignore_index=True)
            whole = together["block"] != together["block"].iloc[-1]
            yield join(together[whole].reset_index(drop=True))
            held = [together[~whole]]
            size = int(held[0]["grams"].map(len).sum())
    if size:
        yield join(pd.concat(held, ignore_index=True))


# --- blocks, links and components -------------------------------------------------------

def candidate_blocks(marked: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every set that agrees with another on a part."""
    sets = marked.where(F.size("signatures") > 0).groupBy("key").agg(F.first("signatures").alias("signatures"))
    parts = sets.select(F.xxhash64("key").alias("node"), F.explode("signatures").alias("part"))
    hub = F.first("node").over(Window.partitionBy("part").orderBy("node"))
    return connected_components(parts.select("node", hub.alias("hub")).where("node != hub"))


def similar_sets(docs: DataFrame, marked: DataFrame, words: int, percent: int, tile_grams: int) -> DataFrame:
    """Links that connect the keys of all similar sets.

    ``docs`` has ``own`` (an identity) and ``text``; ``marked`` describes their
    sets (:func:`described`).
    """
    blocks = candidate_blocks(marked)
    blocks = blocks.select("node", "root").union(blocks.select("root", "root").distinct()).toDF("node", "block")
    sets = marked.where("n > 0").groupBy("key").agg(F.min("own").alias("own"), F.first("n").alias("n"))
    members = stored(sets.withColumn("node", F.xxhash64("key")).join(blocks, "node").drop("node"), "block-members")
    # At most one block for every tile_grams n-grams, each a few bytes.
    large = members.groupBy("block").agg(F.sum("n").alias("grams")).where(F.col("grams") > tile_grams)
    large = large.select("block", F.ceil(F.col("grams") / tile_grams).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int")
    members = members.join(F.broadcast(large), "block", "left").select("key", "own", "block", "tiles", tile.alias("tile"))

    def gram_arrays(texts: pd.Series) -> pd.Series:
        sets = [s for i in range(0, len(texts), TOGETHER) for s in split(*ngram_sets(texts[i:i + TOGETHER], words))]
        return pd.Series([s.view(np.int64) for s in sets], dtype=object)

    whole = docs.join(sized_broadcast(members), "own").select("key", "block", "tiles", "tile", F.pandas_udf(gram_arrays, "array<long>")("text").alias("grams"))
    other = F.explode(F.coalesce(F.sequence(F.lit(0), F.col("tiles") - 1), F.array(F.lit(None).cast("int"))))
    dealt = whole.select("key", "grams", "block", "tile", other.alias("other"))
    task = F.xxhash64("block", F.least("tile", "other"), F.greatest("tile", "other"))
    return (
        dealt.select(task.alias("block"), "key", "grams").repartition("block").sortWithinPartitions("block")
        .mapInPandas(lambda frames: links_of_blocks(frames, percent), "a binary, b binary")
    )


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                      tile_grams: int = 1_000_000) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, its own included."""
    limit_text_batches(docs.sparkSession)
    texts = docs.select(docs[doc_id].alias("doc_id"), identity(docs[doc_id], docs[text]).alias("own"), docs[text].alias("text"))
    marked = texts.select("doc_id", "own", described(F.col("text"), words, percent).alias("set")).select("doc_id", "own", "set.*")
    marked = stored(marked, "ngram-sets")
    links = similar_sets(texts.select("own", "text"), marked, words, percent, tile_grams)
    roots = stored(connected_components(links).toDF("key", "root"), "similar-sets")
    grouped = marked.select("doc_id", "own", "n", "key").join(roots, "key", "left").withColumn(
        "root", F.when(F.col("n") > 0, F.coalesce("root", "key")))
    named = grouped.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(named, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
