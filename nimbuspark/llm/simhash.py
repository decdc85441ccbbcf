"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; bit i is the majority of bit i over the
hashes of its word shingles.  Documents link when their fingerprints differ in
few bits, and linked documents form components.

The search for close fingerprints runs over distinct fingerprints.  Two that
differ in at most four bits agree on at least two of six blocks of bits, so
each fingerprint goes to one bucket for every pair of blocks, and all links are
found inside buckets.  A bucket's fingerprints are sorted by Gray rank, which
puts similar patterns side by side, and indexed as a tree: a node stands for a
run of fingerprints and holds the bits they all share.  A search adds up the
differences on the way down and leaves a node as soon as they exceed the
limit, with all fingerprints below it.

A bucket returns links that connect its members, not all its pairs.  Very
large buckets are dealt into tiles, and every pair of tiles is searched by a
task of its own, so no task holds more than two tiles.

A text without words (also NULL) has fingerprint zero and links like any
other; repeated rows link to each other; NULL ids never name a component that
has another id; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import identity, keep_identified, limit_text_batches, stored
from nimbuspark.llm.components import connected_components

SEED = 42
#: Hashes counted at a time, so that a very long text stays small in memory.
HASHES = 65_536

# --- fingerprints ---------------------------------------------------------------


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, last, HASHES):
        hashes = np.array([digest(b" ".join(words[i:i + shingle_words]), SEED) for i in range(start, min(last, start + HASHES))],
                          np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(of_batch, "long")(text)


# --- search inside buckets ------------------------------------------------------

FANOUT = 8
#: Comparisons held in memory at a time.
COMPARISONS = 4_000_000


def build_levels(codes: np.ndarray, buckets: np.ndarray) -> list[dict]:
    """The tree over sorted codes, from the codes up to one root per bucket.

    A node has the first of its codes (``at``), the first of its children
    (``child``), and its codes' common bits as ``every`` (set in all) and
    ``some`` (set in any): the two agree exactly on the shared bits.
    """
    n = np.arange(len(codes))
    opens = np.append(True, buckets[1:] != buckets[:-1])
    place = n - np.maximum.accumulate(np.where(opens, n, 0))
    levels = [{"at": n, "child": n, "every": codes, "some": codes}]
    size = 1
    while len(levels[-1]["at"]) > opens.sum():
        size *= FANOUT
        below = levels[-1]
        child = np.flatnonzero(place[below["at"]] % size == 0)
        levels.append({"at": below["at"][child], "child": child, "every": np.bitwise_and.reduceat(below["every"], child),
                       "some": np.bitwise_or.reduceat(below["some"], child)})
    return levels


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the members of each pair, and all that share their labels, the smallest label."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if not (apart := low != high).any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while ((shorter := labels[labels]) != labels).any():
            labels = shorter


def linked_labels(codes: np.ndarray, buckets: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the first position that links to it, directly or through
    others, within its bucket.  Codes are sorted by bucket and Gray rank."""
    levels = build_levels(codes, buckets)
    root_at = levels[-1]["at"]
    ends = np.append(root_at[1:], len(codes))
    root_of = np.repeat(np.arange(len(root_at)), ends - root_at)
    labels = np.arange(len(codes))
    step = max(1, COMPARISONS // int((ends - root_at).max()))
    for first in range(0, len(codes), step):
        query = np.arange(first, min(first + step, len(codes)))
        node, bits = root_of[query], np.zeros(len(query), np.uint8)
        shared_above = np.zeros(len(query), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            level = levels[depth]
            if depth < len(levels) - 1:
                above = levels[depth + 1]["child"]
                count = np.append(above[1:], len(level["at"]))[node] - above[node]
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                query, bits, shared_above = (np.repeat(x, count) for x in (query, bits, shared_above))
                node = np.repeat(above[node], count) + offset
            shared = ~(level["every"][node] ^ level["some"][node])
            bits = bits + np.bitwise_count((codes[query] ^ level["every"][node]) & shared & ~shared_above)
            # Only pairs with a later code count; codes that already hang together need no further link.
            stop = np.append(level["at"][1:], len(codes))[node]
            lowest, highest = np.minimum.reduceat(labels, level["at"]), np.maximum.reduceat(labels, level["at"])
            joined = (lowest[node] == labels[query]) & (highest[node] == labels[query])
            go = (bits <= max_bits) & (stop > query + 1) & ~joined
            query, node, bits, shared_above = query[go], node[go], bits[go], shared[go]
        labels = merge(labels, query, node)
    return labels


def links_of_buckets(batches, max_bits: int, rows: int = 500_000):
    """Links between the codes of whole buckets, which arrive in order."""
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        codes = frame["code"].to_numpy()
        labels = linked_labels(codes.view(np.uint64), frame["bucket"].to_numpy(), max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"a": codes[linked], "b": codes[labels[linked]]})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows and batch["bucket"].iloc[0] != batch["bucket"].iloc[-1]:
            frame = pd.concat(held, ignore_index=True)
            whole = frame["bucket"] != frame["bucket"].iloc[-1]
            yield search(frame[whole])
            held = [frame[~whole]]
            size = len(held[0])
    if size:
        yield search(pd.concat(held, ignore_index=True))


# --- links and components -------------------------------------------------------

def block_masks(max_bits: int) -> list[int]:
    """Masks of which at least one hides every difference of two codes that
    differ in ``max_bits`` bits: all pairs of ``max_bits + 2`` blocks."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def gray_rank(code: Column) -> Column:
    """Position of a code in the sequence where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def close_links(codes: DataFrame, max_bits: int, tile_rows: int = 200_000) -> DataFrame:
    """Links that connect all codes within ``max_bits`` of each other.

    ``codes`` has one column of distinct codes.
    """
    code = F.col("code")
    keys = [F.struct(F.lit(i).alias("mask"), code.bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in enumerate(block_masks(max_bits))]
    members = codes.toDF("code").select("code", F.explode(F.array(*keys)).alias("key"))
    # At most one key for every tile_rows of the members, each a few bytes.
    large = members.groupBy("key").count().where(F.col("count") > tile_rows)
    large = large.select("key", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("code"), F.col("tiles")).cast("int")
    dealt = members.join(F.broadcast(large), "key", "left").select(
        "code", "key", F.when(F.col("tiles").isNotNull(), own).alias("own"),
        F.explode(F.coalesce(F.sequence(F.lit(0), F.col("tiles") - 1), F.array(F.lit(None).cast("int")))).alias("other"))
    bucket = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return (
        dealt.select(bucket.alias("bucket"), "code")
        .repartition("bucket").sortWithinPartitions("bucket", gray_rank(code))
        .mapInPandas(lambda batches: links_of_buckets(batches, max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (signed),
    ``component_id`` (the smallest id reachable, its own included) and
    ``stays``, the identity of the one document that represents the component."""
    limit_text_batches(docs.sparkSession)
    marked = stored(docs.select(docs[doc_id].alias("doc_id"), identity(docs[doc_id], docs[text]).alias("own"),
                                fingerprints(docs[text], shingle_words).alias("fingerprint")), "fingerprints")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "own"))).alias("first"), F.min("own").alias("any")
    codes = stored(marked.groupBy("fingerprint").agg(*first), "codes")
    roots = connected_components(close_links(codes.select("fingerprint"), max_bits))
    grouped = codes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    named = grouped.groupBy("root").agg(F.min("first").alias("first"), F.min("any").alias("any")).select(
        "root", F.col("first.doc_id").alias("component_id"), F.coalesce("first.own", "any").alias("stays"))
    components = grouped.select("fingerprint", "root").join(named, "root").drop("root")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id", "stays")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component."""
    found = near_duplicates(docs, shingle_words, max_bits, doc_id, text)
    return keep_identified(docs, identity(docs[doc_id], docs[text]), found.select("stays").distinct())
