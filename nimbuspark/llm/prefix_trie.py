"""A trie over conversations: which ones begin alike, and for how long.

Conversations are sequences of turns, and every distinct beginning is a node.
Only a fingerprint of each turn (128 bits) is gathered for a conversation, and
equal conversations are merged before anything else, so neither long texts nor
many copies of one conversation meet in one task.

The distinct sequences are sorted, an end coming after every continuation, and
each task inserts its stretch of them in batches into a z-fast trie.  Such a
trie stores only nodes where sequences part or end.  A node covers a range of
depths, and a hash table finds it by the prefix at one of them, the two-fattest
(the one that the highest power of two divides).  A conversation's exit node,
where it leaves the trie, is thus found by a fat binary search: a few look-ups,
however long the conversation.  Once a batch is in, the figures of its nodes
are summed from the leaves up, and the edges are expanded to one row per depth.

Stretches share only the path that leads to their borders.  Those few nodes are
added up afterwards, less what two neighbours both count.

Odd input: a NULL role or text counts as empty; rows without a conversation id
are left out; turns with equal numbers are ordered by fingerprint, and repeated
rows are turns of their own; without conversations there is no root.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5, sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbuspark.llm.common import stored
from nimbuspark.operators.lookups import sized_broadcast

#: Ids of equal conversations joined in one piece before they are hashed.
IDS_PER_PIECE = 50_000
#: Turns inserted before the trie is emptied; bounds the memory of a task.
BATCH_TURNS = 100_000
#: Sorts after every fingerprint (which are 16 bytes long).
END = b"\xff" * 17


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge of the compacted trie: the depths after ``low`` up to ``high``
    on the ``path`` (prefix hashes) of the sequence that made it."""

    __slots__ = ("parent", "low", "high", "path", "sizes", "children", "members", "first_id", "ends", "leaves", "saved")

    def __init__(self, parent: "Node | None", high: int, path: list[bytes], sizes: list[int]):
        self.parent, self.low, self.high, self.path, self.sizes = parent, parent.high if parent else -1, high, path, sizes
        self.children: dict[bytes, Node] = {}
        self.members, self.first_id, self.ends, self.leaves, self.saved = 0, None, None, 0, 0

    def begins(self, path: list[bytes]) -> bool:
        return self.high < len(path) and self.path[self.high] == path[self.high]


class ZFastTrie:
    def __init__(self):
        self.root = Node(None, 0, [b""], [0])
        self.handles: dict[bytes, Node] = {}

    def hang(self, node: Node, parent: Node) -> None:
        """Put ``node`` below ``parent`` and into the hash table."""
        node.parent, node.low = parent, parent.high
        parent.children[node.path[parent.high + 1]] = node
        self.handles[node.path[two_fattest(node.low, node.high)]] = node

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on which ``path`` ends or leaves the trie."""
        inside, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = two_fattest(low, high)
            node = self.handles.get(path[at])
            if node is None:
                high = at - 1
            elif node.begins(path):
                inside, low = node, node.high
            else:
                return node
        return inside.children.get(path[inside.high + 1], inside) if inside.high < len(path) - 1 else inside

    def insert(self, path: list[bytes], sizes: list[int], members: int, first_id: int, ends: str) -> None:
        """Insert a sequence that ``members`` conversations follow to its end."""
        node = self.exit_node(path)
        if not node.begins(path):  # split the edge where the hashes begin to differ
            depths = range(node.low + 1, min(node.high, len(path) - 1) + 1)
            shared = node.low + bisect_left(depths, True, key=lambda depth: node.path[depth] != path[depth])
            upper = Node(node.parent, shared, node.path, node.sizes)
            del self.handles[node.path[two_fattest(node.low, node.high)]]
            self.hang(upper, node.parent)
            self.hang(node, upper)
            node = upper
        if node.high < len(path) - 1:
            leaf = Node(node, len(path) - 1, path, sizes)
            self.hang(leaf, node)
            node = leaf
        node.members, node.first_id, node.ends = members, first_id, ends

    def sum_up(self) -> list[Node]:
        """Add the figures of all children to their parents; all nodes, parents first."""
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.children.values())
        for node in reversed(nodes):
            below = node.children.values()
            node.members += sum(child.members for child in below)
            node.first_id = min(x for x in (node.first_id, *(child.first_id for child in below)) if x is not None)
            node.leaves = sum(child.leaves for child in below) or 1
            # Of the node's last turn; those above it on the edge follow when it is expanded.
            node.saved = sum(child.saved + (child.members - 1) * sum(child.sizes[child.low + 1:child.high]) for child in below)
            node.saved += (node.members - 1) * node.sizes[node.high]
        return nodes


COLUMNS = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
           " n_leaves long, saved_tokens long, ends_sha256 string, on_border boolean,"
           " stretch string, first_path array<binary>, first_sizes array<long>, last_path array<binary>")
N_NODE_COLUMNS = 11


def node_rows(trie: ZFastTrie, border: set[bytes]) -> Iterator[tuple]:
    """One row for every depth of every edge."""
    nodes = trie.sum_up()
    first_ids = {b"": trie.root.first_id}
    root = trie.root
    yield (b"", None, 0, root.first_id, None, root.members, len(root.children), root.leaves, root.saved, root.ends, True)
    for node in nodes[1:]:
        first_ids[node.path[node.high]] = node.first_id
        saved, parent_id = node.saved, node.first_id
        for depth in range(node.high, node.low, -1):
            own, above = node.path[depth], node.path[depth - 1]
            bottom = depth == node.high
            if depth == node.low + 1:
                parent_id = first_ids[above]
            yield (own, above, depth, node.first_id, parent_id, node.members, len(node.children) if bottom else 1, node.leaves, saved,
                   node.ends if bottom else None, own in border)
            saved += (node.members - 1) * node.sizes[depth - 1]


def prefix_hashes(turns) -> list[bytes]:
    path = [b""]
    for turn in turns:
        path.append(md5(path[-1] + turn).digest())
    return path


def tries_of_stretches(frames: Iterator[pd.DataFrame], batch_turns: int) -> Iterator[pd.DataFrame]:
    """Node rows of the sequences of one task, which arrive sorted, pieces of
    equal ones after each other; after each batch a row that tells its border."""
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    task, batches = TaskContext.get().partitionId(), 0
    trie, turns, first = ZFastTrie(), 0, None
    key = path = sizes = None
    members, first_id, digest = 0, None, sha256()

    def finish_batch() -> pd.DataFrame:
        nonlocal trie, turns, first, batches
        rows = [(*row, None, None, None, None) for row in node_rows(trie, {*first[0], *path})]
        rows.append((*[None] * N_NODE_COLUMNS, f"{task:010}-{batches:010}", *first, path))
        trie, turns, first, batches = ZFastTrie(), 0, None, batches + 1
        return pd.DataFrame(rows, columns=names).astype({c.split()[0]: "Int64" for c in COLUMNS.split(", ") if c.endswith(" long")}
                                                        | {"on_border": "boolean"})

    def insert() -> None:
        nonlocal turns, first
        trie.insert(path, sizes, members, first_id, digest.hexdigest())
        turns += len(path)
        first = first or (path, sizes)

    for frame in frames:
        for row in frame.itertuples(index=False):
            new = tuple(row.turns)
            if new != key:
                if key is not None:
                    insert()
                    if turns >= batch_turns:
                        yield finish_batch()
                key, path, sizes = new, prefix_hashes(new[:-1]), [0, *map(int, row.sizes)]
                members, first_id, digest = 0, int(row.first_id), sha256()
            digest.update((("," if members else "") + row.ids).encode())
            members += int(row.n_ids)
    if key is not None:
        insert()
        yield finish_batch()


def sequences(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct sequences of turns, in pieces of bounded size: fingerprints and
    text sizes of the turns, and the ids of the conversations in order."""
    role_, text_ = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role, text))
    fingerprint = F.unhex(F.md5(F.concat(F.length(role_).cast("string"), F.lit(":"), role_, text_)))
    rows = turns.select(turns[conv_id].cast("long").alias("id"), F.struct(
        turns[turn].alias("turn"), fingerprint.alias("key"), F.octet_length(text_).cast("long").alias("size")).alias("said"))
    if conversations is not None:  # those without any turn as well
        rows = rows.unionByName(conversations.select(conversations[conv_id].cast("long").alias("id")), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    whole = rows.where(F.col("id").isNotNull()).groupBy("id").agg(said.alias("said")).select(
        "id", F.array_append(F.col("said.key"), F.lit(END)).alias("turns"), F.col("said.size").alias("sizes"))
    piece = F.floor(F.col("id") / IDS_PER_PIECE).alias("piece")
    ids = F.sort_array(F.collect_list("id"))
    return whole.groupBy("turns", piece).agg(
        F.first("sizes").alias("sizes"), F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_ids"),
        F.array_join(ids.cast("array<string>"), ",").alias("ids"))


def counted_twice(parts: DataFrame) -> DataFrame:
    """What neighbouring stretches both count of the nodes on their common
    path, as negative figures.  There is one border row per batch."""
    before = F.lag("last_path").over(Window.orderBy("stretch"))
    borders = parts.where(F.col("stretch").isNotNull()).select("stretch", "first_path", "first_sizes", "last_path")
    borders = borders.withColumn("before", before).where(F.col("before").isNotNull())
    same = F.filter(F.zip_with("first_path", "before", lambda a, b: a.eqNullSafe(b)), lambda equal: equal)
    borders = borders.select("first_path", "first_sizes", (F.size(same) - 1).alias("common"))
    at = borders.select("*", F.posexplode(F.slice("first_path", F.lit(1), F.col("common") + 1)).alias("depth", "node"))
    sizes = F.slice("first_sizes", F.col("depth") + 1, F.col("common") - F.col("depth") + 1)
    # A sequence that ends on the common path has a continuation before the border, so it is no leaf.
    ended = (F.size("first_path") == F.col("common") + 1).cast("long")
    return at.select(
        "node", (-(F.col("depth") < F.col("common")).cast("long")).alias("n_children"), (-ended).alias("n_leaves"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", batch_turns: int = BATCH_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation: ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of last texts that
    need not be read again, summed over the subtree) and ``ends_sha256``
    (digest of the ids of the conversations that end there).

    ``conversations`` may list all ids, so that those without turns count.
    """
    pieces = stored(sequences(turns, conversations, conv_id, turn, role, text), "conversation-sequences")
    parts = pieces.repartitionByRange("turns").sortWithinPartitions("turns", "piece").mapInPandas(
        lambda frames: tries_of_stretches(frames, batch_turns), COLUMNS)
    parts = stored(parts, "conversation-tries")
    nodes = parts.where(F.col("stretch").isNull())
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = nodes.where("on_border").select("node", "parent", "depth", "conv_id", "ends_sha256", *figures)
    shared = shared.unionByName(counted_twice(parts), allowMissingColumns=True).groupBy("node").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).cast("long").alias(c) for c in figures])
    shared = stored(shared, "shared-beginnings")  # the paths to the borders of batches
    above = sized_broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent")))
    rest = nodes.where("NOT on_border").select(*shared.columns, "parent_conv_id")
    both = rest.unionByName(shared, allowMissingColumns=True).join(above, "parent", "left")
    nobody = F.lit(sha256().hexdigest())
    return both.select("conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), *figures,
                       F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
