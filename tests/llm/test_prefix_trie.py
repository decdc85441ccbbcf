"""The trie over conversations against a plain dictionary of all beginnings.
All turns are made up for the test."""
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from nimbuspark.llm import prefix_trie


def plain_nodes(conversations):
    """Every beginning with its figures, by walking all of them."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        under = list(below(node))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
               sum(not children[n] for n in under),
               sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n), sha256(ends.encode()).hexdigest())


def rows_of(df):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted((tuple(r) for r in df.select(columns).collect()), key=str)


def turn_rows(spark, conversations):
    rows = [(c, i, role, text, "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, said string")


@pytest.mark.parametrize("batch_turns, ids_per_piece", [(100_000, 50_000), (12, 3)])
def test_trie_equals_plain_walk(spark, monkeypatch, batch_turns, ids_per_piece):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", ids_per_piece)
    r = random.Random(batch_turns)
    said = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", ""), ("user", "long " * 9)]
    conversations = {i: [] if i % 17 == 3 else r.choices(said, weights=[9, 2, 2, 1, 1], k=r.randint(1, 9)) for i in range(-5, 240)}
    conversations |= {1000 + i: [said[0]] * 40 for i in range(9)} | {2000: [said[0]] * 33 + [said[1]] * 30}
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(turn_rows(spark, conversations), ids, batch_turns=batch_turns)
    assert rows_of(got) == sorted(plain_nodes(conversations), key=str)


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 1, "user", None), (2, None, "", ""), (2, 1, "user", ""), (2, 1, "user", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nothing, user = ("", ""), ("user", "")
    assert rows_of(prefix_trie.prefix_trie(turns)) == sorted(plain_nodes({1: [nothing, user], 2: [nothing, user, user]}), key=str)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_handles():
    assert [prefix_trie.two_fattest(*x) for x in [(0, 1), (0, 7), (4, 7), (5, 7), (6, 7), (3, 12)]] == [1, 4, 6, 6, 7, 8]
