"""The n-gram join against comparing all pairs.  All texts are made up."""
import random
import re

import numpy as np
import pytest

from nimbuspark.llm import jaccard_join
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [min(old, new) if r in (old, new) else r for r in root]
    return root


def near_copies(r, words, n_groups, longest):
    for _ in range(n_groups):
        base = r.choices(words, k=r.randint(3, longest))
        for _ in range(r.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(r.randint(0, 1 + len(base) // 25)):
                at = r.randrange(len(copy))
                copy[at:at + 1] = r.choice([[], [r.choice(words)], [r.choice(words), copy[at]]])
            yield " ".join(copy) + r.choice(["", " ", "\n"])


@pytest.mark.parametrize("words, percent, tile_grams", [(3, 90, 1_000_000), (5, 80, 150)])
def test_components_equal_all_pairs(make_docs, words, percent, tile_grams):
    r = random.Random(percent)
    vocabulary = ["".join(r.choices("abcdéß", k=4)) for _ in range(300)]
    texts = [*ODD_TEXTS, *near_copies(r, vocabulary, 50, 150), *near_copies(r, vocabulary[:3], 15, 30)]
    texts += ["A b C", "a B c", "a b", "A\tb", r.choice(texts), *r.choices(texts[20:], k=9)]
    docs = make_docs(texts)
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"])
           for row in jaccard_join.similar_documents(docs, words, percent, tile_grams=tile_grams).collect()}
    sets = [plain_set(t, words) for t in texts]
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, plain_components(sets, percent)))}


def test_empty_table_and_repeated_rows(make_docs):
    docs = make_docs([(4, "one two three four"), (4, "one two three four"), (None, "one two three four"), (7, None)])
    rows = jaccard_join.similar_documents(docs, 3, 90).collect()
    assert sorted(map(tuple, rows), key=str) == [(4, 2, 4), (4, 2, 4), (7, 0, 7), (None, 2, 4)]
    assert jaccard_join.similar_documents(docs.limit(0), 3, 90).count() == 0


@pytest.mark.parametrize("looked_at", [50, 8_000_000])
def test_trie_links_within_blocks(monkeypatch, looked_at):
    monkeypatch.setattr(jaccard_join, "LOOKED_AT", looked_at)
    r = np.random.default_rng(5)
    for percent in (60, 90):
        sets, blocks = [], []
        for block in range(12):
            base = r.choice(200, r.integers(1, 40), replace=False)
            for _ in range(r.integers(1, 25)):
                sets.append(np.unique(np.append(base[r.random(len(base)) > 0.06], r.choice(200, r.integers(0, 3)))))
                blocks.append(block)
        keep = [i for i, s in enumerate(sets) if len(s)]
        sets, blocks = [sets[i] for i in keep], np.array(blocks)[keep]
        trie = jaccard_join.SetTrie(blocks, np.array([len(s) for s in sets]), np.concatenate(sets).astype(np.uint64))
        labels = trie.linked_labels(percent)
        got = {}
        for place, label in enumerate(labels):
            got.setdefault(int(label), set()).add(int(trie.original[place]))
        want = {}
        for i, root in enumerate(plain_components([{(blocks[i], x) for x in s.tolist()} for i, s in enumerate(sets)], percent)):
            want.setdefault(root, set()).add(i)
        assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def flat(sets):
    return np.concatenate(sets).astype(np.uint64), np.array([len(s) for s in sets])


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_a_signature(percent):
    r = np.random.default_rng(percent)
    pairs = []
    for size in [*range(2, 60), *r.integers(60, 3000, 60)]:
        base = np.unique(r.integers(0, 2 ** 64, size, np.uint64))
        lost = int(len(base) * (100 - percent) // 100)
        pairs += [base, np.sort(r.permutation(base)[lost:])]
    signatures, owners = jaccard_join.part_signatures(*flat(pairs), percent)
    found = [set(signatures[owners == i].tolist()) for i in range(len(pairs))]
    assert all(len(a) == len(b) or found[i] & found[i + 1] for i, (a, b) in enumerate(zip(pairs, pairs[1:])) if i % 2 == 0)


def test_gaps_at_the_same_place_do_not_bring_sets_together():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(2 ** 60, 2 ** 64, 500, np.uint64)) for _ in range(50)]
    signatures, owners = jaccard_join.part_signatures(*flat(sets), 90)
    assert len(np.unique(signatures)) == len(signatures) and len(np.unique(owners)) == 50


def test_near_copies_have_short_paths():
    r = np.random.default_rng(2)
    base = np.arange(1000, 1400)
    sets = [np.unique(np.append(r.permutation(base)[5:], r.integers(2000, 10 ** 9, 5))) for _ in range(100)]
    grams, sizes = flat(sets)
    trie = jaccard_join.SetTrie(np.zeros(100, np.int64), sizes, grams)
    assert len(trie.path) <= 11 * 100 and len(np.unique(trie.linked_labels(90))) == 1
