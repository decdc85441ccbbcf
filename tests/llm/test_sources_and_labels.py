"""Mixing of sources, and toxicity on held-out documents."""
import random

import pytest

from nimbuspark.llm import source_mixing, toxicity


@pytest.mark.parametrize("weights", [None, {"a": 6, "b": 3, "c": 1}])
def test_every_source_stays_within_one_block_of_its_share(make_docs, weights):
    texts = [f"text {i}" for i in range(3000)]
    docs = make_docs(texts, sources=("a", "a", "a", "b", "b", "c", None))
    plan = source_mixing.mixing_schedule(docs, weights, block_docs=10).collect()
    assert sorted(r["doc_id"] for r in plan) == list(range(3000))
    assert len({r["position"] for r in plan}) == 3000
    slots = {r["slot"]: r["stream"] for r in plan}
    assert sorted(slots) == list(range(len(slots)))
    sizes = {s: sum(r["stream"] == s for r in plan) for s in set(slots.values())}
    wanted = {s: n ** 0.5 if weights is None else weights.get(s.removeprefix("source "), 1) for s, n in sizes.items()}
    total, done = sum(wanted.values()), dict.fromkeys(sizes, 0)
    last = {s: max(slot for slot, stream in slots.items() if stream == s) for s in sizes}
    for slot in range(min(last.values()) + 1):  # until the first source runs out
        done[slots[slot]] += 1
        assert all(abs(done[s] - (slot + 1) * wanted[s] / total) < 1 for s in sizes)


def test_every_one_of_many_sources_gets_its_weight(make_docs):
    names = [f"s{i}" for i in range(130)]
    weights = {name: 1 + i % 7 for i, name in enumerate(names)}
    plan = source_mixing.mixing_schedule(make_docs(["x"] * 130 * 9, sources=names), weights, block_docs=1).collect()
    assert {r["stream"] for r in plan} == {f"source {name}" for name in names}
    order = [r["source"] for r in sorted(plan, key=lambda r: r["slot"])]
    total, done = sum(weights.values()), dict.fromkeys(names, 0)
    for slot, name in enumerate(order[:total]):  # no source runs out before
        done[name] += 1
        assert all(abs(done[s] - (slot + 1) * weights[s] / total) < 1 for s in names)


def test_small_weights_are_kept_exactly(make_docs):
    docs = make_docs(["x"] * 6000, sources=["rare"] + ["common"] * 299)
    plan = source_mixing.mixing_schedule(docs, {"common": 0.9995, "rare": 0.0005}, block_docs=1).collect()
    rare = 0
    for slot, row in enumerate(sorted(plan, key=lambda r: r["slot"])[:5900]):  # both sources last that long
        rare += row["source"] == "rare"
        assert abs(rare - (slot + 1) * 0.0005) < 1


def test_blocks_grow_only_for_very_large_corpora():
    assert [source_mixing.docs_per_block(total) for total in (0, 1000, 640_000_000)] == [64, 64, 64]
    assert source_mixing.docs_per_block(50_000_000_000) == 5000


def test_mixing_keeps_all_rows_and_columns(make_docs):
    docs = make_docs(["x", "x", None, ""] * 5, sources=("a", None))
    mixed = source_mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert source_mixing.mixed(make_docs([])).collect() == []


def toxic_corpus(n, seed):
    """Texts made up for the test: random words, in every fifth text a few inflected insults."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(2000)]
    texts, labels = [], []
    for _ in range(n):
        text = r.choices(words, k=r.randint(20, 300))
        labels.append(int(r.random() < 0.2))
        if labels[-1]:
            at = r.randrange(len(text))
            text[at:at] = [r.choice(["zonkard", "blurgh"]) + r.choice(["s", "ish", "en", ""]) for _ in range(3)]
        texts.append(" ".join(text))
    return texts, labels


def test_held_out_documents_are_told_apart(spark, make_docs):
    texts, labels = toxic_corpus(900, seed=2)
    docs = make_docs(texts + [None, ""])
    model = toxicity.fit(docs, spark.createDataFrame([(i, labels[i]) for i in range(600)], "doc_id long, toxic int"))
    rows = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    right = sum(rows[i]["predicted"] == labels[i] for i in range(600, 900))
    assert right >= 285
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and rows[900]["predicted"] == rows[901]["predicted"] == 0
    hit = next(i for i in range(600, 900) if labels[i] and rows[i]["passages"])
    passage = max(rows[hit]["passages"], key=lambda p: p["surprise"])
    assert any(insult in texts[hit][passage["start"]:passage["end"]] for insult in ("zonkard", "blurgh"))


def test_without_labels_nothing_is_toxic(spark, make_docs):
    docs = make_docs(["some text", None])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["predicted"] for r in toxicity.score_documents(docs, model).collect()} == {0}


def test_maximal_passages_equal_the_definition():
    """A passage is maximal when it is the best stretch left after cutting out better ones."""
    def best_first(scores, offset=0):
        stretches = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not stretches or max(stretches)[0] <= 0:
            return []
        total = max(stretches)[0]
        i, j = min(((i, j) for t, _, i, j in stretches if t == total), key=lambda s: s[1] - s[0])
        return best_first(scores[:i], offset) + [(offset + i, offset + j - 1, total)] + best_first(scores[j:], offset + j)

    r = random.Random(4)
    for _ in range(300):
        hits = [r.randint(1, 50) + r.random() for _ in range(r.randint(1, 8))]
        gaps = [-r.randint(0, 60) - r.random() for _ in hits]
        scores = [x for pair in zip(gaps, hits) for x in pair]
        expected = [((a - 1) // 2, (b - 1) // 2, pytest.approx(total)) for a, b, total in best_first(scores)]
        assert toxicity.maximal_passages(hits, gaps) == expected


def test_insults_far_apart_are_two_passages_and_close_ones_are_one(spark, make_docs):
    texts, labels = toxic_corpus(900, seed=5)
    model = toxicity.fit(make_docs(texts), spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"))
    calm = " ".join(t for t, toxic in zip(texts, labels) if not toxic).split()[:200]
    insults = "zonkards zonkards zonkards"  # made up, like the corpus
    far, close = (" ".join([*calm[:50], insults, *between, insults, *calm[:50]]) for between in (calm, calm[:3]))
    rows = toxicity.score_documents(make_docs([far, close]), model).orderBy("doc_id").collect()
    found = [[text[p["start"]:p["end"]] for p in row["passages"]] for text, row in zip((far, close), rows)]
    assert found == [[insults, insults], [" ".join([insults, *calm[:3], insults])]]


def test_many_passages_take_linear_time():
    n = 200_000  # comparing each with all before it would take hours
    assert len(toxicity.maximal_passages([1.0] * n, [-2.0] * n)) == n
    assert len(toxicity.maximal_passages([2.0] * n, [-1.0] * n)) == 1
