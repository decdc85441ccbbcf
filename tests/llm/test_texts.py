"""Each operator on texts against a plain version over the same rows."""
import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import regex
import tiktoken
import xxhash

from nimbuspark.llm import byte_bpe, exact_dedup, line_quality, personal_data, simhash
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def some_texts(n, seed=3):
    """Random texts with copies, near copies and repeated lines."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeéßxyz", k=r.randint(1, 7))) for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(n):
        texts.append("\n".join(" ".join(r.choices(words, k=r.randint(1, 30))) + r.choice([".", "", " | a | b"]) for _ in range(r.randint(1, 8))))
        if r.random() < 0.3:
            texts.append(r.choice(texts) or "")
        if r.random() < 0.3:
            texts.append((r.choice(texts) or "") + " more")
        if r.random() < 0.2:
            texts.append((texts[-1] or "").upper())
    return texts


def test_exact_duplicates_equal_plain_grouping(make_docs):
    texts = some_texts(60) + ["Same", "sAME", "same"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[ascii_lower(text)].append(i)
    got = {row["doc_id"]: row for row in exact_dedup.exact_duplicates(make_docs(texts), prefer="largest").collect()}
    assert len(got) == len(texts)
    for body, ids in groups.items():
        for i in ids:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] == hashlib.sha256(body.encode()).hexdigest()
    kept = exact_dedup.drop_exact_copies(make_docs(texts), prefer="smallest")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert kept.columns == make_docs(["x"]).columns


def plain_fingerprint(text):
    words = WORD.findall(ascii_lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(make_docs):
    texts = some_texts(120)
    codes = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert got == {i: (codes[i], root[i]) for i in range(len(texts))}
    assert {r["doc_id"] for r in simhash.drop_near_copies(make_docs(texts)).collect()} == set(root)


@pytest.mark.parametrize("tile_rows", [10, 200_000])
def test_close_codes_link_whatever_the_bucket_size(spark, tile_rows):
    r = random.Random(5)
    codes = {r.getrandbits(64) for _ in range(60)}
    for code in list(codes):
        for _ in range(4):
            for bit in r.sample(range(64), r.randint(1, 5)):
                code ^= 1 << bit
            codes.add(code)
    codes |= {0xFFFF_0000_0000_0000 | n for n in range(80)}  # a crowded bucket
    signed = [c - 2 ** 64 if c >> 63 else c for c in codes]
    from nimbuspark.llm.components import connected_components
    links = simhash.close_links(spark.createDataFrame([(c,) for c in signed], "code long"), 4, tile_rows)
    found = {row["node"]: row["root"] for row in connected_components(links).collect()}
    root = {c: c for c in signed}
    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 4 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {c: low if v == high else v for c, v in root.items()}
    assert {c: found.get(c, c) for c in signed} == root


def test_tokens_equal_those_of_tiktoken_and_decode(make_docs):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    path = byte_bpe.default_ranks()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = some_texts(40) + ["I'll we've it's 'tis x'd  'm", "a'", "'", "  'll", "x\n\n  y \t", "\u0085a\u00a0'reb", "<|endoftext|>"]
    encoded = byte_bpe.encode_documents(make_docs(texts), path)
    got = {row["doc_id"]: row["ids"] for row in encoded.collect()}
    assert got == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = encoded.select("doc_id", byte_bpe.decoded_bytes(encoded["ids"], path).alias("b")).collect()
    assert {r["doc_id"]: bytes(r["b"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


def test_slices_equal_those_of_the_pattern():
    import numpy as np
    pattern = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choices("''srtvemlda  \n\t1½!.é\u3000", k=r.randint(1, 14)))
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        first = np.arange(len(codes)) == 0
        assert byte_bpe.slice_starts(codes, first, width=4).tolist() == [m.start() for m in pattern.finditer(text)], repr(text)


def test_quality_counts_equal_plain_counting(make_docs):
    texts = some_texts(80) + ["a b c " * 30, "word " * 60, "# menu | home\n" * 5]
    got = {r["doc_id"]: r for r in line_quality.quality_verdicts(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row["kept"])


def test_clean_prose_is_kept_and_furniture_is_not(make_docs):
    r = random.Random(6)
    prose = "\n".join(" ".join("".join(r.choices("abcdefghi", k=5)) for _ in range(15)).capitalize() + "." for _ in range(6))
    menu = "\n".join(f"Home{n} | News{n} | Sport{n} | Contact{n} | Help{n} | Jobs{n} | Shop{n} | About{n}" for n in range(10))
    kept = line_quality.cleaned_documents(make_docs([prose, menu, prose + "\nRead more", None])).collect()
    assert [r["doc_id"] for r in kept] == [0, 2]


# Made-up personal data.
CONTACTS = [
    "write to ann@x.example.com or b.c+d@y-z.org.", "a@b.c%d@e.f g@h i@j.k.l.", "host 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 now, +49 30 123456, +12", "+4111111111111111", "0" * 5000 + " 1",
    "4111 1111\x011111 1111 and +1 555\x01010 9999\x02", "x@y.example, " * 1100,
]


def plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_personal_data_equals_plain_search(make_docs):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1e5] + CONTACTS + ["é😀 " + c for c in CONTACTS]
    rows = personal_data.span_digest(personal_data.personal_data(make_docs(texts))).collect()
    expected = {i: hashlib.sha256(plain_spans(t).encode()).hexdigest() for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["base_sha256"] for r in rows} == expected


@pytest.mark.parametrize("copies", [0, 5])
def test_words_that_give_an_entity_away_are_removed(make_docs, copies):
    shared = [f"Note {w}: the captain Zebulon writes from zeb@ship.example.com about {w} weather." for w in "calm rough warm cold".split()]
    others = [f"the captain writes about {w} weather from home, and nobody minds." for w in "calm rough warm cold dry wet".split()] * 5
    rows = make_docs(shared + others)
    rows = rows.union(rows.where("doc_id < 4").crossJoin(rows.sparkSession.range(copies)).drop("id"))
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(rows).collect()}
    assert all("Zebulon" not in clean[i] and "[email]" in clean[i] and "captain" in clean[i] for i in range(4))
    assert all(clean[i] == text for i, text in enumerate(shared + others) if i >= 4)


def test_words_far_from_an_entity_and_in_other_texts_are_removed(make_docs):
    # Names and addresses made up for the test.
    plain = "the captain writes about the weather from home, and nobody minds. "
    shared = [f"{w} news of Zebulon. {plain * 6}{w} mail to zeb@ship.example.com" for w in "calm rough warm cold".split()]
    elsewhere = f'{plain}"ZEBULON\'s" ship, or Zebulon.'
    others = [f"{plain}{w} news, mail to all" for w in "calm rough warm cold".split()] * 10
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(make_docs(shared + [elsewhere] + others)).collect()}
    assert all("zebulon" not in clean[i].lower() and clean[i].endswith("mail to [email]") for i in range(4))
    assert "zebulon" not in clean[4].lower() and "ship" in clean[4]
    assert all(clean[i + 5] == text for i, text in enumerate(others))


@pytest.mark.parametrize("run", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_copies, simhash.near_duplicates, simhash.drop_near_copies,
    byte_bpe.encode_documents, line_quality.quality_verdicts, personal_data.personal_data, personal_data.without_personal_data])
def test_empty_tables_give_empty_results(make_docs, run):
    assert run(make_docs([])).collect() == []


def test_repeated_rows_are_one_document(make_docs):
    docs = make_docs([(1, "same row"), (1, "same row"), (None, "same row"), (None, None), (2, None)])
    assert sorted(r["doc_id"] for r in exact_dedup.drop_exact_copies(docs, prefer="largest").collect()) == [1, 2]
    assert os.environ["TOKENIZER_DIR"]
