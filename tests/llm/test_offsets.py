"""Token offsets restore any stretch of a text.  All texts are made up."""
from nimbuspark.llm import byte_bpe, source_mixing
from tests.llm.conftest import ODD_TEXTS


def test_stretches_decode_from_their_tokens(make_docs):
    path = byte_bpe.default_ranks()
    texts = [*ODD_TEXTS, "The quick brown fox, 12½ é😀 jumps over it all."]
    encoded = byte_bpe.encode_documents(make_docs(texts), path)
    placed = encoded.select("doc_id", "ids", byte_bpe.token_offsets(encoded["ids"], path).alias("at"))
    for start, end in [(0, 5), (7, 31), (20, 21), (0, 10**6), (10**6, 10**7), (4, 4)]:
        got = placed.select("doc_id", byte_bpe.decoded_stretch(placed["ids"], placed["at"], start, end, path).alias("part")).collect()
        assert {r["doc_id"]: bytes(r["part"]) for r in got} == {i: (t or "").encode()[start:end] for i, t in enumerate(texts)}


def test_mixing_takes_documents_with_any_column_names(make_docs):
    docs = make_docs(["a", "b", "c"], ("x", "y")).withColumnsRenamed({"lang": "slot", "n_chars": "before"})
    assert sorted(r["doc_id"] for r in source_mixing.mixed(docs).collect()) == [0, 1, 2]
    assert source_mixing.mixed(docs).columns == docs.columns
