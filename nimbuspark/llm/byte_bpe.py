"""Byte-level BPE encoding and decoding.

Texts are first cut into slices, then each slice's bytes are merged into
tokens by the ranks of a given vocabulary.  The slices are those of the split
pattern of byte-level vocabularies: English contractions ('s 't 're 've 'm 'll
'd), runs of letters, numbers or other characters, each with one leading
space, and runs of white space, whose last character before a word stands
apart.

The cuts are found without a regular expression.  Each character gets a
symbol (its class, with the little it must know about what follows), and a
small automaton says whether a slice begins at it.  A symbol acts on the
automaton as a function from state to state.  Composing such functions is
associative, so a whole batch of texts is laid out in rows that are composed
side by side, and then replayed from the states in which they begin.

A NULL text counts as empty and gives no tokens.  Rows are encoded alone, so
repeated rows get equal results, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import sys
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import limit_text_batches, unused_name

# --- classes and symbols ------------------------------------------------------

LETTER, NUMBER, OTHER, GAP, SPACE_BEFORE_WORD, GAP_BEFORE_WORD, SHORT, LONG = range(8)
#: Added to the symbol of a text's first character, which begins a slice whatever came before.
FIRST = 8

#: States: what the slice that holds the last character is, or needs next.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_GAP, AFTER_SPACE, ONE_MORE, TWO_MORE, CLOSED = range(8)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other.

    New Unicode versions add letters, so the classes are asked of tiktoken,
    whose results the token ids are to equal.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    everything = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", GAP)):
        matching = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matching.encode_ordinary(everything)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def packed_classes() -> tuple[bytes, bytes]:
    """The classes as lengths and kinds of runs: small enough to go to every
    task, so that only the driver works them out."""
    classes = character_classes()
    starts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    return np.diff(np.append(starts, len(classes))).astype(np.uint32).tobytes(), classes[starts].tobytes()


@lru_cache(maxsize=1)
def unpacked_classes(lengths: bytes, kinds: bytes) -> np.ndarray:
    return np.repeat(np.frombuffer(kinds, np.uint8), np.frombuffer(lengths, np.uint32))


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state: the next state, and whether a slice begins."""
    step = np.full((16, 8), CLOSED, np.uint8)
    begins = np.ones((16, 8), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        step[symbol] = state
        begins[symbol, [state, AFTER_SPACE]] = False
    step[LETTER, TWO_MORE], step[LETTER, ONE_MORE] = ONE_MORE, CLOSED
    begins[LETTER, [TWO_MORE, ONE_MORE]] = False
    step[GAP] = IN_GAP
    begins[GAP, IN_GAP] = False
    step[SPACE_BEFORE_WORD] = AFTER_SPACE
    for symbol, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):  # an apostrophe that may open a contraction
        step[symbol] = state
        step[symbol, [IN_OTHER, AFTER_SPACE]] = IN_OTHER
        begins[symbol, [IN_OTHER, AFTER_SPACE]] = False
    step[FIRST:] = step[:FIRST, CLOSED, None]
    return step, begins


def compositions(step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of symbols can make of the states, the
    identity first, and a table with the number of "a, then b"."""
    functions = [tuple(range(8))]
    number = {functions[0]: 0}
    for known in functions:  # grows until every symbol after every function is known
        for symbol in step:
            new = tuple(symbol[list(known)].tolist())
            if new not in number:
                number[new] = len(functions)
                functions.append(new)
    table = np.array(functions, np.uint8)
    then = np.array([[number[tuple(b[a].tolist())] for b in table] for a in table], np.uint8)
    return table, then


STEP, BEGINS = transitions()
FUNCTIONS, THEN = compositions(STEP)
#: For each function so far and symbol: the function with the symbol after it.
APPEND = THEN[:, [np.flatnonzero((FUNCTIONS == symbol).all(axis=1))[0] for symbol in STEP]]


def symbols(codes: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The symbol of each code point; ``first`` marks where a text begins."""
    classes = classes[codes]
    follows = np.append(~first[1:], False)  # the next character belongs to the same text
    after = np.append(classes[1:], GAP)
    before_word = (classes == GAP) & follows & (after != GAP)
    result = classes.copy()
    result[before_word] = GAP_BEFORE_WORD
    result[before_word & (codes == 32)] = SPACE_BEFORE_WORD
    marks = np.flatnonzero((codes == 39) & follows)
    one = codes[marks + 1]
    result[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    marks, one = marks[marks + 2 < len(codes)], one[marks + 2 < len(codes)]
    marks, one = marks[~first[marks + 2]], one[~first[marks + 2]]
    pair = one.astype(np.uint64) << np.uint64(32) | codes[marks + 2]
    result[marks[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return result


def slice_starts(codes: np.ndarray, first: np.ndarray, classes: np.ndarray | None = None, width: int = 256) -> np.ndarray:
    """Positions where a slice begins, over the joined texts of a batch."""
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    rows = -(-n // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[:n] = symbols(codes, first, character_classes() if classes is None else classes) + FIRST * first
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    # Compose the functions of each row's symbols, all rows side by side.
    composed = np.zeros(rows, np.uint8)
    for symbol in grid:
        composed = APPEND[composed, symbol]
    # Scan the rows' functions: each doubling composes twice as many rows up to and with each row.
    reach = 1
    while reach < rows:
        composed[reach:] = THEN[composed[:-reach], composed[reach:]]
        reach *= 2
    state = np.full(rows, CLOSED, np.uint8)
    state[1:] = FUNCTIONS[composed[:-1], CLOSED]
    begins = np.empty(grid.shape, bool)
    for i, symbol in enumerate(grid):
        begins[i] = BEGINS[symbol, state]
        state = STEP[symbol, state]
    return np.flatnonzero(np.ascontiguousarray(begins.T).reshape(-1)[:n])


# --- merging --------------------------------------------------------------------

class SliceCache(dict):
    """Token ids of slices already merged; computes those it lacks."""

    LIMIT = 50_000

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> list[int]:
        ids = self[piece] = self.encode(piece)
        return ids


class Vocabulary:
    """Tokens and merge ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens, default=-1) + 1, np.int64)
        self.sizes[list(self.tokens)] = list(map(len, self.tokens.values()))
        # With a pattern that takes a whole slice, only the pair merging is left to do.
        whole = tiktoken.Encoding("slices", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.cache = SliceCache(whole.encode_ordinary)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once for each worker process."""
    return Vocabulary(path)


def encode_texts(texts: list[str], vocab: Vocabulary, classes: np.ndarray | None = None) -> list[np.ndarray]:
    """Token ids of each text."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    first = np.zeros(len(codes), bool)
    first[offsets[:-1][lengths > 0]] = True
    starts = slice_starts(codes, first, classes)
    ends = np.append(starts[1:], len(codes)) if len(starts) else starts
    if len(vocab.cache) > vocab.cache.LIMIT:
        vocab.cache.clear()
    slices = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    merged = list(map(vocab.cache.__getitem__, slices))
    ids = np.fromiter(chain.from_iterable(merged), np.int32)
    before = np.concatenate(([0], np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)))))
    return np.split(ids, before[np.searchsorted(starts, offsets[1:-1])]) if texts else []


#: Characters encoded at a time, so that a batch of long texts stays small in memory.
BATCH_CHARS = 250_000


def in_small_groups(texts: pd.Series):
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    yield group


def token_ids(text: Column, ranks_path: str) -> Column:
    """Array of the token ids of ``text``."""
    packed = packed_classes()

    def encode(texts: pd.Series) -> pd.Series:
        vocab, classes = vocabulary(ranks_path), unpacked_classes(*packed)
        return pd.Series([ids for group in in_small_groups(texts) for ids in encode_texts(group, vocab, classes)], dtype=object)
    return F.pandas_udf(encode, "array<int>")(text)


def decoded_bytes(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for."""
    def decode(rows: pd.Series) -> pd.Series:
        vocab = vocabulary(ranks_path)
        return pd.Series([vocab.decode(row.tolist()) for row in rows], dtype=object)
    return F.pandas_udf(decode, "binary")(ids)


def token_offsets(ids: Column, ranks_path: str) -> Column:
    """For an array of token ids, the byte of the text at which each begins."""
    def offsets(rows: pd.Series) -> pd.Series:
        sizes = vocabulary(ranks_path).sizes
        return pd.Series([np.cumsum(sizes[row]) - sizes[row] for row in rows], dtype=object)
    return F.pandas_udf(offsets, "array<long>")(ids)


def decoded_stretch(ids: Column, offsets: Column, start: int, end: int, ranks_path: str) -> Column:
    """Bytes ``start`` to ``end`` (exclusive) of a text, from only the tokens
    that hold them; ``offsets`` are those of :func:`token_offsets`."""
    def decode(rows: pd.Series, places: pd.Series) -> pd.Series:
        vocab, found = vocabulary(ranks_path), []
        for row, place in zip(rows, places):
            first, last = max(0, np.searchsorted(place, start, side="right") - 1), np.searchsorted(place, end)
            held = vocab.decode(row[first:last].tolist())
            found.append(held[start - place[first]:end - place[first]] if len(held) else b"")
        return pd.Series(found, dtype=object)
    return F.pandas_udf(decode, "binary")(ids, offsets)


def default_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in place of the text."""
    limit_text_batches(docs.sparkSession)
    path = ranks_path or default_ranks()
    new = unused_name(docs, "_ids")
    others = [docs[c] for c in docs.columns if c not in (text, ids)]
    return docs.select(*others, token_ids(docs[text], path).alias(new)).withColumnRenamed(new, ids)


def token_report(encoded: DataFrame, ranks_path: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """For each encoded row: number of tokens, digest of the ids (unsigned
    32-bit, little-endian) and digest of the bytes they decode to."""
    def digests(rows: pd.Series) -> pd.DataFrame:
        vocab = vocabulary(ranks_path)
        return pd.DataFrame({
            "n_tokens": rows.map(len),
            "ids_sha256": [sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows],
            "decoded_sha256": [sha256(vocab.decode(row.tolist())).hexdigest() for row in rows],
        })
    report = F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return encoded.select(encoded[doc_id].alias("doc_id"), report(encoded[ids]).alias("report")).select("doc_id", "report.*")
