"""Find toxic passages and score documents for toxicity.

Words and word beginnings (insults are inflected) get log-odds: how much more
often they occur in toxic documents than in others, smoothed by a Dirichlet
prior that follows their frequency in both.  Positive odds count only when they
are clearly above the noise.  Ordinary words have odds of their own too, always
negative, so that a passage ends within a few sentences of its last insult.  A
linear scan then finds every maximal passage, a stretch whose scores add up to
more than those of any stretch around it.

Long texts reach high sums by chance.  The largest sum S in n words of
ordinary text follows an extreme-value law: sums of at least S are expected
K n exp(-S) times.  Passages expected less than once are significant, and
their surprise (the negative logarithm of that number) adds up to the evidence
of a document.  A logistic curve, fitted on labelled documents that the words
were not learned from, turns evidence into a probability.

Odd input: NULL and empty texts have no evidence and get the lowest score;
repeated rows get equal scores; without labelled documents of both kinds no
word has odds and every score is the share of toxic labels (0 without any);
an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import stored

#: Labelled documents that a model is fitted on; bounds what the driver holds.
TRAINING_DOCS = 20_000
#: Weight of the prior against the documents, and what a word needs to count as toxic.
PRIOR = 0.2
MIN_Z, MIN_TOXIC_DOCS = 3.0, 4
#: Largest score of an ordinary word, also that of words met in fewer documents than given here.
ORDINARY, MIN_ORDINARY_DOCS = -0.05, 5
#: Lengths of the word beginnings that may have odds.
BEGINNINGS = range(4, 9)
#: Documents with at least this score are called toxic.
THRESHOLD = 0.3

WORD = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<start:int,end:int,surprise:double>>"


def pieces(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a dash."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n <= len(word))]


class WordScores(dict):
    """Scores of words seen so far: the best odds among their pieces if one is
    toxic, else the word's own."""

    LIMIT = 500_000

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        best = max(self.odds.get(piece, ORDINARY) for piece in pieces(word))
        score = self[word] = best if best > 0 else self.odds.get(word, ORDINARY)
        return score


@dataclass
class Model:
    #: Log-odds: positive for toxic words and beginnings, negative for ordinary words.
    odds: dict[str, float] = field(default_factory=dict)
    #: K of the extreme-value law.
    chance: float = 1.0
    #: Slope and intercept of the logistic curve.
    curve: tuple[float, float] = (0.0, -30.0)


def maximal_passages(scores: list[float], gaps: list[float]) -> list[tuple[int, int, float]]:
    """All maximal passages over toxic words: first word, last word, sum.

    ``gaps[i]`` is what the ordinary words before word i add.  Each candidate
    remembers the sum of everything before it and up to its end, and the
    nearest earlier candidate that began lower.  A new one joins that one if
    this makes it larger.  Those between began higher and are passed over, so
    the time stays linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, (score, gap) in enumerate(zip(scores, gaps)):
        total += gap
        first, before = i, total
        total += score
        earlier = len(found) - 1
        while earlier >= 0:
            its_first, _, its_before, its_total, lower = found[earlier]
            if its_before < before:
                if its_total >= total:
                    break
                first, before = its_first, its_before
                del found[earlier:]
            earlier = lower
        found.append((first, i, before, total, earlier))
    return [(first, last, end - begin) for first, last, begin, end, _ in found]


def passages(text: str | None, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and start, end and sum of every maximal passage."""
    values = [scores[word.lower()] for word in WORD.findall(text)] if text else []
    hits, gaps, gap = [], [], 0.0
    for i, value in enumerate(values):
        if value > 0:
            hits.append(i)
            gaps.append(gap)
            gap = 0.0
        else:
            gap += value
    if not hits:
        return len(values), []
    found = maximal_passages([values[i] for i in hits], gaps)
    ends, wanted = {}, {hits[k] for first, last, _ in found for k in (first, last)}
    for i, match in enumerate(WORD.finditer(text)):
        if i in wanted:
            ends[i] = match.span()
    return len(values), [(ends[hits[first]][0], ends[hits[last]][1], total) for first, last, total in found]


def surprising(text: str | None, scores: WordScores, chance: float) -> list[tuple[int, int, float]]:
    """The significant passages of a text with their surprise."""
    n, found = passages(text, scores)
    with_surprise = [(start, end, float(total - np.log(chance * n))) for start, end, total in found]
    return [passage for passage in with_surprise if passage[2] > 0]


# --- fitting --------------------------------------------------------------------

def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``text``, ``toxic`` and ``part`` (0 to 3) of at most TRAINING_DOCS documents."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    part = F.pmod(F.xxhash64("text"), F.lit(4)).alias("part")  # copies of a text stay together
    return texts.join(F.broadcast(known), "doc_id").select("text", "toxic", part)


def contents(texts: pd.Series) -> pd.DataFrame:
    """The distinct pieces of each text, and the smallest hash of its word
    triples, which near copies of a text share as a rule."""
    rows = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        triples = set(zip(words, words[1:], words[2:])) or {tuple(words)}
        rows.append((min(crc32(" ".join(t).encode()) for t in triples), list({p for word in set(words) for p in pieces(word)})))
    return pd.DataFrame(rows, columns=["family", "pieces"])


def word_odds(sample: DataFrame) -> dict[str, float]:
    """Log-odds of toxic words and beginnings, and of ordinary words.  Near copies count once."""
    found = sample.select("toxic", F.pandas_udf(contents, "family long, pieces array<string>")("text").alias("c"))
    found = found.select("toxic", "c.*").dropDuplicates(["family", "toxic"])
    sizes = {row["toxic"]: row["count"] for row in found.groupBy("toxic").count().collect()}
    n_bad, n_good = sizes.get(1, 0), sizes.get(0, 0)
    if not n_bad or not n_good:
        return {}
    counts = found.select("toxic", F.explode("pieces").alias("piece")).groupBy("piece").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    prior = PRIOR * (F.col("bad") + F.col("good"))
    bad, good = F.col("bad") + prior, F.col("good") + prior
    weight = PRIOR * (n_bad + n_good)
    odds = F.log(bad / (n_bad + weight)) - F.log(good / (n_good + weight))
    clear = (odds / F.sqrt(1 / bad + 1 / good) >= MIN_Z) & (F.col("bad") >= MIN_TOXIC_DOCS)
    ordinary = (odds < ORDINARY) & (F.col("bad") + F.col("good") >= MIN_ORDINARY_DOCS) & ~F.endswith("piece", F.lit("-"))
    return {row["piece"]: row["odds"] for row in counts.where(clear | ordinary).select("piece", odds.alias("odds")).collect()}


def logistic_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull to zero."""
    x = np.column_stack([np.log1p(evidence), np.ones(len(evidence))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Learn a model from documents with labels (``doc_id``, ``toxic`` 0 or 1).

    Three quarters of the sample teach the words, the rest the calibration.
    """
    sample = stored(labelled_sample(docs, labels, doc_id, text), "labelled-sample")
    model = Model(word_odds(sample.where("part > 0")))
    scores = WordScores(model.odds)

    def largest(texts: pd.Series) -> pd.DataFrame:
        found = [passages(t, scores) for t in texts]
        return pd.DataFrame({"n": [n for n, _ in found], "sums": [[total for _, _, total in p] for _, p in found]})

    measured = F.pandas_udf(largest, "n long, sums array<double>")(F.col("text"))
    rows = sample.where("part = 0").select("toxic", measured.alias("m")).select("toxic", "m.*").collect()
    if not rows:
        return model
    toxic = np.array([r["toxic"] for r in rows], float)
    ordinary = [(r["n"], max(r["sums"], default=0.0)) for r in rows if not r["toxic"] and r["n"]]
    if ordinary:
        model.chance = len(ordinary) / sum(n * np.exp(-top) for n, top in ordinary)
    surprise = [sum(max(0.0, total - np.log(model.chance * r["n"])) for total in r["sums"]) for r in rows]
    model.curve = logistic_curve(np.array(surprise), toxic)
    return model


# --- scoring --------------------------------------------------------------------

def toxic_passages(text: Column, model: Model) -> Column:
    """Significant passages of a text: positions in it and surprise."""
    scores, chance = WordScores(model.odds), model.chance

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([surprising(t, scores, chance) for t in texts], dtype=object)

    return F.pandas_udf(find, PASSAGES)(text)


def score_documents(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``score``, ``predicted`` and ``passages``."""
    slope, intercept = model.curve
    found = docs.select(docs[doc_id].alias("doc_id"), toxic_passages(docs[text], model).alias("passages"))
    evidence = F.aggregate("passages", F.lit(0.0), lambda total, passage: total + passage["surprise"])
    score = 1 / (1 + F.exp(-(slope * F.log1p(evidence) + intercept)))
    return found.select("doc_id", score.alias("score"), "passages").select(
        "doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
