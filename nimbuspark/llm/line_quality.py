"""Quality rules, lines first.

Every line is judged on its own: a line that is navigation, boilerplate, a
repeat of an earlier line or more marks than words is removed.  A document is
then rejected when cleaning took too much of its text, or when the whole-text
rules fail (too few words, or mostly repeated word triples).

Words are runs of characters other than ASCII white space.  A NULL or empty
text has no words and is rejected.  Each row is judged alone, so repeated rows
and ties get equal verdicts, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import limit_text_batches, unused_name

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected when lines holding more than this share of its word characters were removed.
MAX_LOST = 0.5

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Marks between the entries of a menu or a table row.
SEPARATORS = re.compile(r"(?<!\S)(?:[|>»•·/]|::|->)(?!\S)")
#: A word followed by marks that prose does not put there.
MARKED = re.compile(r"\w[,.]?(?:!!|\?\?|[#*$%&~^=_]{2,})[,.]?(?!\S)")
ENDS = tuple(".!?…:;\"'”’»)")
#: Phrases of page furniture, looked for in short lines.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookies?|enable javascript|sign (?:in|up)"
    r"|log ?in|subscribe|newsletter|share (?:this|on)|read more|click here|back to top|skip to content)\b", re.I)
BOILERPLATE_WORDS = 25
HEADING_WORDS = 3

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
           " base_failed boolean, kept boolean, lost_share double, clean_text string")


def line_fails(line: str) -> bool:
    """Whether a line with words is navigation, boilerplate or noise."""
    n = len(line.split())
    if len(SEPARATORS.findall(line)) * 4 >= n and n > 1:
        return True
    if len(MARKED.findall(line)) * 3 > n:
        return True
    if n < HEADING_WORDS and not line.rstrip().endswith(ENDS):
        return True
    return n <= BOILERPLATE_WORDS and bool(BOILERPLATE.search(line))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def judge(text: str | None) -> tuple:
    """The values of :data:`COLUMNS` for one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    word_chars = len(text) - sum(map(text.count, BLANKS))
    seen, clean, repeats, lost = set(), [], 0, 0
    for line in text.split("\n"):
        if not line.strip(BLANKS):
            continue
        again = line in seen
        repeats += again
        seen.add(line)
        if again or line_fails(line):
            lost += len(line) - sum(map(line.count, BLANKS))
        else:
            clean.append(line)
    n_repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * len(words)
    share = lost / word_chars if word_chars else 0.0
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), repeats, n_repeated,
            failed, not failed and share <= MAX_LOST, share, "\n".join(clean))


def judge_batch(texts: pd.Series) -> pd.DataFrame:
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    return pd.DataFrame([judge(t) for t in texts], columns=names)


def judged(text: Column) -> Column:
    return F.pandas_udf(judge_batch, COLUMNS)(text)


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, counts, verdict, share of word
    characters lost and the text without its failing lines."""
    limit_text_batches(docs.sparkSession)
    return docs.select(docs[doc_id].alias("doc_id"), judged(docs[text]).alias("verdict")).select("doc_id", "verdict.*")


def cleaned_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, without its failing lines."""
    limit_text_batches(docs.sparkSession)
    verdict = unused_name(docs, "_verdict")
    passed = docs.withColumn(verdict, judged(docs[text])).where(F.col(verdict)["kept"])
    return passed.withColumn(text, F.col(verdict)["clean_text"]).drop(verdict)
