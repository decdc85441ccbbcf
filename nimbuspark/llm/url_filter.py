"""Allow or block web addresses by wildcard rules.

All rules run at once in one bit-parallel automaton.  A rule is a string of
characters and stars; every position in it is one bit of a mask of 64-bit
words.  For each character of an address the mask moves on by one bit where
the rule expects that character, and stays where a star stands.  A batch of
addresses advances together, one character of each at a time.

Rules see an address as ``.host/path``: the host after ``://`` with A-Z
lower-cased, the path without query and fragment.  ``*`` stands for any
characters but ``/``, and ``**`` for any characters.

A NULL address, or one without ``://``, has an empty host and path, fits no
rule and is allowed.  Each row is judged alone, so repeated rows get equal
verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Verdicts for hosts with their subdomains, below a path; the longest that fits wins.
HOST_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)
#: Blocked when no host rule fits: kinds of hosts, and files that are not pages.
BLOCKED = (
    "*casino**", "*poker**", "*-bets.**", "*-pills.**", "*porn**", "*spam**", "*.ads.**", "*ads-track**",
    "**.exe", "**.zip", "**.gz", "**.mp4", "**.jpg", "**.png",
)


@dataclass(frozen=True)
class Rule:
    glob: str
    verdict: str
    #: What the result calls the rule; None for rules that only decide the rest.
    name: str | None = None


def host_rule(line: str) -> Rule:
    verdict, address = line.split(" ", 1)
    return Rule(f"*.{address}**", verdict, address)


class RuleAutomaton:
    """Masks of all rules: one bit for the start of a rule and one for each of its characters."""

    OTHER = 128  # any character beyond ASCII

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        pieces = [re.findall(r"\*\*|\*|[^*]", rule.glob) for rule in rules]
        bits = sum(1 + sum(p[0] != "*" for p in rule) for rule in pieces)
        self.words = -(-bits // 64)
        self.expects = np.zeros((self.OTHER + 1, self.words), np.uint64)
        self.stays = np.zeros((self.OTHER + 1, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.last: list[int] = []
        bit = -1
        for rule in pieces:
            bit += 1
            self._set(self.start, bit)
            for piece in rule:
                if piece[0] != "*":
                    bit += 1
                    self._set(self.expects[min(ord(piece), self.OTHER)], bit)
                    continue
                for code in range(self.OTHER + 1):
                    if piece == "**" or code != ord("/"):
                        self._set(self.stays[code], bit)
            self.last.append(bit)

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, addresses: list[str]) -> np.ndarray:
        """For each address and rule, whether the rule fits the whole address."""
        lengths = np.fromiter(map(len, addresses), np.int64, len(addresses))
        codes = np.minimum(np.frombuffer("".join(addresses).encode("utf-32-le"), np.uint32), self.OTHER)
        order = np.argsort(-lengths, kind="stable")  # the longest first: those still running are a prefix
        begins = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        mask = np.tile(self.start, (len(addresses), 1))
        for i, n in enumerate(running):
            code, now = codes[begins[:n] + i], mask[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            mask[:n] = moved & self.expects[code] | now & self.stays[code]
        fits = np.empty((len(addresses), len(self.rules)), bool)
        for k, bit in enumerate(self.last):
            fits[order, k] = (mask[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return fits


def host_and_path(url: str | None) -> tuple[str, str]:
    _, scheme_end, rest = (url or "").partition("://")
    if not scheme_end:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return host.encode().lower().decode(), path


def judge_urls(pages: DataFrame, host_rules=HOST_RULES, blocked=BLOCKED, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, the ``rule``
    that decided or NULL, and the ``verdict``."""
    # The longest host rule comes first, so the first rule that fits decides.
    rules = sorted(map(host_rule, host_rules), key=lambda rule: -len(rule.name)) + [Rule(glob, "block") for glob in blocked]
    rules.append(Rule("**", "allow"))
    names, verdicts = np.array([r.name for r in rules], object), np.array([r.verdict for r in rules], object)
    automaton = RuleAutomaton(rules)

    def judge(urls: pd.Series) -> pd.DataFrame:
        parts = [host_and_path(u) for u in urls]
        first = automaton.match([f".{host}{path}" for host, path in parts]).argmax(axis=1)
        return pd.DataFrame({"host": [p[0] for p in parts], "path": [p[1] for p in parts],
                             "rule": names[first], "verdict": verdicts[first]})

    verdict = F.pandas_udf(judge, "host string, path string, rule string, verdict string")
    return pages.select(pages[page_id].alias("page_id"), verdict(pages[url]).alias("judged")).select("page_id", "judged.*")
