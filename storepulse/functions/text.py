"""Text analysis for keyword search.

A text is lower-cased (no other normalization) and scanned left to right; at
each position the longest custom dictionary word starting there is taken,
else one Han character, else the longest run of letters and digits that are
not Han; any other character only separates tokens.  The dictionary becomes a tree
of shared beginnings, which takes the longest word there is and looks at few
alternatives however many words it holds; the two base classes come after it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One Han character, or a run of non-Han letters and decimal digits.
HAN_CHAR = r"\p{IsHan}"
WORD_RUN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+"

_REGEX_SPECIAL = set(r"\^$.|?*+()[]{}-&")


def _escape(word: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in word)


def _tree(words: list[str]) -> str:
    """Pattern for the longest of sorted, distinct words; with an empty one among them it may also match nothing."""
    optional, words = words[0] == "", words[words[0] == "" :]
    if not words:
        return ""
    start = os.path.commonprefix([words[0], words[-1]])
    if start:
        body = _escape(start) + _tree([w[len(start) :] for w in words])
    else:
        body = "(?:" + _choice([(c, list(group)) for c, group in groupby(words, key=lambda w: w[0])]) + ")"
    return f"(?:{body})?" if optional else body


def _choice(groups: list[tuple[str, list[str]]]) -> str:
    """Alternatives by first character, halved until few are left to try."""
    if len(groups) <= 8:
        return "|".join(_tree(words) for _, words in groups)
    half = len(groups) // 2
    return f"(?=[{_escape(groups[0][0])}-{_escape(groups[half - 1][0])}])(?:{_choice(groups[:half])})|{_choice(groups[half:])}"


def token_pattern(words: Iterable[str] = ()) -> str:
    """The tokenizing regular expression for a dictionary, in lower case."""
    distinct = sorted({w.lower() for w in words if w})
    parts = ([_tree(distinct)] if distinct else []) + [HAN_CHAR, WORD_RUN]
    return "(?:" + "|".join(parts) + ")"


def tokens(text: Column, pattern: str) -> Column:
    """Tokens of ``text`` in order, repeats kept; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0), F.array().cast("array<string>"))


def dictionary_words(words: DataFrame) -> list[str]:
    """The analyzer dictionary (``word`` column) as lower-cased distinct words.

    The dictionary is configuration, read once on the driver to build the
    pattern.
    """
    distinct = words.select(F.lower(F.col("word")).alias("w")).where(F.col("w") != "").distinct()
    return sorted(r["w"] for r in distinct.collect())
