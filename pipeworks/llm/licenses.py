"""Licence statements in texts, found by ordered signature rules.

A text is reduced to lower-case words. Rules whose keyword occurs are matched against them;
a match that lies inside a match of an earlier rule is dropped, so "GNU General Public
License, version 3" is one statement and not three. The base phrases are reported in any
case. Null and empty texts have no words and no labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pipeworks.llm.license_rules import BASE_PHRASES, RULES
from pipeworks.llm.words import FOLDED, IS_WORD

#: Bytes to lower case, and all that is in no word to a space.
TO_WORDS = bytes(int(FOLDED[b]) - 1 if IS_WORD[b] else 32 for b in range(256))
FIELDS = [
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
]


def license_scan(text: Column) -> Column:
    """A struct with the number of words, the base phrases' places, all labels and a score.

    ``n_base`` counts the places where a base phrase stands; ``first_word`` and ``last_word``
    are the first and last of them, in words from 0. ``score`` is the confidence of the
    surest rule that matched, 0 without any.
    """

    @F.arrow_udf(
        "struct<n_words:long,n_base:long,first_word:long,last_word:long,"
        "base_labels:string,labels:string,score:double>"
    )
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base = {k: re.compile(rf"(?<= ){v}(?= )".encode()) for k, v in BASE_PHRASES.items()}
        rules: dict[bytes, list] = {}
        for priority, rule in enumerate(RULES):
            pattern = re.compile(rf"(?<= )(?:{rule.pattern})(?= )".encode())
            rules.setdefault(rule.keyword.encode(), []).append((priority, pattern, rule))
        for texts in columns:
            out = [_scan(data.as_py() or b"", base, rules) for data in texts.cast(pa.binary())]
            yield pa.array(out, pa.struct(FIELDS))

    return scan(text)


def _scan(data: bytes, base: dict[str, re.Pattern], rules: dict[bytes, list]) -> dict:
    words = data.translate(TO_WORDS).split()
    text = b" " + b" ".join(words) + b" "
    places, labels, score = [], set(), 0.0
    for label, pattern in base.items():
        found = [m.start() for m in pattern.finditer(text)]
        if found:
            labels.add(label)
            places += found
            score = 0.5
    matches = []
    for keyword, own in rules.items():
        if keyword in text:
            for priority, pattern, rule in own:
                matches += [(priority, m.start(), m.end(), rule) for m in pattern.finditer(text)]
    base_labels, kept = sorted(labels), []
    for _, start, stop, rule in sorted(matches, key=lambda m: m[:3]):
        if not any(a <= start and stop <= b for a, b in kept):
            kept.append((start, stop))
            labels.add(rule.label)
            score = max(score, rule.confidence)
    at = [text.count(b" ", 0, p) - 1 for p in (min(places), max(places))] if places else [None, None]
    return {
        "n_words": len(words), "n_base": len(places), "first_word": at[0], "last_word": at[1],
        "base_labels": ",".join(base_labels), "labels": ",".join(sorted(labels)), "score": score,
    }
