"""Licence notices in documents: identifier tags with their expressions, and the phrases of notices."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kakeibo.llm.textbytes import ascii_folded_words, batches_of_rows

#: Phrases that always count, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Per label: how far it restricts use (0 not at all, 1 entirely), the starts of its identifiers, and further phrases.
LICENCES: dict[str, tuple[float, tuple[str, ...], tuple[str, ...]]] = {
    "public-domain": (0.1, ("cc0", "unlicense", "0bsd", "pddl"), ("released into the public domain", "dedicated to the public domain", "cc0 1 0")),
    "mit": (0.2, ("mit", "x11"), ("mit license", "permission is hereby granted free of charge")),
    "bsd": (0.2, ("bsd",), ("bsd license", "clause bsd", "redistribution and use in source and binary forms")),
    "isc": (0.2, ("isc",), ("isc license",)),
    "apache": (0.2, ("apache",), ("apache license", "apache software license")),
    "cc-by": (0.2, ("cc-by",), ("creative commons attribution",)),
    "cc-by-sa": (0.5, ("cc-by-sa",), ("cc by sa", "attribution sharealike", "attribution share alike")),
    "mpl": (0.5, ("mpl",), ("mozilla public license",)),
    "epl": (0.5, ("epl",), ("eclipse public license",)),
    "lgpl": (0.5, ("lgpl",), ("lesser general public license", "library general public license")),
    "gpl": (0.6, ("gpl",), ()),
    "agpl": (0.7, ("agpl",), ("affero general public license",)),
    "cc-by-nc": (0.8, ("cc-by-nc",), ("cc by nc", "attribution noncommercial", "attribution non commercial")),
    "cc-by-nd": (0.9, ("cc-by-nd", "cc-by-nc-nd"), ("cc by nd", "cc by nc nd", "attribution noderivatives", "attribution noderivs")),
    "reserved": (1.0, (), ("no part of this publication may be reproduced",)),
}
#: What an identifier that is not listed counts as.
UNKNOWN = ("other", 1.0)
#: An exception to a licence makes it no stricter than this.
WITH_EXCEPTION = 0.5

#: Words of the tags that a licence expression follows.
TAGS = ("spdx license identifier", "license expression")

_RAW_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_TAG_END = re.compile(rb"[\"']?[\x20\t]*[:=>][\x20\t\"']*")
_TOKEN = re.compile(rb"[\x20\t]*([()]|[0-9A-Za-z][0-9A-Za-z.+-]*)")
_BINDING = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """What an expression allows: how strict it is, and the labels it names."""

    strictness: float
    labels: frozenset[str]


def licence_of(identifier: str) -> Terms:
    """The licence that an identifier such as ``GPL-2.0-only`` names, by the longest listed start."""
    name = identifier.lower().rstrip("+")
    starts = [(len(s), label) for label, (_, ids, _) in LICENCES.items() for s in ids if name == s or name.startswith(f"{s}-")]
    label, strictness = (found := max(starts)[1], LICENCES[found][0]) if starts else UNKNOWN
    return Terms(strictness, frozenset([label]))


def _joined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":  # the right side is an exception, not a licence
        return Terms(min(left.strictness, WITH_EXCEPTION), left.labels)
    pick = min if operator == "or" else max
    return Terms(pick(left.strictness, right.strictness), left.labels | right.labels)


def evaluate(text: bytes, at: int = 0) -> Terms | None:
    """Evaluate the licence expression at ``at`` with two stacks, operators waiting for those that bind tighter.

    With "or" the user may choose the freer side, with "and" both apply.  The
    expression ends where the grammar does not go on; an operator left
    without its right side and open brackets are ignored.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def apply_down_to(binding: int) -> None:
        while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= binding:
            right, left = values.pop(), values.pop()
            values.append(_joined(waiting.pop(), left, right))

    operand_next = True
    while found := _TOKEN.match(text, at):
        token = found[1].decode().lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or token in _BINDING:
                break
            else:
                values.append(licence_of(token.rstrip(".")))
                operand_next = False
        elif token == ")":
            apply_down_to(0)
            if not waiting:
                break
            waiting.pop()
        elif token in _BINDING:
            apply_down_to(_BINDING[token])
            waiting.append(token)
            operand_next = True
        else:
            break
        at = found.end()
    while operand_next and waiting:  # nothing followed the last operator or bracket
        if waiting.pop() != "(":
            break
    while values and waiting:
        apply_down_to(0)
        if waiting:
            waiting.pop()
    return values[0] if values else None


def phrase_automaton() -> ahocorasick.Automaton:
    """Finds every phrase and tag in words that single spaces part; its values are (label or none, words, counts always)."""
    automaton = ahocorasick.Automaton()
    phrases = {p: (label, False) for label, (_, _, more) in LICENCES.items() for p in more}
    phrases |= {p: (label, True) for p, label in BASE_PHRASES.items()} | {p: (None, False) for p in TAGS}
    for phrase, (label, base) in phrases.items():
        automaton.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, base))
    automaton.make_automaton()
    return automaton


def notices(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[str, int, bool]], float]:
    """``(number of words, [(label, first word, counts always)], strictness)`` of a text."""
    words = ascii_folded_words(text)
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    found, tags, strictness = [], [], 0.0
    seen = before = 0
    for end, (label, length, base) in automaton.iter(line):
        before += line.count(" ", seen, end)
        seen = end
        if label is None:
            tags.append((before - length, before - 1))
        else:
            found.append((label, before - length, base))
            strictness = max(strictness, LICENCES[label][0])
    raw, passed = _RAW_WORD.finditer(text), 0
    for first, last in tags:
        if last < passed:
            continue
        after = _TAG_END.match(text, next(islice(raw, last - passed, None)).end())
        passed = last + 1
        if after and (terms := evaluate(text, after.end())):
            found += [(label, first, False) for label in sorted(terms.labels)]
            strictness = max(strictness, terms.strictness)
    return len(words), found, strictness


def licence_notices(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in whole texts.

    One automaton finds the phrases of notices and the tags that name a
    licence, such as ``SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND
    BSD-3-Clause``, whose expression is then evaluated.

    Returns the id, ``n_words``, ``notices`` (``label``, ``word``, the number
    of its first word from 0, and ``base``, whether it is one of
    ``BASE_PHRASES``) and ``strictness``: how far the strictest notice
    restricts use, from 0 (none found) to 1 (all rights reserved).  Null and
    empty texts have no words.  Rows are independent; repeated rows give equal
    results and an empty table gives an empty table.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, notices array<struct<label: string, word: bigint, base: boolean>>, strictness double"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton()

        def rows() -> Iterator[tuple[tuple, int]]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                    n, found, strictness = notices(text.as_py() or b"", automaton)
                    places = [{"label": label, "word": word, "base": base} for label, word, base in found]
                    yield (doc.as_py(), n, places, strictness), 100 * len(places)

        return batches_of_rows(rows(), arrow)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
