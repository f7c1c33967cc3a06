"""Find licences that texts declare: identifier tags, notice phrases and licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notice phrases, as words, and the label that each one gives.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
    "proprietary and confidential": "proprietary",
}
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")
TAG = "spdx license identifier"
TAG_PATTERN = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+\-:]+")

# How freely a text may be reused under a licence family, from 0 to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "bsd": 0.9, "apache": 0.9, "isc": 0.9,
    "cc-by": 0.8, "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "reserved": 0.0, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.5

# Lower-case A-Z; every other ASCII byte that is no digit or lower-case letter parts words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "expression string, score double"
)


def family(identifier: str) -> str:
    """The family of a licence identifier: ``GPL-2.0-or-later`` gives ``gpl``."""
    name = identifier.lower().rstrip("+")
    return next((f for f in sorted(FREEDOM, key=len, reverse=True) if name == f or name.startswith(f + "-")), name)


def parse_expression(text: str) -> list[str]:
    """The leading licence expression of ``text`` in postfix order, by the shunting-yard method.

    ``with`` binds tighter than ``and``, and that tighter than ``or``. Reading stops where the
    text no longer goes on as an expression. Operators left without operands are dropped.
    """
    binds = {"or": 1, "and": 2, "with": 3}
    out: list[str] = []
    waiting: list[str] = []
    want_name = True
    for token in TOKEN.findall(text):
        word = token.lower()
        if token == "(" and want_name:
            waiting.append(token)
        elif token == ")" and not want_name and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif word in binds and not want_name:
            while waiting and binds.get(waiting[-1], 0) >= binds[word]:
                out.append(waiting.pop())
            waiting.append(word)
            want_name = True
        elif want_name and word not in binds and token not in "()":
            out.append(token)
            want_name = False
        else:
            break
    if want_name and waiting and waiting[-1] in binds:
        waiting.pop()
    return out + [w for w in reversed(waiting) if w != "("]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """Families named in a postfix expression and its freedom.

    ``or`` leaves the choice, so the freest part counts; under ``and`` the strictest does;
    an exception after ``with`` changes neither.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token in ("or", "and", "with") and len(stack) >= 2:
            (right, b), (left, a) = stack.pop(), stack.pop()
            stack.append((left, a) if token == "with" else (left | right, max(a, b) if token == "or" else min(a, b)))
        else:
            name = family(token)
            stack.append(({name}, FREEDOM.get(name, UNKNOWN_FREEDOM)))
    return stack[0] if stack else (set(), UNKNOWN_FREEDOM)


def notice_automaton(phrases: list[str]) -> ahocorasick.Automaton:
    """An automaton over whole words: each phrase stands between single spaces."""
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """The row of ``FOUND`` for one text.

    ``score`` is the freedom of the strictest notice or expression, 0.5 where none is found.
    """
    words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    labels, base, starts, freedom, expressions = set(), set(), [], [], []
    seen, at = 0, 0
    for end, phrase in automaton.iter(line):
        if phrase == TAG:
            continue
        label = NOTICES[phrase]
        labels.add(label)
        freedom.append(FREEDOM[label])
        if phrase in BASE_NOTICES:
            seen, at = seen + line.count(" ", at, end), end
            starts.append(seen - phrase.count(" ") - 1)
            base.add(label)
    if f" {TAG} " in line:
        for tag in TAG_PATTERN.finditer(text):
            if postfix := parse_expression(tag[1]):
                names, free = evaluate(postfix)
                labels |= names
                freedom.append(free)
                expressions.append(" ".join(postfix))
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
        ",".join(sorted(labels)), "; ".join(expressions) or None, min(freedom, default=UNKNOWN_FREEDOM),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For each row's ``text``: its ``doc_id`` and the licences found, whole texts, one pass.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. ``n_base``
    counts all places of the three base notices, ``first_word`` and ``last_word`` their
    smallest and largest start. ``labels`` adds other notices and the names in licence
    expressions after an SPDX tag; ``expression`` holds these in postfix order. A null text
    counts as empty: no words, no labels. Every row is judged for itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = notice_automaton([*NOTICES, TAG])
        for batch in batches:
            rows = [scan_text(t or "", automaton) for t in batch.column("text").to_pylist()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kinds = [pa.int64()] * 4 + [pa.string()] * 3 + [pa.float64()]
    names = ["doc_id", *[c.split()[0] for c in FOUND.split(", ")]]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, {FOUND}")
