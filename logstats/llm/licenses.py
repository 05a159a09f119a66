r"""Licence scan: notice phrases and identifier tags in whole texts.

One Aho-Corasick automaton finds every phrase and the identifier tag in a
single pass over the words of a text, so punctuation and line breaks inside a
notice do not matter. The expression after a tag (``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``) is brought into postfix order by the shunting-yard
algorithm and evaluated against the licences that a caller permits.

A null or empty text has no words, no labels and score 0. A malformed
expression adds no label and permits nothing.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from logstats.llm.textblocks import LOWER_ASCII, byte_texts, derive

#: Notices that every scan counts and places.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
RESERVED = "proprietary"
#: Further notices, which add labels only.
MORE_PHRASES = {
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "creative commons": "cc",
    "under cc by": "cc",
    "boost software license": "bsl",
    "all rights reserved": RESERVED,
}
TAG = "spdx license identifier"
PERMITTED = ("mit", "apache", "bsd", "isc", "bsl", "zlib", "unlicense", "cc0", "0bsd")

_WORDS_ONLY = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in LOWER_ASCII)
_TAG_LINE = re.compile(rb"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The label of a licence identifier: its part before the first hyphen, in lower case."""
    return identifier.lower().split("-")[0].rstrip("+")


def postfix(expression: str) -> list[str] | None:
    """The expression's identifiers and operators in postfix order; None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``; operators in lower case.
    Text that follows a complete expression, such as the end of a comment, is left out.
    """
    out: list[str] = []
    held: list[str] = []
    place, operand_next = 0, True
    while found := _TOKEN.match(expression, place):
        word = found[1]
        operator = word.lower() if word.lower() in _PRECEDENCE else None
        if operand_next:
            if operator or word == ")":
                return None
            (held if word == "(" else out).append(word)
            operand_next = word == "("
        elif operator:
            while held and held[-1] != "(" and _PRECEDENCE[held[-1]] >= _PRECEDENCE[operator]:
                out.append(held.pop())
            held.append(operator)
            operand_next = True
        elif word == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        else:
            break
        place = found.end()
    if operand_next or "(" in held:
        return None
    return out + held[::-1]


def evaluate(expression: str, permitted: frozenset[str]) -> tuple[frozenset[str], bool]:
    """Licence labels named by an expression, and whether it can be met with ``permitted`` ones.

    Either side suffices for ``or``, both sides are needed for ``and``. An
    exception after ``with`` only loosens its licence and names no licence.
    """
    stack: list[tuple[frozenset[str], bool]] = []
    for item in postfix(expression) or ():
        if item not in _PRECEDENCE:
            stack.append((frozenset([family(item)]), family(item) in permitted))
            continue
        b, a = stack.pop(), stack.pop()
        stack.append(a if item == "with" else (a[0] | b[0], a[1] or b[1] if item == "or" else a[1] and b[1]))
    return stack[0] if stack else (frozenset(), False)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes, permitted: frozenset[str]) -> tuple:
    """Values of the columns that ``scan_licenses`` adds, for one text."""
    words = text.translate(_WORDS_ONLY).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    starts, base, labels, tagged = [], set(), set(), False
    read = words_read = 0
    for end, phrase in _automaton().iter(line):  # in order of their ends
        words_read += line.count(" ", read, end)
        read = end
        if phrase in BASE_PHRASES:
            starts.append(words_read - phrase.count(" ") - 1)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(MORE_PHRASES[phrase])
    labels |= base
    # licences reserve all rights too, so the reservation only counts where it stands alone
    allowed = (labels - {RESERVED} or labels) <= permitted if labels else None
    stated = 0
    for found in _TAG_LINE.findall(text) if tagged else ():
        named, met = evaluate(found.decode("latin-1"), permitted)
        labels |= named
        stated += bool(named)
        allowed = met and allowed is not False
    score = 1.0 if stated else 1 - 0.2 ** len(labels)
    places = (min(starts), max(starts)) if starts else (None, None)
    return (len(words), len(starts), *places, ",".join(sorted(base)), ",".join(sorted(labels)), allowed, score)


FINDINGS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, permitted boolean, score double"
)


def scan_licenses(documents: DataFrame, text: str = "text", permitted: tuple[str, ...] = PERMITTED) -> DataFrame:
    """``documents`` without the text, with what the scan finds in each whole text.

    ``n_base`` counts the places of the base phrases; ``first_word`` and
    ``last_word`` are the smallest and largest word position where one starts.
    ``labels`` holds every licence named by a notice or an identifier tag,
    ``permitted`` whether ``permitted`` licences meet them (null without any),
    and ``score`` how surely the text states a licence.
    """
    allowed = frozenset(permitted)

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [scan_text(t, allowed) for t in byte_texts(texts)]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.bool_(), pa.float64()]
        return [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

    return derive(documents, text, FINDINGS, compute, (text,))
