"""License notices and tags in texts.

One Aho-Corasick automaton finds all phrases and identifier tags in the words of
a text.  What follows a tag is a license expression with ``and``, ``or`` and
``with``; a shunting-yard parser puts it in postfix order and evaluates it to
the licenses it names and the strictest duty it leaves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.words import LETTERS, joined_words, word_spans

#: Phrases that name a license, with its label.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Phrases of notices, with the label they add.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc", "licensed under cc by 4 0": "cc-by", "creative commons attribution": "cc-by",
    "cc0 1 0 universal": "cc0", "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0", "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd 2 clause license": "bsd", "bsd 3 clause license": "bsd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: What licenses ask of users, mildest first, and the beginnings of identifiers that ask it.
DUTIES = ("none", "notice", "share_alike", "network_share_alike", "non_commercial", "reserved", "unknown")
DUTY_OF = {"cc0": "none", "unlicense": "none", "0bsd": "none", "mit": "notice", "apache": "notice", "bsd": "notice",
           "isc": "notice", "cc-by-nc": "non_commercial", "cc-by-sa": "share_alike", "cc-by": "notice",
           "lgpl": "share_alike", "mpl": "share_alike", "epl": "share_alike", "agpl": "network_share_alike",
           "gpl": "share_alike", "eupl": "share_alike", "cddl": "share_alike", "ofl": "share_alike", "zlib": "notice",
           "x11": "notice", "ncsa": "notice", "postgresql": "notice", "openssl": "notice", "bsl": "notice",
           "artistic": "notice", "python": "notice", "psf": "notice", "php": "notice", "wtfpl": "none",
           "all-rights-reserved": "reserved"}
#: Identifiers that a license expression may hold: short names, families with a version or variant, and own texts.
IDENTIFIER = re.compile(r"""(?:mit(?:-0)?|isc|zlib|x11|ncsa|postgresql|openssl|0bsd|unlicense|wtfpl
                             |(?:apache|a?gpl|lgpl|mpl|epl|eupl|cddl|ofl|bsl|bsd|artistic|python|psf|php|cc0|cc-by(?:-(?:nc|nd|sa))*)
                              -[0-9][0-9a-z.]*(?:-[a-z0-9.]+)*\+?
                             |licenseref-[a-z0-9.-]+)""", re.VERBOSE)
#: What may follow ``with``.
EXCEPTION = re.compile(r"[a-z0-9.-]*exception[a-z0-9.-]*")
STRENGTH = {"with": 3, "and": 2, "or": 1}
PARTS = re.compile(r"[A-Za-z0-9.+-]+|[()]")


def duty(label: str) -> int:
    """The rank in ``DUTIES`` of what a license asks; the longest known beginning decides."""
    known = max((k for k in DUTY_OF if label.startswith(k)), key=len, default=None)
    return DUTIES.index(DUTY_OF[known] if known else "unknown")


def postfix(expression: str) -> list[str]:
    """A license expression in postfix order.

    It ends where two names or operators stand side by side, or at a word that names no license.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for part in PARTS.findall(expression.lower()):
        if part == "(":
            if not operand_next:
                break
            waiting.append(part)
        elif part == ")":
            if operand_next or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif part in STRENGTH:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[part]:
                out.append(waiting.pop())
            waiting.append(part)
            operand_next = True
        else:
            name = EXCEPTION if waiting and waiting[-1] == "with" else IDENTIFIER
            if not operand_next or not name.fullmatch(part.rstrip(".")):
                break
            out.append(part.rstrip("."))
            operand_next = False
    if operand_next and waiting:  # an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        waiting = waiting[:-1]
    return out + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[set[str], int] | None:
    """The licenses an expression names and the duty that is left: ``and`` takes the stricter one, ``or`` the milder.

    ``with`` adds an exception, which names no license of its own.
    """
    values: list[tuple[set[str], int]] = []
    for part in postfix(expression):
        if part in STRENGTH:
            if len(values) < 2:
                return None
            (right, b), (left, a) = values.pop(), values.pop()
            values.append((left, a) if part == "with" else (left | right, max(a, b) if part == "and" else min(a, b)))
        else:
            values.append(({part}, duty(part)))
    return values[0] if len(values) == 1 else None


def automaton() -> ahocorasick.Automaton:
    """All phrases, with a space on either side so that only whole words match."""
    found: dict[str, list[tuple[str, str | None]]] = {}
    for kind, phrases in (("base", BASE_PHRASES), ("notice", NOTICES), ("tag", {TAG: None})):
        for phrase, label in phrases.items():
            found.setdefault(f" {phrase} ", []).append((kind, label))
    machine = ahocorasick.Automaton()
    for phrase, meanings in found.items():
        machine.add_word(phrase, (len(phrase), meanings))
    machine.make_automaton()
    return machine


def scan(text: str, machine: ahocorasick.Automaton) -> tuple:
    """What ``scan_licenses`` returns for one text, without the id."""
    data = text.encode().lower()
    words, starts, _ = joined_words(data, LETTERS)
    places, base, more, duties, tags, tagged = [], set(), set(), [], [], False
    for end, (size, meanings) in machine.iter(" " + words.decode("latin-1")):
        word = int(np.searchsorted(starts, end - size + 1))
        for kind, label in meanings:
            if kind == "base":
                places.append(word)
                base.add(label)
            elif kind == "notice":
                more.add(label)
            else:
                tags.append(word)
    if tags:
        _, begins, ends = word_spans(data, LETTERS)
        # An expression lasts until its line ends or the next tag begins.
        for word, limit in zip(tags, [*(int(begins[w]) for w in tags[1:]), len(data)]):
            at = int(ends[word + len(TAG.split()) - 1])
            stop = data.find(b"\n", at, limit)
            if result := evaluate(data[at:limit if stop < 0 else stop].decode("utf-8", "replace").lstrip(" :")):
                tagged = True
                more |= result[0]
                duties.append(result[1])
    duties += [duty(label) for label in ([] if tagged else base | more)]
    score = 1.0 if tagged else 0.9 if more else 0.6 if base else 0.0
    return (len(starts), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | more)), score, DUTIES[max(duties)] if duties else None)


SCHEMA = ("id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, duty string")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scan every whole text for licenses.

    Returns per row the id, ``n_words``, ``n_base`` (places of the phrases that
    name a license), ``first_word`` and ``last_word`` (smallest and largest word
    index of those), ``base_labels``, ``labels`` (with those of notices and
    tags), ``score`` (how sure it is that the text carries a license: 1 for a
    tag, 0.9 for a notice, 0.6 for a name, else 0) and ``duty`` (the strictest
    that applies).  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton()
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "duty"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
        for batch in batches:
            columns = list(zip(*(scan(t.as_py() or "", machine) for t in batch.column("text")))) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, kinds)], names=["id", *names])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, SCHEMA).withColumnRenamed("id", id_column)
