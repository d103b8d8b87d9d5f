"""Secrets in texts: plain patterns, and weak parts that only count together.

A user name, a short password or a host name alone is no finding.  Each weak
part has a scope of text around it, and an interval join within the scope tells
which complementary parts stand there: what opens a door (secret), for whom
(identifier) and where (endpoint).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Findings in their own right, in the order in which spans with the same start are listed.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED = 8

#: Parts that are reported only beside complementary ones.
IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
                        re.IGNORECASE | re.ASCII)
WEAK_SECRET = re.compile(r"""(?:pwd|pass|passphrase|private_?key|secret_?access_?key|auth)["']?\x20*[:=]\x20*["']?([^\s"',;]{4,})""",
                         re.IGNORECASE | re.ASCII)
#: The part before ``://`` is bounded, so that long runs of letters are not read again from each of them.
ENDPOINT = re.compile(r"""(?:[a-z][a-z0-9+.-]{0,30}://[^\s"'<>]+|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.-]+(?::\d+)?)""",
                      re.IGNORECASE | re.ASCII)
#: A cheap test for texts that can hold weak parts: all of them need one of these marks.
ASSIGNMENT = re.compile(r"[:=]")

KINDS = ("assign", "access", "hex", "identifier", "weak_secret", "endpoint")
Span = tuple[int, str, int]


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Findings that need no company, by kind, as (start, end) in characters."""
    return {"assign": [m.span() for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED],
            "access": [m.span() for m in ACCESS.finditer(text)],
            "hex": [m.span() for m in HEX.finditer(text)]}


def near(spans: list[tuple[int, int]], others: list[tuple[int, int]], scope: int) -> np.ndarray:
    """For each span, whether one of ``others`` (in order, not overlapping) touches the ``scope`` around it."""
    if not spans or not others:
        return np.zeros(len(spans), bool)
    a, b = np.array(spans), np.array(sorted(others))
    return np.searchsorted(b[:, 0], a[:, 1] + scope) > np.searchsorted(b[:, 1], a[:, 0] - scope, "right")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def linked_spans(text: str, base: dict[str, list[tuple[int, int]]], scope: int) -> dict[str, list[tuple[int, int]]]:
    """Weak parts with company: a secret with an identifier or endpoint, and those two with a secret."""
    weak = {}
    strong = merged([s for spans in base.values() for s in spans])
    for kind, pattern in (("identifier", IDENTIFIER), ("weak_secret", WEAK_SECRET), ("endpoint", ENDPOINT)):
        spans = [m.span() for m in pattern.finditer(text)]
        weak[kind] = [s for s, taken in zip(spans, near(spans, strong, -1)) if not taken]
    secrets = (weak["weak_secret"], base["assign"], base["hex"])
    people = (weak["identifier"], base["access"])
    any_near = lambda spans, groups: np.logical_or.reduce([near(spans, g, scope) for g in groups])
    company = {"weak_secret": any_near(weak["weak_secret"], (*people, weak["endpoint"])),
               "identifier": any_near(weak["identifier"], secrets),
               "endpoint": any_near(weak["endpoint"], secrets) & any_near(weak["endpoint"], people)}
    return {kind: [s for s, kept in zip(weak[kind], company[kind]) if kept] for kind in weak}


def in_order(spans: dict[str, list[tuple[int, int]]]) -> list[Span]:
    """All spans as (start, kind, end), by start and then by kind."""
    return sorted(((a, kind, b) for kind, of in spans.items() for a, b in of),
                  key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)


SCHEMA = ("id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
          "n_linked long")


def find_secrets(docs: DataFrame, scope: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns per row the id, the number of findings of each plain kind,
    ``base_sha256`` (of those findings as ``kind:start:end``), ``spans`` (all
    findings, linked ones too) and ``n_linked``.  ``scope`` is how many
    characters around a weak part its company may stand.  A null text counts as
    empty and has no findings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                linked = linked_spans(text, base, scope) if ASSIGNMENT.search(text) else {}
                rows.append((*(len(base[k]) for k in KINDS[:3]),
                             hashlib.sha256(as_text(in_order(base)).encode()).hexdigest(),
                             as_text(in_order(base | linked)), sum(map(len, linked.values()))))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked"]
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, kinds)], names=["id", *names])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, SCHEMA).withColumnRenamed("id", id_column)
