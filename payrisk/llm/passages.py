"""Removal of passages that an earlier document already holds.

Every document is cut into blocks of half a window, end to end, and these
blocks are the index.  Any window that two documents share covers a whole block
of each of them, wherever it starts, so probing the index with the block-long
stretch at every word finds an anchor inside each shared window.  Around the
anchors alone, whole windows are then compared, and neighbouring windows that
match join up to the longest repeated passages.

Documents are dealt into bins of a few thousand rows.  Bins exchange packed
arrays of hashes, never texts or pairs of documents, so a passage that stands in
a third of the corpus costs one entry per bin.  Windows of different bins are the
same if 96 bits of two independent hashes agree: among a million million windows,
one false match is expected in about a hundred thousand runs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.words import NOT_SPACE, word_spans

#: Odd numbers, so that multiplying by them can be undone in 64-bit arithmetic.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
CHECK_BASE = 0xA0761D6478BD642F
#: Bytes hashed at once.
PORTION = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, in 64 bits."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


_UP, _DOWN = _powers(BYTE_BASE, PORTION + 1), _powers(_inverse(BYTE_BASE), PORTION + 1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    data, starts, ends = word_spans(text, NOT_SPACE)
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        stop = int(np.searchsorted(ends, first + PORTION, "right"))
        if stop == at:  # one word is longer than a portion
            out[at] = int.from_bytes(hashlib.sha256(data[first:ends[at]].tobytes()).digest()[:8], "little")
            at += 1
            continue
        values = (data[first:ends[stop - 1]].astype(np.uint64) + np.uint64(1)) * _UP[:ends[stop - 1] - first]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        a, b = starts[at:stop] - first, ends[at:stop] - first
        out[at:stop] = _mixed((sums[b] - sums[a]) * _DOWN[a] + (b - a).astype(np.uint64))
        at = stop
    return out


def _run_hashes(words: np.ndarray, starts: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of the ``size`` word hashes from each start on."""
    n = len(words)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, n), dtype=np.uint64)])
    return _mixed((sums[starts + size] - sums[starts]) * _powers(_inverse(base), n)[starts])


@dataclass
class Bin:
    """The documents of one bin in order of their ids, as one row of word hashes."""

    ids: np.ndarray
    texts: list[str]
    words: np.ndarray
    first: np.ndarray  # of each document, and the end of the last

    @classmethod
    def of(cls, table: pa.Table) -> Bin:
        table = table.sort_by([("id", "ascending")])
        texts = [t or "" for t in table.column("text").to_pylist()]
        hashes = [word_hashes(t.encode()) for t in texts]
        return cls(table.column("id").to_numpy(), texts, np.concatenate([np.zeros(0, np.uint64), *hashes]),
                   np.concatenate([[0], np.cumsum([len(h) for h in hashes], dtype=np.int64)]))

    def stretches(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``size`` words in a row start within one document, and their hashes."""
        n = len(self.words)
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        starts = np.flatnonzero(room >= size)
        return starts, _run_hashes(self.words, starts, size, WORD_BASE)

    def checks(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Another 32 bits to tell apart different stretches whose hashes agree by chance."""
        return (_run_hashes(_mixed(self.words), starts, size, CHECK_BASE) >> np.uint64(32)).astype(np.uint32)

    def document(self, words: np.ndarray) -> np.ndarray:
        """The index of the document that each word belongs to."""
        return np.searchsorted(self.first, words, "right") - 1


def _by_part(values: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted hashes, where each of ``parts`` equal ranges starts and ends."""
    ranges = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(ranges, np.arange(parts + 1, dtype=np.uint64))
    return cuts[:-1], cuts[1:]


def _short(hashes: np.ndarray) -> np.ndarray:
    """What is sent of anchor hashes: 32 bits beside their range.  A chance match only adds a window to compare."""
    return hashes.astype(np.uint32)


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.Table.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


PROBES = "part int, bin int, once binary, again binary, blocks binary"
ANCHORS = "bin int, part int, hashes binary"
WINDOWS = "part int, bin int, hashes binary, checks binary, least binary, again binary"
REPEATS = "bin int, hashes binary, least binary"


def _probe(block: int, parts: int):
    """Send the hashes of all stretches of a bin, and which of them are blocks of the index."""
    def run(table: pa.Table) -> pa.Table:
        docs = Bin.of(table)
        starts, hashes = docs.stretches(block)
        values, counts = np.unique(hashes, return_counts=True)
        blocks = np.unique(hashes[(starts - docs.first[docs.document(starts)]) % block == 0])
        number, out = table.column("bin")[0].as_py(), []
        pieces = [(v, *_by_part(v, parts)) for v in (values[counts == 1], values[counts > 1], blocks)]
        for part in np.flatnonzero(np.logical_or.reduce([b > a for _, a, b in pieces])).tolist():
            out.append((part, number, *(_short(v[a[part]:b[part]]).tobytes() for v, a, b in pieces)))
        return _rows(PROBES, out)
    return run


def _anchors(table: pa.Table) -> pa.Table:
    """Tell each bin which of its stretches are a block somewhere and stand in more than one place."""
    read = lambda name: [np.frombuffer(x, np.uint32) for x in table.column(name).to_pylist()]
    once, again, blocks = read("once"), read("again"), np.unique(np.concatenate(read("blocks")))
    every = np.sort(np.concatenate([*once, *again, *again]))
    shared = np.intersect1d(np.unique(every[1:][every[1:] == every[:-1]]), blocks, assume_unique=True)
    out = []
    for number, a, b in zip(table.column("bin").to_pylist(), once, again):
        own = np.concatenate([a, b])
        own = own[_in(own, shared)]
        if len(own):
            out.append((number, table.column("part")[0].as_py(), own.tobytes()))
    return _rows(ANCHORS, out)


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _candidates(docs: Bin, anchors: pa.Table, window: int, block: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a bin that cover an anchor: where they start, and their hashes."""
    starts, hashes = docs.stretches(block)
    tagged = lambda part, short: part.astype(np.uint64) << np.uint64(32) | short.astype(np.uint64)
    known = [tagged(np.full(len(h) // 4, p), np.frombuffer(h, np.uint32))
             for p, h in zip(anchors.column("part").to_pylist(), anchors.column("hashes").to_pylist())]
    known = np.sort(np.concatenate([np.zeros(0, np.uint64), *known]))
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    hits = np.zeros(len(docs.words) + 1, np.int64)
    hits[starts[_in(tagged(part, _short(hashes)), known)] + 1] = 1
    hits = np.cumsum(hits)
    starts, hashes = docs.stretches(window)
    covered = hits[starts + window - block + 1] > hits[starts]
    return starts[covered], hashes[covered]


def _windows(window: int, block: int, parts: int):
    """Send the hashes of a bin's candidate windows with the smallest id that holds each."""
    def run(table: pa.Table, anchors: pa.Table) -> pa.Table:
        if not table.num_rows or not anchors.num_rows:
            return _rows(WINDOWS, [])
        docs = Bin.of(table)
        starts, hashes = _candidates(docs, anchors, window, block, parts)
        values, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        checks = docs.checks(starts[at], window)
        least = docs.ids[docs.document(starts[at])]  # documents are in order, so the first place has the smallest id
        number, (first, last) = table.column("bin")[0].as_py(), _by_part(values, parts)
        filled = np.flatnonzero(last > first)
        return _rows(WINDOWS, [(p, number, *(v[a:b].tobytes() for v in (values, checks, least, counts > 1)))
                               for p, a, b in zip(filled.tolist(), first[filled], last[filled])])
    return run


def _repeats(table: pa.Table) -> pa.Table:
    """Tell each bin which of its windows stand in more than one place, and the smallest id that holds each."""
    read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    sent, least, again = read("hashes", np.uint64), np.concatenate(read("least", np.int64)), read("again", bool)
    hashes, checks = np.concatenate(sent), np.concatenate(read("checks", np.uint32))
    order = np.lexsort((checks, hashes))
    differs = np.ones(len(order), bool)
    differs[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(differs) - 1
    counts = np.bincount(which)
    smallest = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, least)
    repeated = (counts > 1)[which] | np.concatenate(again)
    out, at = [], 0
    for number, own in zip(table.column("bin").to_pylist(), sent):
        chosen = repeated[at:at + len(own)]
        if chosen.any():
            out.append((number, own[chosen].tobytes(), smallest[which[at:at + len(own)][chosen]].tobytes()))
        at += len(own)
    return _rows(REPEATS, out)


def _removed(window: int):
    """Drop the words that windows of earlier documents cover."""
    def run(table: pa.Table, repeats: pa.Table) -> pa.Table:
        docs = Bin.of(table) if table.num_rows else None
        if docs is None:
            return pa.Table.from_pylist([], _RESULT)
        read = lambda name, kind: np.concatenate(
            [np.zeros(0, kind), *(np.frombuffer(x, kind) for x in repeats.column(name).to_pylist())])
        known, least = read("hashes", np.uint64), read("least", np.int64)
        drop = np.zeros(len(docs.words) + 1, np.int64)
        if len(known):
            order = np.argsort(known)
            known, least = known[order], least[order]
            starts, hashes = docs.stretches(window)
            found = _in(hashes, known)
            starts, hashes = starts[found], hashes[found]
            starts = starts[least[np.searchsorted(known, hashes)] < docs.ids[docs.document(starts)]]
            drop[starts] += 1
            drop[starts + window] -= 1
        gone = np.cumsum(drop)[:-1] > 0
        kept, removed = [], []
        for text, a, b in zip(docs.texts, docs.first[:-1], docs.first[1:]):
            out = gone[a:b]
            removed.append(int(out.sum()))
            data = text.encode()
            words = [data[x:y] for x, y in zip(*(s[~out].tolist() for s in word_spans(data, NOT_SPACE)[1:]))]
            kept.append(b" ".join(words).decode())
        return pa.Table.from_arrays([pa.array(docs.ids), pa.array(np.diff(docs.first)), pa.array(removed, pa.int64()),
                                     pa.array(kept, pa.string())], schema=_RESULT)
    return run


_RESULT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def in_bins(rows: DataFrame, bins: int) -> DataFrame:
    """Add ``bin``, by id and text together: rows whose ids are null or repeated spread over all bins."""
    return rows.withColumn("bin", F.pmod(F.xxhash64("id", "text"), F.lit(bins)).cast("int"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, rows_per_bin: int = 2048, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word that lies in ``window`` words which also stand in a document with a smaller id.

    Returns per row the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by spaces.  Words end at ASCII white space and are
    compared as they are; all windows are judged on the input.

    A null text has no words.  A null id counts as larger than any other.  Rows
    that share an id do not remove each other's words.  ``window`` is even.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    block = window // 2
    bins = max(docs.sparkSession.sparkContext.defaultParallelism, -(-docs.count() // rows_per_bin))
    last = F.lit(2**63 - 1)
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), last).alias("id"), F.col(text_column).alias("text"))
    # The three steps that read texts ask for the same rows in the same bins, so Spark moves the texts once.
    rows = in_bins(rows, bins)
    anchors = (rows.groupBy("bin").applyInArrow(_probe(block, bins), PROBES)
               .groupBy("part").applyInArrow(_anchors, ANCHORS))
    repeats = (rows.groupBy("bin").cogroup(anchors.groupBy("bin")).applyInArrow(_windows(window, block, bins), WINDOWS)
               .groupBy("part").applyInArrow(_repeats, REPEATS))
    result = rows.groupBy("bin").cogroup(repeats.groupBy("bin")).applyInArrow(
        _removed(window), "id long, n_words long, n_removed long, kept_text string")
    return result.withColumn("id", F.nullif("id", last)).withColumnRenamed("id", id_column)
