"""Byte-pair encoding that guesses first and checks the guess.

For each new word the longest known tokens are taken from the left.  That guess
is the exact encoding if every two neighbouring tokens stay apart when merged
on their own, so all neighbours of a batch of words are tested at once; only
words that fail are merged pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.portions import in_portions

#: How byte-level tokenizers cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters and digits that Unicode holds since version 17, or has reserved; the tokenizers library, which follows
#: version 16, takes them for other marks.
NEWER = (r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
         r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
         r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
         r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
         r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
         r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
         r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
         r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E-\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
         r"\U0003D000-\U0003FC3F")
WORDS_WITH_NEWER = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?(?:(?![{NEWER}])\p{{L}})+| ?(?:(?![{NEWER}])\p{{N}})+"
                    rf"| ?(?:[^\s\p{{L}}\p{{N}}]|[{NEWER}])+|\s+(?!\S)|\s+")

#: Stands between words where bytes are written as the first 256 characters.
BREAK = "\u0100"


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCodec:
    """Encodes texts to ids and back, by a byte-level tokenizer file's text (``model`` and ``added_tokens``)."""

    def __init__(self, tokenizer_json: str, cached_words: int = 150_000):
        spec, symbols = json.loads(tokenizer_json), byte_symbols()
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        if spec["pre_tokenizer"].get("add_prefix_space") or spec["model"].get("ignore_merges"):
            raise ValueError("tokenizers that add a leading space or ignore merges are not supported")
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        rules = [(to_bytes(a), to_bytes(b)) for a, b in pairs]
        self.merges = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(rules)}
        self.merged_ids = np.array([self.ids[a + b] for a, b in rules])
        keys = np.array([a << 32 | b for a, b in self.merges])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.tokens = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.tokens.add_word(token.decode("latin-1"), i)
        self.tokens.make_automaton()
        self.words, self.newer = regex.compile(WORDS), re.compile(f"[{NEWER}]")
        self.words_with_newer = regex.compile(WORDS_WITH_NEWER)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                      ) if self.special else None
        self.cached_words = cached_words
        self.known: dict[str, tuple[int, ...]] = {}
        self.apart: dict[int, bool] = {}  # for a pair of ids as one number: do they stay two tokens?

    def merged(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """The exact encodings: in each word the neighbours with the earliest merge rule become one, again and again.

        Words of like length are merged side by side, one rule in each word per step.
        """
        out: list[tuple[int, ...]] = [()] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order, start = np.argsort(sizes, kind="stable"), np.searchsorted(np.sort(sizes), 1)
        while start < len(order):
            width = max(8, int(sizes[order[start]]) * 3 // 2)
            stop = min(int(np.searchsorted(sizes[order], width, "right")), start + max(1, 2_000_000 // width))
            rows = order[start:stop]
            if width > 300:
                for i in rows:
                    out[i] = self._merged_long(words[i])
            else:
                tokens, left = self._merged_rows([words[i] for i in rows], sizes[rows])
                for i, row, n in zip(rows, tokens.tolist(), left.tolist()):
                    out[i] = tuple(row[:n])
            start = stop
        return out

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge rule for each pair of ids, or the number of rules where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], len(self.pair_keys))

    def _merged_rows(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width, none = int(sizes.max()), len(self.pair_keys)
        inside = np.arange(width) < sizes[:, None]
        tokens = np.full((len(words), width + 1), -1, np.int64)
        tokens[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        rules = np.full((len(words), width + 1), none, np.int64)
        rules[:, :width] = np.where(tokens[:, 1:] >= 0, self._rules(tokens[:, :-1], tokens[:, 1:]), none)
        result, left, rows = tokens.copy(), sizes.copy(), np.arange(len(words))
        while len(rows):
            at = rules.argmin(axis=1)
            best = rules[np.arange(len(rows)), at]
            done = best == none
            if done.any():  # finished words leave, so that later steps handle fewer
                result[rows[done], :tokens.shape[1]] = tokens[done]
                rows, tokens, rules, at, best = (x[~done] for x in (rows, tokens, rules, at, best))
                if not len(rows):
                    break
            i = np.arange(len(rows))
            tokens[i, at] = self.merged_ids[best]
            # Close the gap behind the merged pair.
            columns = np.arange(tokens.shape[1] - 1)
            source = columns + (columns > at[:, None])
            tokens, rules = np.take_along_axis(tokens, source, 1), np.take_along_axis(rules, source, 1)
            tokens, rules = (np.pad(x, ((0, 0), (0, 1)), constant_values=v) for x, v in ((tokens, -1), (rules, none)))
            left[rows] -= 1
            after = tokens[i, at + 1]
            rules[i, at] = np.where(after >= 0, self._rules(tokens[i, at], after), none)
            inner = at > 0
            rules[i[inner], at[inner] - 1] = self._rules(tokens[i[inner], at[inner] - 1], tokens[i[inner], at[inner]])
            if (longest := int(left[rows].max())) + 1 < tokens.shape[1]:
                tokens, rules = tokens[:, :longest + 1], rules[:, :longest + 1]
        return result, left

    def _merged_long(self, word: bytes) -> tuple[int, ...]:
        """As ``merged``, with a queue of possible merges: the time grows little faster than the word."""
        tokens = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(tokens) and (rule := self.merges.get((tokens[i], tokens[j]))) is not None:
                heapq.heappush(queue, (rule, i, tokens[i], tokens[j]))

        for i in range(len(tokens) - 1):
            offer(i, i + 1)
        while queue:
            rule, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue  # one of the two has been merged since
            tokens[i], tokens[j], after[i] = int(self.merged_ids[rule]), -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return tuple(t for t in tokens if t >= 0)

    def guessed(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest known token from the left, again and again: ids of all words in a row, and each one's word."""
        text = BREAK.join(w.decode("latin-1") for w in words)
        found = np.fromiter(chain.from_iterable(self.tokens.iter_long(text)), np.int64).reshape(-1, 2)
        breaks = np.cumsum([len(w) + 1 for w in words])
        return found[:, 1], np.searchsorted(breaks, found[:, 0], "right")

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that are not known yet: guess, test all neighbours, merge the words that fail."""
        if len(self.known) > self.cached_words:
            self.known.clear()
        if len(self.apart) > self.cached_words:
            self.apart.clear()
        new = [w for w in words if w not in self.known]
        if not new:
            return
        raw = [w.encode() for w in new]
        flat, word = self.guessed(raw)
        inside = word[1:] == word[:-1]
        pairs, which = np.unique((flat[:-1] << 32 | flat[1:])[inside], return_inverse=True)
        failing = np.zeros(len(new), bool)
        failing[word[1:][inside][~self._stay_apart(pairs.tolist())[which]]] = True
        tokens, ends = flat.tolist(), np.searchsorted(word, np.arange(1, len(new) + 1)).tolist()
        self.known.update((w, tuple(tokens[a:b])) for w, a, b in zip(new, [0, *ends], ends))
        failed = np.flatnonzero(failing)
        self.known.update(zip([new[i] for i in failed], self.merged([raw[i] for i in failed])))

    def _stay_apart(self, pairs: list[int]) -> np.ndarray:
        """Whether each pair of ids, as one number, is what merging the two tokens' bytes gives."""
        split = lambda pair: (pair >> 32, pair & 0xFFFFFFFF)
        new = [p for p in pairs if p not in self.apart]
        joined = self.merged([self.bytes[a] + self.bytes[b] for a, b in map(split, new)])
        self.apart.update((p, tokens == split(p)) for p, tokens in zip(new, joined))
        return np.fromiter(map(self.apart.__getitem__, pairs), bool, len(pairs))

    def split(self, text: str) -> list[str]:
        """The words that are merged on their own."""
        plain = text.isascii() or not self.newer.search(text)
        return (self.words if plain else self.words_with_newer).findall(text)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text; the tokenizer's special strings become their own ids."""
        # Odd pieces are special strings.
        pieces = [[self.split(p) if i % 2 == 0 else p for i, p in enumerate(
            self.specials.split(text) if self.specials else [text])] for text in texts]
        self.learn(set().union(*(p for text in pieces for p in text[::2])))
        for text in pieces:
            ids: list[int] = []
            for i, piece in enumerate(text):
                if i % 2:
                    ids.append(self.special[piece])
                else:
                    ids.extend(chain.from_iterable(map(self.known.__getitem__, piece)))
            yield ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_text(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file, by Spark so that it may lie in any store."""
    return spark.read.text(path, wholetext=True).first()[0]


@lru_cache(maxsize=1)
def codec_of(tokenizer_json: str) -> BytePairCodec:
    """One codec per Python worker, so that its tasks share the words they have met."""
    return BytePairCodec(tokenizer_json)


def _sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def _encoded(ids: Iterator[list[int]], codec: BytePairCodec) -> dict[str, pa.Array]:
    arrays = [np.array(i, np.int32) for i in ids]
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))}


def _digests(ids: Iterator[list[int]], codec: BytePairCodec) -> dict[str, pa.Array]:
    rows = [(len(i), _sha256(",".join(map(str, i))), _sha256(codec.decode(i))) for i in ids]
    columns = list(zip(*rows)) or [()] * 3
    return {"n_tokens": pa.array(columns[0], pa.int64()), "ids_sha256": pa.array(columns[1], pa.string()),
            "decoded_sha256": pa.array(columns[2], pa.string())}


def encode_documents(docs: DataFrame, tokenizer: str, digests: bool = False, id_column: str = "doc_id",
                     text_column: str = "text", place: Column | None = None) -> DataFrame:
    """Encode whole texts.

    ``tokenizer`` is the path of a byte-level tokenizer file.  Returns per row
    the id and ``ids``, or with ``digests`` the id, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by commas) and ``decoded_sha256`` (of the text
    that the ids decode to).  A null text counts as empty and has no tokens.
    With ``place``, its value for the row follows the id as a column of that name.
    """
    spark, make = docs.sparkSession, _digests if digests else _encoded
    # The file's size does not depend on the corpus.
    spec = spark.sparkContext.broadcast(tokenizer_text(spark, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(spec.value)
        for batch in batches:
            for part in in_portions(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                columns = {c: part.column(c) for c in carried} | make(codec.encode(texts), codec)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), *([] if place is None else [place.alias("place")]),
                       F.col(text_column).alias("text"))
    carried = rows.columns[:-1]
    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    schema = T.StructType(rows.schema.fields[:-1] + T.StructType.fromDDL(made).fields)
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Turn token ids back into texts: the id and ``text``.  Null ids give an empty text."""
    spark = encoded.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_text(spark, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(spec.value)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or ()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    rows = encoded.select(F.col(id_column).cast("long").alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, "id long, text string").withColumnRenamed("id", id_column)
