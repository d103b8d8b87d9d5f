"""Toxicity of texts by a weighted finite-state grammar of clauses.

A clause becomes a row of symbols: insult, threat, target, negation, report or
plain word.  Small transducers pass that row on: a negation shortly before an
insult takes most of its weight, reported speech half of it, someone addressed
nearby adds to it, and a threat counts only when it meets a target.  Composed,
they are one automaton whose output weights, summed over a clause, are the
clause's score.  Insults are the words and word beginnings that mark toxic texts
among labelled examples, in any language; none are built in.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.portions import in_portions
from payrisk.llm.tables import written

#: Words of the grammar's symbols, in English, German, French and Spanish.
THREATS = {"kill", "hurt", "destroy", "stab", "shoot", "töten", "umbringen", "tuer", "frapper", "matar", "golpear"}
TARGETS = {"you", "your", "yours", "he", "she", "they", "them", "him", "du", "dich", "dir", "ihr", "euch",
           "tu", "toi", "vous", "te", "tú", "usted", "ustedes", "ellos"}
NEGATIONS = {"not", "never", "no", "isn", "aren", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "ni"}
REPORTS = {"said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}

#: Words, and the marks that end a clause.
TOKENS = re.compile(r"[^\W\d_]+|[.,;:!?|\n]+")
#: Lengths of the word beginnings that are learned beside whole words.
STEMS = (4, 5, 6, 7)
#: A term is learned from this many toxic texts or more; chance words are left to its standard error.
LEAST_TEXTS = 4

Arc = tuple[str, str, float]


@dataclass(frozen=True)
class Transducer:
    """States by name; ``arcs`` maps (state, symbol) to (next state, symbol passed on, factor).

    A symbol without an arc is passed on as it is and leads to ``fallback[state]``.
    """

    arcs: dict[tuple[str, str], Arc]
    fallback: dict[str, str] = field(default_factory=dict)

    def step(self, state: str, symbol: str) -> Arc:
        return self.arcs.get((state, symbol)) or (self.fallback.get(state, state), symbol, 1.0)


def soon_after(trigger: str, symbol: str, factor: float, words: int, becomes: str | None = None) -> Transducer:
    """Scale ``symbol`` by ``factor``, or pass on another, when it comes up to ``words`` words after ``trigger``."""
    armed = [f"{trigger}{n}" for n in range(words, 0, -1)]
    arcs = {(state, trigger): (armed[0], trigger, 1.0) for state in ["", *armed]}
    arcs |= {(state, symbol): ("", becomes or symbol, factor) for state in armed}
    return Transducer(arcs, dict(zip(armed, [*armed[1:], ""])))


def after(trigger: str, symbol: str, factor: float) -> Transducer:
    """Scale ``symbol`` by ``factor`` anywhere after ``trigger`` in the clause."""
    return Transducer({("", trigger): ("on", trigger, 1.0), ("on", symbol): ("on", symbol, factor)})


#: In this order each one reads what the one before passes on.
GRAMMAR = (soon_after("negation", "insult", 0.2, 3), soon_after("negation", "threat", 0.1, 3, "word"),
           after("report", "insult", 0.5), soon_after("target", "insult", 1.3, 4),
           soon_after("threat", "target", 1.0, 3, "threatened"))
#: What a threat that meets a target weighs; insults have weights of their own.
THREAT_WEIGHT = 3.0


class Composition:
    """The transducers as one automaton; its states are made when they are first reached."""

    def __init__(self, parts: Iterable[Transducer] = GRAMMAR):
        self.parts = tuple(parts)
        self.start = ("",) * len(self.parts)
        self.arcs: dict = {}

    def step(self, state: tuple, symbol: str) -> tuple[tuple, str, float]:
        if (arc := self.arcs.get((state, symbol))) is None:
            states, out, weight = [], symbol, 1.0
            for part, at in zip(self.parts, state):
                at, out, factor = part.step(at, out)
                states.append(at)
                weight *= factor
            arc = self.arcs[state, symbol] = (tuple(states), out, weight)
        return arc


def features(text: str) -> set[str]:
    """The words of a text and, marked by ``*``, their beginnings; each once."""
    words = {t for t in TOKENS.findall(text.lower()) if t[0].isalpha()}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def weigh_terms(counts: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Terms that mark toxic texts and their weights: the log odds less twice their standard error, where above one.

    ``counts`` holds in how many toxic and clean texts a ``term`` stands.
    """
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (n_toxic + 1)) - F.log(clean / (n_clean + 1))
    sure = odds - F.when((F.col("clean") > 0) | (F.col("toxic") < 8), 2 * F.sqrt(1 / toxic + 1 / clean)).otherwise(0)
    return (counts.where(F.col("toxic") >= LEAST_TEXTS).select("term", F.least(sure, F.lit(6.0)).alias("weight"))
            .where("weight > 1"))


@dataclass
class ToxicityModel:
    """Term weights and the curve that turns clause scores into a probability."""

    terms: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 2.0, 1.0)

    def __post_init__(self):
        self.grammar = Composition()
        self.met: dict[str, tuple[str, float]] = {}
        self.plain: set[str] = set()  # words that start no finding

    def symbol(self, word: str) -> tuple[str, float]:
        """The symbol of a word and its weight; the longest known beginning speaks for an unknown word."""
        if (known := self.met.get(word)) is None:
            weight = self.terms.get(word) or next(
                (w for n in reversed(STEMS) if len(word) > n and (w := self.terms.get(word[:n] + "*"))), 0.0)
            kinds = (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
            known = next(((kind, 0.0) for kind, words in kinds if word in words),
                         ("insult", weight) if weight else ("word", 0.0))
            if len(self.met) > 100_000:
                self.met.clear()
            self.met[word] = known
        return known

    def clauses(self, text: str) -> tuple[float, float]:
        """The sum and the highest of the clause scores of a text."""
        tokens = TOKENS.findall(text.lower())
        words = set(tokens) - self.plain
        hot = {t for t in words if self.symbol(t)[0] in ("insult", "threat")}
        if len(self.plain) > 100_000:
            self.plain.clear()
        self.plain |= words - hot
        if not hot:
            return 0.0, 0.0
        total, highest, score, state, start = 0.0, 0.0, 0.0, self.grammar.start, 0
        for end in [i for i, t in enumerate(tokens) if not t[0].isalpha()] + [len(tokens)]:
            clause, start = tokens[start:end], end + 1
            if hot.isdisjoint(clause):
                continue
            score, state = 0.0, self.grammar.start
            for word in clause:
                symbol, weight = self.symbol(word)
                state, out, factor = self.grammar.step(state, symbol)
                if out == "insult":
                    score += weight * factor
                elif out == "threatened":
                    score += THREAT_WEIGHT * factor
            total, highest = total + score, max(highest, score)
        return total, highest

    def probability(self, clauses: np.ndarray) -> np.ndarray:
        """From rows of ``clauses`` results to values between 0 and 1."""
        a, b, c = self.curve
        return 1 / (1 + np.exp(-np.clip(a + b * np.log1p(clauses[:, 0]) + c * clauses[:, 1], -30, 30)))

    def fit_curve(self, clauses: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> None:
        """Logistic regression on the clause scores; a mild pull to zero keeps it finite when they separate."""
        if len(set(toxic.tolist())) < 2:
            return
        x = np.column_stack([np.ones(len(toxic)), np.log1p(clauses[:, 0]), clauses[:, 1]])
        w = np.zeros(3)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(3), x.T @ (toxic - p) - 0.05 * w)
        self.curve = tuple(w.tolist())


def one_of_near_copies(examples: DataFrame, signatures: int = 3) -> DataFrame:
    """Leave out most near copies of the same label, so that the words of one much copied text do not look telling.

    Near copies share most runs of three words, and so the smallest hash of them under most seeds.
    """
    word = F.split("text", r"\s+")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))),
                       lambda i: F.xxhash64(F.slice("words", i, F.lit(3))))
    kept = examples.withColumn("words", word).withColumn("runs", runs)
    for seed in range(signatures):
        smallest = F.array_min(F.transform("runs", lambda h, s=seed: F.xxhash64(F.lit(s), h)))
        kept = kept.withColumn(f"signature{seed}", smallest)
    kept = kept.drop("words", "runs")
    for seed in range(signatures):
        kept = kept.dropDuplicates(["toxic", f"signature{seed}"])
    return kept.select(*examples.columns)


COUNTS = "term string, toxic long, clean long"


def _count_terms(batches: Iterator[pa.RecordBatch], most_terms: int = 200_000) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each term stands, in sums that are passed on before they fill the memory."""
    counts = {True: Counter(), False: Counter()}

    def sums() -> pa.RecordBatch:
        terms = list(counts[True].keys() | counts[False].keys())
        columns = [pa.array([counts[toxic][t] for t in terms], pa.int64()) for toxic in (True, False)]
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *columns], names=["term", "toxic", "clean"])

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            counts[toxic].update(features(text.as_py() or ""))
            if sum(map(len, counts.values())) > most_terms:
                yield sums()
                counts = {True: Counter(), False: Counter()}
    yield sums()


def _clause_scores(model: ToxicityModel, text_column: str = "text"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_portions(whole, text_column)):
            texts = batch.column(text_column)
            scores = np.array([model.clauses(t.as_py() or "") for t in texts]).reshape(-1, 2)
            others = [c for c in batch.schema.names if c != text_column]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), pa.array(scores[:, 0]), pa.array(scores[:, 1]),
                 pa.array(model.probability(scores))], names=[*others, "clause_sum", "clause_max", "score"])
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit a model to labelled texts (1 toxic, 0 not; null labels are left out).

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id.
    Equal texts count once, as toxic if at least half of their labels say so.
    Without both toxic and clean rows the model knows no insults, only threats.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("toxic"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    # sample_rows bounds what is sent to every task.
    texts = (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id").groupBy("text")
             .agg((F.avg(F.col("toxic").cast("int")) >= 0.5).alias("toxic")))
    examples = written(one_of_near_copies(texts), "toxicity_examples")
    sizes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({})
    counts = examples.mapInArrow(_count_terms, COUNTS).groupBy("term").agg(F.sum("toxic").alias("toxic"),
                                                                           F.sum("clean").alias("clean"))
    # Terms of at most sample_rows texts, and of those only the telling ones.
    model = ToxicityModel({r["term"]: r["weight"] for r in weigh_terms(counts, n_toxic, n_clean).collect()})
    rows = examples.mapInArrow(_clause_scores(model), "toxic boolean, clause_sum double, clause_max double, score double")
    fit = np.array([tuple(r) for r in rows.select("toxic", "clause_sum", "clause_max").collect()], float)
    model.fit_curve(fit[:, 1:], fit[:, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
                   keep_rows: bool = False) -> DataFrame:
    """Score every whole text: the id, ``clause_sum``, ``clause_max`` and ``score`` from 0 to 1.

    With ``keep_rows`` the whole input row comes in place of the id, as the
    struct ``row``, so columns of any name are safe.  A null text counts as
    empty and gets the score of a text without findings.
    """
    if keep_rows:
        rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text to score"))
    else:
        rows = docs.select(id_column, F.col(text_column).alias("text to score"))
    schema = T.StructType(rows.schema.fields[:-1]).add("clause_sum", "double").add("clause_max", "double").add("score", "double")
    return rows.mapInArrow(_clause_scores(model, "text to score"), schema)
