"""Toxicity scores from a weighted finite-state grammar over clauses.

The first transducer turns words into signs (insult, threat, target, negation, reported speech, or other); an
insult carries the weight of the evidence that its word or stem marks toxic texts.  The next ones each rewrite the
signs that follow one kind of sign: insults and threats that are reported, negated or aimed at someone.  They are
composed, so each reads what the one before it wrote.  The last turns a text's matches into a score by fitted weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of each sign in English, German, French and Spanish; stems of further insults are learned.
INSULTS = """idiot idiots moron morons stupid dumb fool loser losers pathetic scum trash worthless clown disgusting
    jerk creep freak vermin filth imbecile dummkopf trottel abschaum crétin imbécile ordure idiota estúpido imbécil basura""".split()
THREATS = "kill hurt destroy beat burn töten umbringen tuer détruire matar destruir".split()
TARGETS = "you your he she they them people du dich ihr sie euch tu vous ils elles usted ustedes ellos".split()
NEGATIONS = "not never isn't aren't don't won't nicht kein keine niemals jamais nunca jamás".split()
REPORTS = "said says wrote called quoted reported sagte schrieb nannte dit écrit llamó dijo escribió".split()

# Labelled texts used for fitting, at most; a seeded draw keeps about so many of a larger set.
FIT_TEXTS = 12_000
# Lengths of learned stems.  If one word makes up more than this share of a stem's toxic texts, only the word counts.
STEM_SIZES = range(3, 10)
ONE_WORD = 0.5
# Log odds, less two standard errors, from which a word or stem counts as an insult, and at which it counts in full.
LEAST_EVIDENCE, FULL_EVIDENCE = 1.5, 3.0
# A negation or target reaches this many words; reported speech reaches the clause's end.
REACH = 3
KINDS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "aimed threat")

_CLAUSE = re.compile(r"[.,;:!?\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


SIGNS = {word: sign for sign, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS))
         for word in words}


@dataclass(frozen=True)
class Context:
    """A transducer that rewrites the signs up to ``reach`` words after a ``mark``; its state is the reach left."""

    mark: str
    reach: int | float
    rewrites: dict[str, str]

    def run(self, signs: list[str]) -> list[str]:
        left, written = 0, []
        for sign in signs:
            written.append(self.rewrites.get(sign, sign) if left > 0 else sign)
            left = self.reach if sign == self.mark else left - 1
        return written


BEFORE = (
    Context("report", math.inf, {"insult": "reported insult", "threat": "reported threat"}),
    Context("negation", REACH, {"insult": "negated insult", "threat": "negated threat"}),
    Context("target", REACH, {"insult": "aimed insult"}),
)
AFTER = Context("target", REACH, {"insult": "aimed insult", "threat": "aimed threat"})


def matches(signs: list[str]) -> list[str]:
    """The signs of a clause after all contexts, those before a word and then those after it."""
    for context in BEFORE:
        signs = context.run(signs)
    return AFTER.run(signs[::-1])[::-1]


@dataclass
class Grammar:
    """The learned parts: weights of insults and of the kinds of match.  An insult that ends in a blank is a whole word."""

    insults: dict[str, float] = field(default_factory=lambda: {f"{word} ": 1.0 for word in INSULTS})
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 2.0, 2.5, 0.5, 0.5, 0.3, 2.0]))

    def sign_of(self, word: str) -> tuple[str, float]:
        """First transducer: the sign of a lower-case word, and its weight."""
        if word in SIGNS:
            return SIGNS[word], 1.0
        starts = (f"{word} ", *(word[:n] for n in STEM_SIZES if n < len(word)))
        weight = max(self.insults.get(start, 0.0) for start in starts)
        return ("insult", weight) if weight else ("other", 0.0)

    def finder(self) -> ahocorasick.Automaton:
        """Finds places where an insult or threat may begin; only their clauses are read."""
        found = ahocorasick.Automaton()
        for word in {*(insult.rstrip() for insult in self.insults), *THREATS}:
            found.add_word(word, len(word))
        found.make_automaton()
        return found

    def features(self, text: str, finder: ahocorasick.Automaton) -> list[float]:
        """The summed weight of each kind of match, damped, so that long texts do not run away."""
        text = text.lower()
        amounts = dict.fromkeys(KINDS, 0.0)
        done = -1
        for end, size in finder.iter(text):
            start = end - size + 1
            if start <= done or start and text[start - 1].isalpha():
                continue
            first = max(text.rfind(mark, max(0, done), start) for mark in ".,;:!?\n") + 1
            stop = _CLAUSE.search(text, start)
            done = stop.start() if stop else len(text)
            signs = [self.sign_of(word) for word in _WORD.findall(text[first:done])]
            for kind, (_, weight) in zip(matches([sign for sign, _ in signs]), signs):
                if kind in amounts:
                    amounts[kind] += weight
        return [float(np.log1p(amount)) for amount in amounts.values()]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Last transducer."""
        return 1 / (1 + np.exp(-(self.weights[0] + features @ self.weights[1:])))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for a fifth of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def add_features(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with the column ``_matches``."""
    names = [*docs.columns, "_matches"]
    at = docs.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = grammar.finder()
        for batch in batches:
            found = [grammar.features(t or "", finder) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(read, f"{schema}, _matches array<double>")


def learn_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Fit on labelled texts (``labels``: ``doc_id``, ``toxic``) outside the held-out fifth, ``FIT_TEXTS`` at most.

    Three quarters, copies aside, show which words and stems mark toxic texts; the rest, unseen so far, gives the weights.
    Without toxic and clean examples the grammar keeps its common words and usual weights.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(~held_out() & F.col("toxic").isNotNull()).distinct()
    share = min(1.0, FIT_TEXTS / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    texts = known.filter(draw < int(share * 1_000_000)).join(docs.select("doc_id", "text"), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    grammar = Grammar()
    learn = texts.filter(part > 0).withColumn("copies", common_sentence(F.col("text"))).dropDuplicates(["toxic", "copies"])
    total = {r.toxic: r.n for r in learn.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not total.get(1) or not total.get(0):
        return grammar
    grammar.insults |= {r.start: r.weight for r in marked_starts(learn, total[1], total[0]).collect()}
    rows = add_features(texts.filter(part == 0).select("toxic", "text"), grammar).select("toxic", "_matches").collect()
    truth = np.array([r.toxic for r in rows], float)
    if 0 < truth.sum() < len(truth):
        grammar.weights = fit_weights(np.array([r["_matches"] for r in rows]), truth, grammar.weights)
    return grammar


def common_sentence(text: Column) -> Column:
    """The smallest hash of a long sentence, which near copies mostly share; of the whole text where none is long."""
    sentences = F.filter(F.split(text, r"[.!?\n]"), lambda part: F.length(part) >= 40)
    return F.coalesce(F.array_min(F.transform(sentences, lambda part: F.xxhash64(part))), F.xxhash64(text))


def marked_starts(texts: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Whole words (``start`` ending in a blank) and stems that mark toxic texts, with their ``weight`` up to 1.

    Counts are of texts.  Two standard errors are taken off the log odds, so that rare words need purer evidence.
    """
    def starts(word: Column) -> Column:
        stems = F.array(*(F.when(F.length(word) > n, F.substring(word, 1, n)) for n in STEM_SIZES))
        return F.array_append(F.array_compact(stems), F.concat(word, F.lit(" ")))

    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= min(STEM_SIZES))
    listed = texts.select("toxic", words.alias("words"))
    counted = listed.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform("words", starts)))).alias("start")).groupBy(
        "start").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    evidence = F.log(bad / (n_toxic + 1)) - F.log(good / (n_clean + 1)) - 2 * F.sqrt(1 / bad + 1 / good)
    marked = counted.withColumn("evidence", evidence).filter(F.col("evidence") >= LEAST_EVIDENCE)
    by_word = listed.filter("toxic = 1").select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    largest = by_word.select(F.explode(starts(F.col("word"))).alias("start"), "n").groupBy("start").agg(F.max("n").alias("largest"))
    return marked.join(largest, "start").filter(F.col("start").endswith(" ") | (F.col("largest") <= ONE_WORD * F.col("bad"))).select(
        "start", F.least(F.col("evidence") / FULL_EVIDENCE, F.lit(1.0)).alias("weight"))


def fit_weights(features: np.ndarray, truth: np.ndarray, prior: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards ``prior`` where examples are few."""
    rows, weights = np.column_stack([np.ones(len(features)), features]), prior.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - truth) + 0.3 * (weights - prior)
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.3 * np.eye(len(weights))
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), from the text alone.

    Null and empty texts match nothing and get the lowest score; columns of these names are replaced.
    """
    base = docs.drop("score", "predicted", "_matches")
    weights = F.array(*(F.lit(float(w)) for w in grammar.weights[1:]))
    total = F.aggregate(F.zip_with("_matches", weights, lambda x, w: x * w), F.lit(float(grammar.weights[0])), lambda a, x: a + x)
    return add_features(base, grammar).withColumn("score", 1 / (1 + F.exp(-total))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")).drop("_matches")
