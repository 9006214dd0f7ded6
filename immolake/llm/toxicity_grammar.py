"""Toxicity scores from a weighted finite-state grammar of abusive clauses.

Words carry the symbols the transducers read: insults with weights learned from labelled
texts, threats, targets, negations and verbs of reported speech.  Each
transducer reads a clause word by word and passes on a factor; composed, they
turn a clause into one weight.  A text's score follows from the weights of
its matched clauses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.texts import id_and_text, steps, stored
from immolake.session import ship_package

INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"

#: Words of the grammar that are not learned, in English, French, German and Spanish.
WORDS = {
    THREAT: "kill hurt destroy strangle tuer frapper töten schlagen matar golpear".split(),
    TARGET: "you your yourself tu toi vous du dich ihr tú ti usted".split(),
    NEGATION: "not never isn't aren't don't pas jamais nicht kein nie nunca jamás".split(),
    REPORT: "said says wrote called quoted dit écrit appelé sagte schrieb nannte dijo escribió llamó".split(),
}

#: Transducers: from (state, symbol) to the next state and the factor on what is read.
#: A symbol without an entry leaves the state and counts in full.  All start in "plain".
TARGETING = {("plain", TARGET): ("aimed", 1.0), ("aimed", INSULT): ("aimed", 1.5)}
NEGATING = {("plain", NEGATION): ("negated", 1.0), ("negated", INSULT): ("plain", 0.25), ("negated", THREAT): ("plain", 0.25)}
REPORTING = {("plain", REPORT): ("quoted", 1.0), ("quoted", INSULT): ("quoted", 0.5), ("quoted", THREAT): ("quoted", 0.5)}
#: A threat alone weighs nothing: it counts once it has a target, before or after it.
THREATENING = {
    ("plain", THREAT): ("threat", 0.0),
    ("plain", TARGET): ("target", 1.0),
    ("target", THREAT): ("plain", 1.0),
}
GRAMMAR = (TARGETING, NEGATING, REPORTING, THREATENING)
THREAT_WEIGHT = 3.0

_STEMS = range(4, 8)
_EDGES = ".,;:!?\"'()[]{}«»“”…|*#&%$-_"


def clause_weight(symbols: list[tuple[str, float]]) -> float:
    """Weight of a clause, given as symbols with weights, through all transducers at once."""
    states, total = ["plain"] * len(GRAMMAR), 0.0
    for symbol, weight in symbols:
        waiting = states[-1] == "threat"
        for i, machine in enumerate(GRAMMAR):
            states[i], factor = machine.get((states[i], symbol), (states[i], 1.0))
            weight *= factor
        if waiting and symbol == TARGET:
            total, states[-1] = total + THREAT_WEIGHT, "plain"
        if symbol in (INSULT, THREAT):
            total += weight
    return total


@dataclass
class ToxicityModel:
    """A lexicon of insults with weights, and how clause weights become a score."""

    insults: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURES) + 1))

    def symbol(self, word: str) -> tuple[str, float] | None:
        """The grammar's reading of a lower-case word: fixed words first, then the word or its longest known stem."""
        word = word.strip(_EDGES)
        fixed = _FIXED.get(word)
        if fixed:
            return fixed, THREAT_WEIGHT if fixed == THREAT else 0.0
        weight = self.insults.get(word)
        if weight is None:
            for n in reversed(_STEMS):
                if len(word) > n and (weight := self.insults.get(word[:n] + "*")) is not None:
                    break
        return None if weight is None else (INSULT, weight)

    def features(self, texts: pa.Array) -> np.ndarray:
        """One row of clause features per text; a text without matched clauses has only zeros."""
        lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        symbols = [self.symbol(w) for w in words]
        codes = coded.indices.to_numpy()
        carries = np.array([s is not None for s in symbols], bool)
        weighs = np.array([s is not None and s[1] > 0 for s in symbols], bool)
        ends = np.array([w[-1:] in ".!?;:" for w in words], bool)
        out = np.zeros((len(counts), len(FEATURES)))
        if not weighs.any():
            return out
        bounds = np.cumsum(counts)
        breaks = ends[codes]
        breaks[bounds[counts > 0] - 1] = True
        clause = np.cumsum(breaks) - breaks
        # Only clauses that hold an insult or a threat go through the transducers, and of them only words with a symbol.
        matched = np.unique(clause[weighs[codes]])
        at = np.flatnonzero(carries[codes] & np.isin(clause, matched))
        text = np.searchsorted(bounds, at, "right")
        starts = np.flatnonzero(np.diff(clause[at], prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(at)]):
            weight = clause_weight([symbols[c] for c in codes[at[a:b]]])
            row = out[text[a]]
            row[0] += weight
            row[1] += 1
            row[2] = max(row[2], weight)
        out[:, 3] = out[:, 0] / (counts + 5.0)
        out[:, 4] = out[:, 1] / (np.bincount(np.searchsorted(bounds, np.flatnonzero(breaks), "right"), minlength=len(counts)) + 1.0)
        out[:, :3] = np.log1p(out[:, :3])
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.coefficients[1:] + self.coefficients[0], -30, 30)))


#: Of a text's matched clauses: summed weight, number, largest weight, weight per word, share of all clauses.
FEATURES = ("weight", "clauses", "largest", "per_word", "share")
_FIXED = {word: symbol for symbol, words in WORDS.items() for word in words}


def _terms(text: str) -> set[str]:
    """Words of a lower-case text, and their stems."""
    words = {w.strip(_EDGES) for w in text.lower().split()} - {""}
    return words | {w[:n] + "*" for w in words for n in _STEMS if len(w) > n}


def _drawn(rows: DataFrame, key: str, sample_rows: int, seed: int) -> tuple[DataFrame, dict[int, int], dict[int, float]]:
    """Rows labelled ``toxic``, thinned by a hash of ``key`` to about ``sample_rows`` a label; rows and share drawn per label."""
    rows = rows.where("toxic in (0, 1)")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = {label: min(1.0, sample_rows / n) for label, n in sizes.items()}
    place = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30))
    kept = F.lit(False)
    for label, part in share.items():
        kept = kept | ((F.col("toxic") == label) & (place < int(part * (1 << 30))))
    return rows.where(kept), sizes, share


def fit(labelled: DataFrame, sample_rows: int = 12_000, seed: int = 0) -> ToxicityModel:
    """Learn insult weights and the score from rows of ``text`` and ``toxic`` (0 or 1).

    At most about ``sample_rows`` different texts of each label are used, each
    weighted by its number of rows.  Rows with a
    NULL label are ignored.  Without both labels, no word is an insult and
    every text scores 0.5 or its share of toxic labels.
    """
    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    return _learned(*_drawn(rows, "text", sample_rows, seed))


def fit_to_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, seed: int = 0) -> ToxicityModel:
    """Like ``fit``, for labels kept apart from the texts, one row of ``doc_id`` and ``toxic`` per document.

    About ``sample_rows`` labels of each kind are drawn first, so only their ids
    travel, and only the texts of these documents are gathered.
    """
    drawn, sizes, share = _drawn(labels.select("doc_id", F.col("toxic").cast("int")), "doc_id", sample_rows, seed)
    return _learned(id_and_text(docs).join(F.broadcast(drawn), "doc_id"), sizes, share)


def _learned(drawn: DataFrame, sizes: dict[int, int], share: dict[int, float]) -> ToxicityModel:
    # All copies of a text travel as one row with a count.
    sample = stored(drawn.groupBy("text", "toxic").agg(F.count(F.lit(1)).alias("copies")), "labelled")

    terms = F.udf(lambda text: list(_terms(text)), "array<string>")
    toxic, clean = (max(1, sizes.get(label, 0)) * share.get(label, 1) for label in (1, 0))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    found = (
        sample.select(F.explode(terms("text")).alias("term"), "toxic", "copies")
        .groupBy("term")
        .agg(F.sum(F.col("toxic") * F.col("copies")).alias("bad"), F.sum((1 - F.col("toxic")) * F.col("copies")).alias("good"))
        .where("bad >= 5")
        .select("term", odds.alias("weight"))
        .where("weight > 2.5")
    )
    model = ToxicityModel({r.term: float(r.weight) for r in found.collect()})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows = model.features(batch.column("text"))
            x = pa.array(list(rows), pa.list_(pa.float64()))
            yield pa.record_batch({"x": x, "toxic": batch.column("toxic"), "copies": batch.column("copies")})

    data = sample.mapInArrow(features, "x array<double>, toxic int, copies bigint").toPandas()
    x = np.array([[1.0, *row] for row in data.x]).reshape(len(data), len(FEATURES) + 1)
    y = data.toxic.to_numpy(float)
    # Texts stand for their copies, times what their label was thinned out by, so the score keeps its base rate.
    rows_for = np.array([n / share[int(label)] for label, n in zip(y, data.copies)])
    model.coefficients = _logistic(x, y, rows_for)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty that keeps it finite."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (y - p)) - penalty * beta
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta))
        beta += np.linalg.solve(curvature, gradient)
    return beta


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, judged on ``text`` alone; NULL texts count as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch({"text": pa.array(texts, pa.large_string())})
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(b.column("text")) for b in steps(iter([batch])))]))

    return docs.withColumn("toxicity", toxicity(F.coalesce("text", F.lit(""))))
