"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text's n-grams fall into a fixed number of buckets.  Training counts the
buckets of each language; the log-probabilities then form one matrix that is
broadcast.  A text scores the sum of the rows that its n-grams point to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.texts import steps, stored
from immolake.session import ship_package

#: Lengths of n-grams in characters.
LENGTHS = (2, 3, 4)
BUCKETS = 1 << 17
#: Predicted for texts without a letter.
UNDETERMINED = "und"

#: Characters that one vectorised step hashes at once.
_STEP = 1 << 18
_GAP = " " * (max(LENGTHS) - 1)


def letters(texts: pa.Array) -> pa.Array:
    """Lower-case texts in which everything but letters and their marks has become single spaces; NULL becomes empty."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " ")


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts, each text after a gap that no n-gram spans, and where each text with its gap starts."""
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + len(_GAP)
    joined = _GAP + _GAP.join(texts.to_pylist()) + _GAP
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(lengths)])


def _buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that starts at every character but the last few."""
    n = len(codes) - len(_GAP)
    found = codes[:n] * np.uint32(0x9E3779B1)
    for length in range(2, max(LENGTHS) + 1):
        found = (found ^ codes[length - 1 : n + length - 1]) * np.uint32(0x85EBCA6B)
        found ^= found >> np.uint32(15)
        if length in LENGTHS:
            yield (found * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class LanguageModel:
    """Languages in order of their names, their log-priors, and the log-probability of each bucket in each language."""

    languages: list[str]
    priors: np.ndarray
    matrix: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text, ties to the first name, and its probability."""
        clean = letters(texts)
        known = pc.match_substring_regex(clean, r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages or not known.any():
            return [UNDETERMINED] * len(clean), np.zeros(len(clean))
        codes, starts = _codes(clean)
        sums = np.tile(self.priors, (len(clean), 1))
        # A long text is summed over several steps, so arrays stay small whatever its length.
        for at in range(0, int(starts[-1]), _STEP):
            end = min(at + _STEP, int(starts[-1]))
            first = int(np.searchsorted(starts, at, "right")) - 1
            last = int(np.searchsorted(starts, end, "left"))
            cuts = np.maximum(starts[first:last], at) - at
            for buckets in _buckets(codes[at : end + len(_GAP)]):
                for language, column in enumerate(self.matrix):
                    sums[first:last, language] += np.add.reduceat(column[buckets], cuts, dtype=np.float64)
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1)[:, None]).sum(axis=1)
        names = [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
        return names, np.where(known, share, 0.0)


def fit(labelled: DataFrame, sample_rows: int = 5_000, seed: int = 0) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``.

    About ``sample_rows`` texts of each language are counted at most, drawn by
    a hash of the text; a text that repeats counts once, so no much-copied text
    takes over a language.  Languages are weighted by all their rows.  Rows
    with a NULL text or language are ignored; without others, no text gets a
    language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("text", "lang").dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30))
    code = F.lit(None).cast("int")
    drawn = F.lit(False)
    for i, language in enumerate(languages):
        is_it = F.col("lang") == language
        code = F.when(is_it, i).otherwise(code)
        drawn = drawn | (is_it & (place < int(min(1.0, sample_rows / sizes[language]) * (1 << 30))))
    sample = stored(rows.where(drawn).select("text", code.alias("language")).distinct(), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in steps(batches):
            of = batch.column("language").to_numpy()
            for language in np.unique(of):
                codes, _ = _codes(letters(batch.column("text").filter(pa.array(of == language))))
                total = totals.setdefault(int(language), np.zeros(BUCKETS, np.int64))
                for at in range(0, len(codes) - len(_GAP), _STEP):
                    for buckets in _buckets(codes[at : at + _STEP + len(_GAP)]):
                        total += np.bincount(buckets, minlength=BUCKETS)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch(
                {"language": pa.array(np.full(len(at), language, np.int32)), "bucket": pa.array(at.astype(np.int32)), "n": pa.array(total[at])}
            )

    counts = sample.mapInArrow(count, "language int, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    matrix = np.full((len(languages), BUCKETS), 0.5)
    matrix[found["language"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    matrix = np.log(matrix / matrix.sum(axis=1, keepdims=True)) if languages else matrix
    priors = np.log(np.array([sizes[x] for x in languages], float) / max(1, sum(sizes.values())))
    return LanguageModel(languages, priors, matrix.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, row_id: str = "doc_id") -> DataFrame:
    """``row_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, judged on its whole ``text`` alone.

    A text that is NULL or has no letter gets ``und`` and a score of 0.
    Repeated rows stay, and equal texts get equal results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            names, scores = shared.value.predict(batch.column("text"))
            yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    rows = docs.select(F.col(f"`{row_id}`").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", row_id)
