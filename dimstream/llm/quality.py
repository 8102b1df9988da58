"""A quality score for texts: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics
of each text.  Ridge regression on them needs only sums over the labelled
rows, which every task adds up for its own part.  Isotonic regression then
turns the fitted values into probabilities of the good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstream.llm.bloom import possible
from dimstream.llm.storage import stored
from dimstream.llm.words import bytes_of, in_groups, words_of

#: Random features, the width of the kernel and the weight of the penalty.
FEATURES, KERNEL_WIDTH, PENALTY = 384, 4.0, 1e-3
#: Fitted values are calibrated in so many bins.
BINS = 1000
#: Texts with a score from here on count as good.
GOOD_SCORE = 0.3

_BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "rule": b"|_=~",
    "symbol": b"#$%&*+/<>@\\^`{}[]",
    "line": b"\n",
}
STATISTICS = (*_BYTE_CLASSES, "words", "word_length", "long_words", "repeats", "near_repeats", "sign_ends", "worst_signs", "worst_repeats")
#: Texts are also judged by their worst stretch of so many words.
STRETCH = 50


def _shares(flags: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Share of true flags among those of each text; 0 for none."""
    sums = np.concatenate(([0], np.cumsum(flags)))[splits]
    return np.diff(sums) / np.maximum(np.diff(splits), 1)


def _worst(flags: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Largest share of true flags in any ``STRETCH`` words of each text."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    ends = np.minimum(np.arange(len(flags)) + STRETCH, np.repeat(splits[1:], np.diff(splits)))
    worst, some = np.zeros(len(splits) - 1), np.diff(splits) > 0
    if some.any():
        worst[some] = np.maximum.reduceat(sums[ends] - sums[:-1], splits[:-1][some]) / STRETCH
    return worst


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; null counts as empty."""
    data, bounds = bytes_of(texts)
    words = words_of(texts)
    hashes, lengths, text = words.hashes(), words.ends - words.starts, words.text_of_word()
    columns = []
    for members in _BYTE_CLASSES.values():
        member = np.zeros(256, dtype=bool)
        member[list(members)] = True
        columns.append(_shares(member[data], bounds))
    plain = np.zeros(256, dtype=bool)
    plain[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.,")] = True
    plain[128:] = True
    signs = ~plain[data[words.ends - 1]] if len(hashes) else np.zeros(0, dtype=bool)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    near = same.copy()
    for gap in (2, 3, 4):
        near[gap:] |= (hashes[gap:] == hashes[:-gap]) & (text[gap:] == text[:-gap])
    counts = np.diff(words.splits)
    total = np.concatenate(([0], np.cumsum(lengths)))[words.splits]
    columns += [np.log1p(counts), np.diff(total) / np.maximum(counts, 1)]
    columns += [_shares(flags, words.splits) for flags in (lengths > 12, same, near, signs)]
    columns += [_worst(signs, words.splits), _worst(same, words.splits)]
    return np.stack(columns, axis=1).astype(np.float32)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``stats`` (an array in the order of ``STATISTICS``) for
    every row, from its whole text."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches, "text"):
            rows = statistics_of(batch.column("text"))
            stats = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel())
            )
            yield pa.RecordBatch.from_arrays([batch.column("id"), stats], ["id", "stats"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(measure, f"id {id_type}, stats array<float>")


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, m, k = blocks[-1]
            blocks[-1] = [(u * m + v * w) / (m + w), m + w, k + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


@dataclass
class QualityModel:
    """Scale of the statistics, random projection, ridge weights and the steps
    of the calibration; a few hundred kilobytes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    probability: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        draw = np.random.default_rng(11)
        width = KERNEL_WIDTH * np.sqrt(len(self.mean) / len(STATISTICS))
        directions = draw.normal(0, 1 / width, (len(self.mean), FEATURES))
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(z @ directions + shifts)
        return np.concatenate([waves, np.ones((len(z), 1))], axis=1)

    def fitted(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of the good label, from 0 to 1."""
        return np.clip(np.interp(self.fitted(stats), self.at, self.probability), 0, 1)


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, len(STATISTICS)))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``stats`` and ``label`` (0 or 1), all of them.

    Without rows every text scores 0.5; with one label only, that label."""
    n = len(STATISTICS)
    moments = [f(F.col("stats")[i]) for i in range(n) for f in (F.avg, F.stddev_pop)]
    first = labelled.agg(F.count(F.lit(1)), F.avg("label"), *moments).first()
    count, share, moments = first[0], first[1], np.array(first[2:], dtype=np.float64)
    if not count or share in (0, 1):
        constant = np.full(2, 0.5 if not count else share)
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(FEATURES + 1), np.array([0.0, 1.0]), constant)
    model = QualityModel(moments[::2], np.maximum(moments[1::2], 1e-3), np.zeros(FEATURES + 1), np.zeros(0), np.zeros(0))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_stacked(batch["stats"]))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy(dtype=np.float64)])
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    def add_rows(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"].iloc[:1], "sums": [np.sum(np.stack(parts["sums"].to_numpy()), axis=0)]})

    # At most 256 partial sums of each row meet in a group.
    parts = labelled.coalesce(256).mapInPandas(add_up, "row int, sums array<double>")
    sums = parts.groupBy("row").applyInPandas(add_rows, "row int, sums array<double>").toPandas()
    equations = np.stack(sums.sort_values("row")["sums"].to_numpy())
    penalty = PENALTY * count * np.eye(FEATURES + 1) / FEATURES
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])

    @F.pandas_udf("int")
    def bin_of(stats: pd.Series) -> pd.Series:
        return pd.Series(np.clip((model.fitted(_stacked(stats)) + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int32))

    bins = labelled.groupBy(bin_of("stats").alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("good"))
    bins = bins.toPandas().sort_values("bin")
    model.at = (bins["bin"].to_numpy() + 0.5) / BINS * 2 - 0.5
    model.probability = isotonic(bins["good"].to_numpy(), bins["n"].to_numpy())
    return model


def held_out(id_column: Column) -> Column:
    """Every fifth id by checksum: never learnt from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _fit_on_labels(stats: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> QualityModel:
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label is not null")
    return fit_quality(stats.where(~held_out(F.col("id"))).join(known, "id").select("stats", "label"))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """One row for each document: ``id_col``, ``held_out``, ``score`` and
    ``predicted``.

    The model learns from the labelled documents that aren't held out, and
    sees only statistics of their texts.  Null and empty texts have the same
    score; rows that repeat an id are scored each for itself, and a label
    counts for each of them.  Null ids and null labels aren't learnt from.
    Other columns are not read; an empty table gives no rows.
    """
    stats = stored(document_statistics(docs, id_col, text_col), "document_statistics")
    model = _fit_on_labels(stats, labels, id_col, label_col)

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(_stacked(stats)))

    scored = stats.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def good_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """The documents that ``score_quality`` predicts to be good.

    Only labelled documents, and few others, are measured to learn from.  All
    meet the model where they are read, so no text is shuffled however many
    labels there are."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).try_cast(docs.schema[id_col].dataType))
    learnt_from = possible(docs.where(~held_out(F.col(id_col))), known.toDF(id_col), id_col)
    stats = stored(document_statistics(learnt_from, id_col, text_col), "document_statistics")
    shared = docs.sparkSession.sparkContext.broadcast(_fit_on_labels(stats, labels, id_col, label_col))

    @F.arrow_udf("boolean")
    def is_good(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [shared.value.score(statistics_of(part.column("text")).astype(np.float64)) for part in in_groups([batch], "text")]
        return pa.array(np.concatenate(scores) >= GOOD_SCORE if scores else [], pa.bool_())

    return docs.where(is_good(F.col(text_col)))
