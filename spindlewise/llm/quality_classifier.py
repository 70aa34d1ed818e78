"""Text quality by a linear model over word n-grams, learnt from labelled documents."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindlewise.sources.tables import read_table

# Runs of ASCII letters, digits and all further characters, and runs of ASCII marks.
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
FEATURES = 1 << 18
REPEATED = 4  # a token so often in a row is a feature of its own, whatever the token
SAMPLE = 10_000
EPOCHS, COST = 15, 1.0
FOLDS = 3  # documents of fold HELD_OUT are never learnt from
HELD_OUT = 1


def ngrams(text: bytes) -> np.ndarray:
    """The hashed features present in a text: its tokens, token pairs and repetition."""
    words = np.fromiter(map(zlib.crc32, TOKENS.findall(text)), np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] + np.uint64(1)
    present = np.concatenate((words, pairs)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)
    same = np.convolve(words[1:] == words[:-1], np.ones(REPEATED - 1, np.int64)) \
        if len(words) >= REPEATED else np.zeros(1)
    repetition = np.full(int(same.max() == REPEATED - 1), FEATURES, np.uint64)
    return np.unique(np.concatenate((present, repetition))).astype(np.int32)


@dataclass
class NaiveBayesSvm:
    """Weights over n-gram indicators that are scaled by their class log-count ratios."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        """The ratios of the features present, as a vector of length one."""
        values = self.ratios[features]
        return values / max(float(np.sqrt(values @ values)), 1e-9)

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features] @ self.scaled(features)) + self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> NaiveBayesSvm:
    """Fit by dual coordinate descent on the hinge loss, then calibrate on a fifth of the rows.

    With labels of one class only, every score is that class; without labels it is 0.5.
    """
    model = NaiveBayesSvm(np.zeros(FEATURES + 1), np.zeros(FEATURES + 1))
    if len(set(labels.tolist())) < 2:
        model.offset = 0.0 if not len(labels) else 30.0 if labels[0] else -30.0
        return model
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    train = order[len(rows) // 5:] if len(set(labels[order[len(rows) // 5:]].tolist())) == 2 else order
    good, bad = (1 + np.bincount(np.concatenate([rows[i] for i in train if labels[i] == kind]),
                                 minlength=FEATURES + 1) for kind in (1, 0))
    model.ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    vectors, sides, dual = [model.scaled(row) for row in rows], np.where(labels == 1, 1.0, -1.0), np.zeros(len(rows))
    for _ in range(EPOCHS):
        for i in rng.permutation(train):
            slack = sides[i] * (model.weights[rows[i]] @ vectors[i] + model.bias) - 1
            step = min(max(dual[i] - slack / 2, 0.0), COST) - dual[i]
            if step:
                dual[i] += step
                model.weights[rows[i]] += step * sides[i] * vectors[i]
                model.bias += step * sides[i]
    model.slope, model.offset = calibrate(
        np.array([model.margin(rows[i]) for i in order[:len(rows) // 5]]), labels[order[:len(rows) // 5]])
    return model


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the share of label 1."""
    if not len(margins):
        return 1.0, 0.0
    good = (labels == 1).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    inputs, curve = np.stack((margins, np.ones(len(margins)))), np.array([1.0, 0.0])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        bend = (inputs * (share * (1 - share))) @ inputs.T + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(bend, inputs @ (share - target) + 1e-3 * (curve - [1.0, 0.0]))
    return max(float(curve[0]), 1e-3), float(curve[1])


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array([ngrams(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts], pa.list_(pa.int32()))


def scorer(model: NaiveBayesSvm) -> Callable[[Column], Column]:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(ngrams(t.as_buffer().to_pybytes() if t.is_valid else b""))
                            for t in texts], pa.float64())
    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = SAMPLE) -> NaiveBayesSvm:
    """Fit the model on at most `sample` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so it is the same on every run.  Only its
    n-gram hashes and labels come to the driver.  Labels other than 0 and 1 are ignored,
    and of repeated labels for a document any one counts.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    chosen = usable.select(F.col(id_col).alias("sampled_id"), F.col(label_col).alias("label")) \
        .orderBy(F.xxhash64("sampled_id"), "sampled_id", "label").limit(sample).dropDuplicates(["sampled_id"])
    # `sample` bounds the rows that are broadcast
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("sampled_id")) \
        .select("doc_id", "label", features_of(F.col("text")).alias("features")).toArrow().sort_by("doc_id")
    return fit([row.values.to_numpy() for row in rows["features"]], rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: NaiveBayesSvm, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score whole texts.

    Returns one row per input row: doc_id, held_out, score (0 to 1, higher for better
    text) and predicted (1 from 0.5).  NULL and empty texts get the model's score for a text
    without n-grams.  Nothing is shuffled, and no other column is read.
    """
    score = scorer(model)(F.col("text"))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: NaiveBayesSvm, text_col: str = "text") -> DataFrame:
    """The rows whose text scores 0.5 or more, all columns kept.

    NULL and empty texts have the score of a text without n-grams, so they all stay or all go.
    Rows that repeat are judged alike.
    """
    return docs.where(scorer(model)(F.col(text_col).cast("binary")) >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))
