"""Toxicity grades of texts from an ordinal regression on words and word beginnings."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.blocks import text_blocks, utf8
from tonality.sources.tables import read_table
from tonality.sources.workspace import ship_package

BLOCK_BYTES = 4 << 20
#: Features are hashed to this many weights.
WIDTH = 1 << 18
#: Letters of a word's beginning, which catches inflected and compound forms.
STEM = 5
PUNCTUATION = string.punctuation + "«»„“”‘’…¡¿"


@dataclass(frozen=True)
class SeverityModel:
    """One weight per feature, shared by all grades, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, above 1, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


class WordFeatures(dict):
    """The two feature numbers of a word: of the word itself and of its beginning."""

    limit = 100_000

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= self.limit:
            self.clear()
        plain = word.strip(PUNCTUATION)
        self[word] = value = (xxhash.xxh3_64_intdigest(plain) % WIDTH,
                              xxhash.xxh3_64_intdigest(plain[:STEM], 1) % WIDTH)
        return value


_FEATURES = WordFeatures()


def text_features(text: bytes) -> np.ndarray:
    """Distinct features of a text, each present or absent however often its words occur."""
    words = set(text.decode("utf-8", "replace").lower().split())
    pairs = np.array([_FEATURES[word] for word in words], np.int32)
    return np.unique(pairs)


def labelled_features(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple:
    """Features and flags of at most ``max_rows`` labelled documents, chosen by a hash of their
    ids. The driver gets feature numbers, not texts."""
    flags = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    rows = rows.join(F.broadcast(flags), "doc_id").select("doc_id", "toxic", "text")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic").cast(pa.int32()),
                 pa.array([text_features(text).tobytes() for text in utf8(part.column("text"))],
                          pa.binary())], names=["doc_id", "toxic", "features"])

    found = rows.mapInArrow(read, "doc_id long, toxic int, features binary").toArrow() \
        .sort_by("doc_id")
    return ([np.frombuffer(each, np.int32) for each in found.column("features").to_pylist()],
            found.column("toxic").to_numpy() > 0)


def evidence(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's share of the toxic texts to its share of the clean ones; 0 for
    features that no text has."""
    counts = np.zeros((2, WIDTH))
    for each, flag in zip(features, toxic, strict=True):
        counts[int(flag), each] += 1
    shares = (counts + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 1)
    return np.where(counts.sum(0) > 0, np.log(shares[1] / shares[0]), 0)


def grade_flags(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Severity grades from yes-or-no labels: 0 for clean texts, 2 for the toxic ones that have
    more features typical of toxic texts than their median, 1 for the rest."""
    typical = evidence(features, toxic) > np.log(5)
    marks = np.array([typical[each].sum() for each in features])
    grades = toxic.astype(np.int64)
    if toxic.any():
        grades[toxic & (marks > np.median(marks[toxic]))] = 2
    return grades


def fit_severity(features: list[np.ndarray], grades: np.ndarray, n_grades: int = 3,
                 passes: int = 60, rate: float = 0.05, decay: float = 1e-3) -> SeverityModel:
    """Cumulative-link regression: the chance of a grade above k is the logistic function of the
    text's summed weights less threshold k. Weights are shared by all thresholds.

    A feature's value is its evidence, so that few examples of a telling word outweigh the many
    words that toxic texts have by chance. Fitted by Adam on the whole sample, with squared weights
    penalised by ``decay``. Thresholds are kept in order. Without rows, every severity is near 0.
    """
    thresholds = np.arange(1.0, n_grades)
    weights = np.zeros(WIDTH)
    if not sum(map(len, features)):
        return SeverityModel(weights, thresholds + 4)
    scale = evidence(features, grades > 0)
    rows = np.repeat(np.arange(len(features)), [len(each) for each in features])
    used, columns = np.unique(np.concatenate(features), return_inverse=True)
    present = scale[used][columns]
    above = grades[:, None] > np.arange(n_grades - 1)
    values = np.concatenate([np.zeros(len(used)), thresholds])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, passes + 1):
        model = SeverityModel(values[:len(used)], values[len(used):])
        scores = np.bincount(rows, model.weights[columns] * present, len(features))
        errors = (model.above(scores) - above) / len(features)
        slope = np.append(np.bincount(columns, errors.sum(1)[rows] * present, len(used))
                          + decay * model.weights, -errors.sum(0))
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        values[len(used):] = np.maximum.accumulate(values[len(used):])
    weights[used] = values[:len(used)] * scale[used]
    return SeverityModel(weights, values[len(used):])


def severity_chances(model: SeverityModel, texts: list[bytes]) -> np.ndarray:
    """Chance of a grade above 0, above 1, ... for each text; 0 for a text without words."""
    features = [text_features(text) for text in texts]
    above = model.above(np.array([model.weights[each].sum() for each in features]))
    above[[not len(each) for each in features]] = 0
    return above


def score_severity(docs: DataFrame, model: SeverityModel, id_column: str = "doc_id",
                   text_column: str = "text", reject_at: float = 0.3) -> DataFrame:
    """Expected severity of every text: the sum of its chances of a grade above 0, above 1, ...

    Returns doc_id, severity (double), grade (int, the most likely one) and toxic (boolean: the
    chance of any grade above 0 is at least ``reject_at``), one row per input row. A null or
    empty text is clean, with severity 0. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, BLOCK_BYTES):
            above = severity_chances(sent.value, utf8(part.column("text")))
            chances = -np.diff(np.pad(above, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0))))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(above.sum(1)),
                 pa.array(chances.argmax(1).astype(np.int32)), pa.array(above[:, 0] >= reject_at)],
                names=["doc_id", "severity", "grade", "toxic"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel, text_column: str = "text",
               reject_at: float = 0.3) -> DataFrame:
    """The rows, with all their columns, whose texts ``score_severity`` does not call toxic."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, BLOCK_BYTES, text_column):
            above = severity_chances(sent.value, utf8(part.column(text_column)))
            yield part.filter(pa.array(above[:, 0] < reject_at))

    return docs.mapInArrow(select, docs.schema)


def train_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> SeverityModel:
    """A severity model from documents with a toxic flag, fitted on at most ``max_rows`` of them."""
    features, toxic = labelled_features(docs, labels, max_rows)
    return fit_severity(features, grade_flags(features, toxic))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return score_severity(docs, train_severity(docs, read_table(spark, root, "labels")))
