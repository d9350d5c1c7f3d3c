"""Text quality by compression: a text resembles the texts whose dictionary compresses it better.

Two zstandard dictionaries are built, from texts labelled good and from texts labelled bad.  A text is compressed with both, piece by
piece, so that repetition inside a long text cannot hide what a dictionary contributes.  The difference of the two sizes, for each
byte of the text and for each compressed byte, becomes a probability by logistic calibration on labelled texts kept out of the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most labelled texts that one fit uses, and the longest of them in bytes.
SAMPLE_ROWS = 8000
SAMPLE_TEXT_BYTES = 32 << 10
DICTIONARY_BYTES = 112 << 10
PIECE_BYTES = 1 << 10
LEVEL = 3
DEFAULT_THRESHOLD = 0.5


def _pieces(text: bytes) -> list[bytes]:
    return [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; texts too few to train on serve as one themselves."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class Compressors:
    """The two dictionaries made ready for one task."""

    def __init__(self, good: bytes, bad: bytes):
        self.both = [self._ready(dictionary) for dictionary in (good, bad)]

    @staticmethod
    def _ready(dictionary: bytes) -> zstandard.ZstdCompressor:
        options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
        if not dictionary:
            return zstandard.ZstdCompressor(**options)
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=shared, **options)

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """How many bytes the good dictionary saves over the bad one: for each byte of a text, and for each compressed one."""
        found = np.zeros((len(texts), 2))
        for row, text in enumerate(texts):
            pieces = _pieces(text)
            good, bad = (sum(len(one.compress(piece)) for piece in pieces) for one in self.both)
            found[row] = (bad - good) / max(len(text), 1), (bad - good) / max(bad + good, 1)
        return found


@dataclass
class QualityModel:
    """Dictionaries and calibration; without both labels there are no dictionaries and every text gets the same score."""

    good: bytes = b""
    bad: bytes = b""
    scale: np.ndarray = field(default_factory=lambda: np.ones(2))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def probabilities(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((differences / self.scale) @ self.weights[:2] + self.weights[2], -500, 500)))

    def calibrate(self, differences: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> QualityModel:
        """Fit the logistic curve by Newton's method; the small ridge keeps it finite if the labels separate perfectly."""
        self.scale = np.maximum(differences.std(axis=0), 1e-9)
        rows = np.column_stack([differences / self.scale, np.ones(len(labels))])
        for _ in range(rounds):
            expected = self.probabilities(differences)
            slope = rows.T @ (expected - labels) + ridge * self.weights
            curve = (rows * (expected * (1 - expected))[:, None]).T @ rows + ridge * np.eye(3)
            step = np.linalg.solve(curve, slope)
            self.weights = self.weights - step / max(1.0, float(np.abs(step).max()))
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, text_bytes: int = SAMPLE_TEXT_BYTES) -> QualityModel:
    """Build the dictionaries and calibrate them on a bounded sample of labelled documents.

    The sample takes ``rows`` labelled ids at most, in the order of a hash of the id, and their texts of up to ``text_bytes`` bytes, so
    it never exceeds ``rows * text_bytes`` bytes if ids are unique.  Four fifths make the dictionaries, the rest calibrates the score.
    Null labels are left out; an id with several labels is good only if all of them say so.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where(F.octet_length("text") <= text_bytes)
    sample = texts.join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    good = sample["label"].to_numpy() > 0
    if good.all() or not good.any():
        return QualityModel(weights=np.array([0, 0, 1.0 if len(good) and good.all() else -1.0 if len(good) else 0.0]))
    contents = sample["text"].cast(pa.large_binary()).to_pylist()
    kept = np.arange(len(good)) % 5 == 4
    model = QualityModel(*(build_dictionary([text for text, use in zip(contents, own & ~kept) if use]) for own in (good, ~good)))
    held = kept if len(set(good[kept].tolist())) == 2 else np.ones(len(good), bool)
    differences = Compressors(model.good, model.bad).differences([text for text, use in zip(contents, held) if use])
    return model.calibrate(differences, good[held].astype(float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with one column ``quality_score`` (0 to 1, higher: rather good), from the whole text alone.

    Null and empty texts share the score of a text about which neither dictionary knows anything.  A column with that name is replaced.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        compressors = Compressors(fitted.good, fitted.bad)
        for batch in batches:
            texts = [text.as_buffer().to_pybytes() if text.is_valid else b"" for text in batch.column("text").cast(pa.large_binary())]
            scores = pa.array(fitted.probabilities(compressors.differences(texts)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with their own columns."""
    return score_quality(docs, model).where(F.col("quality_score") >= threshold).select(*docs.columns)
