"""Score text quality with random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. Its word vector adds the index
vectors of the words around it in the labelled texts, so words used alike point
the same way. A document is the mean of its word vectors and of the vectors
of its word shapes. A network with one hidden layer turns that into a score,
whose temperature is fitted on texts it was not trained on.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.session import fresh_dir

#: Words share this many vectors by hash, which bounds the model at 4 MB.
SLOTS, DIMS = 2**15, 32
#: At most this many labelled documents are used for fitting; the corpus may be of any size.
TRAINING_ROWS = 6000
HIDDEN, STEPS = 32, 400

#: Letters become a or A, digits 0; other characters stay.
_SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if b >= 128 or 97 <= b <= 122 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)
_RUN = re.compile(rb"([aA0])\1+")


def index_vectors(seed: int = 7) -> np.ndarray:
    """Random vectors with about a quarter of entries -1 or 1."""
    return np.random.default_rng(seed).choice(np.array([-1, 0, 1], np.float32), (SLOTS, DIMS), p=(0.125, 0.75, 0.125))


def _slots(words: list[bytes]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w) % SLOTS for w in words), np.int64, len(words))


def context_vectors(texts: DataFrame) -> np.ndarray:
    """Word vectors: the index vector of each slot plus the mean of those within two words of it in ``texts``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums, seen = index_vectors(), np.zeros((SLOTS, DIMS), np.float32), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                slots = _slots((text.as_py() or "").encode().split())
                vectors = np.pad(index[slots], ((2, 2), (0, 0)))
                n = len(slots)
                around = vectors[:n] + vectors[1 : n + 1] + vectors[3 : n + 3] + vectors[4 : n + 4]
                np.add.at(sums, slots, around)
                seen += np.bincount(slots, minlength=SLOTS)
        used = np.flatnonzero(seen)
        columns = [pa.array(used), pa.array(seen[used]), *(pa.array(sums[used, d].astype(float)) for d in range(DIMS))]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "seen", *names])

    names = [f"d{d}" for d in range(DIMS)]
    schema = "slot long, seen long, " + ", ".join(f"{n} double" for n in names)
    sums = texts.select("text").mapInArrow(add, schema).groupBy("slot").agg(*(F.sum(c).alias(c) for c in ["seen", *names]))
    found = sums.toPandas()  # at most SLOTS rows
    vectors = index_vectors()
    vectors[found["slot"]] += (found[names].to_numpy() / found[["seen"]].to_numpy()).astype(np.float32)
    return vectors


def features(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Pooled word and shape vectors of a whole text, their lengths and the logarithm of its number of words."""
    data = (text or "").encode()
    parts, count = [], 0
    for value in (data, _RUN.sub(rb"\1", data.translate(_SHAPE))):
        words = Counter(value.split())
        count = sum(words.values())
        times = np.fromiter(words.values(), np.float32, len(words))
        pooled = times @ vectors[_slots(list(words))] / max(1, count)
        parts += [pooled, [np.linalg.norm(pooled)]]
    return np.concatenate([*parts, [np.log1p(count)]]).astype(np.float32)


class Network:
    """Two layers from standardised features to the probability of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        held = rng.random(len(y)) < 0.2
        self.rate = float(y.mean()) if len(y) else 0.5
        self.trained = len(set(y[~held])) == 2
        if not self.trained:
            return
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        self.layers = [
            rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, HIDDEN**-0.5, HIDDEN),
            np.zeros(()),
        ]
        self._fit((x[~held] - self.mean) / self.scale, y[~held])
        self.temperature = 1.0
        if held.any():
            logits = self._logits((x[held] - self.mean) / self.scale)[1]
            loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum(0, x @ w1 + b1)
        return hidden, hidden @ w2 + b2

    def _fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Full-batch gradient steps with momentum and per-weight scaling; both labels weigh alike half-way."""
        weight = np.where(y == 1, (0.5 / y.mean()) ** 0.5, (0.5 / (1 - y.mean())) ** 0.5) / len(y)
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        for step in range(1, STEPS + 1):
            hidden, logits = self._logits(x)
            error = weight * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y)
            back = np.outer(error, self.layers[2]) * (hidden > 0)
            slopes = [x.T @ back, back.sum(0), hidden.T @ error, error.sum()]
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * self.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                rate = 0.01 / (1 - 0.9**step)
                self.layers[i] = self.layers[i] - rate * first[i] / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; the share of label 1 if there was nothing to tell the labels apart."""
        if not self.trained:
            return np.full(len(x), self.rate)
        logits = self._logits((x - self.mean) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors and network from the documents named in ``labels`` (``doc_id``, ``quality``).

    A bounded sample picked by hash is used. Missing labels are ignored; a
    document labelled both ways gets the more frequent label, 1 in a tie.
    """
    agreed = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("int").alias("label")
    )
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    path = fresh_dir(docs.sparkSession, "classifier")
    # The sample has at most TRAINING_ROWS rows.
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    vectors = context_vectors(sample)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), shared.value).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "label", "x"]
            )

    pooled = sample.mapInArrow(pool, "doc_id long, label int, x array<float>").toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(pooled["x"].to_numpy()) if len(pooled) else np.zeros((0, 2 * DIMS + 3), np.float32)
    return vectors, Network(x.astype(np.float64), pooled["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5) of each document.

    Only the text counts. Missing and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            x = [features(t.as_py(), vectors) for t in batch.column("text")]
            scores = network.score(np.stack(x)) if x else np.empty(0)
            columns = [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
