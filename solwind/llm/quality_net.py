"""Document quality by a small byte-level convolutional network.

A document is cut into overlapping chunks that cover all of it.  Learned
filters slide over each chunk's bytes, their strongest responses are pooled,
and every chunk gets a score; the mean, lowest and highest chunk scores make
one probability.  Everything is trained in NumPy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.llm.samples import labelled_sample
from solwind.llm.text_arrays import flat_bytes, slices, small_batches

CHUNK, STEP = 256, 224
WIDTH, SIZE, FILTERS = 8, 8, 16  # bytes a filter covers, numbers for each byte, filters


def chunks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte chunks, zero behind a text's end, and each row's first chunk; an empty text has one chunk of zeros."""
    data, offsets = flat_bytes(column)
    length = np.diff(offsets)
    count = np.maximum(1, -(-(length - (CHUNK - STEP)) // STEP))
    first = np.cumsum(count) - count
    row = np.repeat(np.arange(len(count)), count)
    begin = offsets[row] + STEP * (np.arange(len(row)) - first[row])
    room = np.concatenate([data, np.zeros(CHUNK, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(room, CHUNK)[np.minimum(begin, len(data))]
    out[np.arange(CHUNK) >= (offsets[row + 1] - begin)[:, None]] = 0
    return out, first


@dataclass
class QualityModel:
    """The network's parameters, and the weights that combine a document's chunk scores."""

    bytes: np.ndarray  # 256 x SIZE
    filters: np.ndarray  # (WIDTH * SIZE) x FILTERS
    bias: np.ndarray
    output: np.ndarray  # FILTERS + 1, the last is the constant
    combine: np.ndarray | None = None

    def responses(self, part: np.ndarray) -> np.ndarray:
        """Each filter's response at every byte of each chunk that it fits behind (without the bias)."""
        flat, n = self.bytes[part].ravel(), part.size
        out = np.empty((n, FILTERS), np.float32)
        for start in range(WIDTH):  # windows that don't overlap lie in the flat array as rows of a matrix
            rows = (n - start) // WIDTH
            out[start::WIDTH][:rows] = flat[start * SIZE :][: rows * WIDTH * SIZE].reshape(rows, -1) @ self.filters
        return out.reshape(len(part), CHUNK, FILTERS)[:, : CHUNK - WIDTH + 1]

    def chunk_scores(self, part: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self.responses(part[i : i + 64]).max(axis=1) for i in range(0, len(part), 64)])
        return np.maximum(pooled + self.bias, 0) @ self.output[:-1] + self.output[-1]

    def features(self, column: pa.Array) -> np.ndarray:
        """Per row: mean, lowest and highest chunk score, and 1."""
        part, first = chunks(column)
        scores = self.chunk_scores(part).astype(float)
        count = np.diff(first, append=len(part))
        return np.stack([np.add.reduceat(scores, first) / count, np.minimum.reduceat(scores, first),
                         np.maximum.reduceat(scores, first), np.ones(len(first))], axis=1)

    def probability(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.features(column) @ self.combine)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 4, rate: float = 0.004, seed: int = 9) -> QualityModel:
    """Train the filters on single chunks, then the combination on whole documents (labels 0 or 1)."""
    random = np.random.default_rng(seed)
    part, first = chunks(texts)
    count = np.diff(first, append=len(part))
    target = np.repeat(labels, count).astype(np.float32)
    # Both labels weigh the same, and so do all documents of one.
    share = np.where(labels == 1, 1 / max(1, (labels == 1).sum()), 1 / max(1, (labels == 0).sum()))
    weight = np.repeat(share / count, count)
    weight = np.minimum(weight / weight.mean(), 20).astype(np.float32)
    model = QualityModel(random.normal(0, 0.5, (256, SIZE)).astype(np.float32),
                         random.normal(0, 0.15, (WIDTH * SIZE, FILTERS)).astype(np.float32),
                         np.zeros(FILTERS, np.float32), np.append(random.normal(0, 0.3, FILTERS), 0).astype(np.float32))
    values = [model.bytes, model.filters, model.bias, model.output]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(part))
        for now in np.array_split(order, -(-len(order) // 128)):
            step += 1
            response = model.responses(part[now])
            where = response.argmax(axis=1)
            pooled = np.take_along_axis(response, where[:, None], 1)[:, 0] + model.bias
            active = np.maximum(pooled, 0)
            error = (sigmoid(active @ model.output[:-1] + model.output[-1]) - target[now]) * weight[now] / len(now)
            back = error[:, None] * model.output[:-1] * (pooled > 0)
            seen = part[now][np.arange(len(now))[:, None, None], where[:, :, None] + np.arange(WIDTH)]
            to_bytes = np.zeros_like(model.bytes)
            np.add.at(to_bytes, seen.ravel(), (back[:, :, None] * model.filters.T).reshape(-1, SIZE))
            to_filters = np.einsum("nfd,nf->df", model.bytes[seen].reshape(len(now), FILTERS, -1), back)
            for value, slope, m, s in zip(values, (to_bytes, to_filters, back.sum(axis=0), np.append(error @ active, error.sum())), mean, square):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    x = model.features(texts)
    model.combine = np.array([1.0, 0, 0, 0])
    for _ in range(25):  # Newton steps of a logistic regression, held near the plain mean
        p = sigmoid(x @ model.combine)
        slope = x.T @ (p - labels) + 0.1 * (model.combine - [1, 0, 0, 0])
        model.combine = model.combine - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), slope)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1000, seed: int = 9) -> QualityModel | None:
    """Fit on the whole texts of at most ``per_label`` documents of each quality in ``labels`` (doc_id, quality 0 or 1).

    None if no labelled document exists.
    """
    chosen = labelled_sample(labels.select("doc_id", "quality").filter("quality in (0, 1)").dropDuplicates(["doc_id"]),
                             "quality", per_label, seed)
    # At most 2 * per_label rows, so the documents' texts are not shuffled.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    if sample.empty:
        return None
    return fit(pa.array(sample["text"], pa.string()), sample["quality"].to_numpy(), seed=seed)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with quality_score (0 to 1, higher: better), replacing a column of this name.

    Only the text is read; a null text scores as an empty one.  Without a
    model every score is 0.5.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        return pd.Series(np.concatenate([shared.value.probability(p.column("text")) for p in slices([batch], max_bytes=1 << 20)] or [[]]))

    return docs.withColumn("quality_score", score(F.coalesce("text", F.lit(""))))
