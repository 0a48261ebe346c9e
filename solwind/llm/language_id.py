"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax on top names the language.  Both are trained together by stochastic
gradient descent on a bounded labelled sample.  Held-back rows of the sample
calibrate the scores, and a text whose calibrated score says that its language
is more likely wrong than right is rejected.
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

ORDERS = (2, 3, 4)
BUCKET_BITS = 15
UNKNOWN = "und"

#: Letters in lower case; everything else in ASCII is a gap between words.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:128] = 32
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)


def subwords(column: pa.Array):
    """For each n-gram order: the bucket at every place, and the places' bounds for each row."""
    data, offsets = flat_bytes(column)
    data = _LETTER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = data[keep].astype(np.uint32)
    key = data.copy()
    for order in range(2, max(ORDERS) + 1):
        key = key[:-1] * np.uint32(0x01000193) ^ data[order - 1 :] if len(key) else key
        if order in ORDERS:
            bucket = (key ^ np.uint32(order)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            yield bucket, offsets[:-1], np.maximum(offsets[1:] - order + 1, offsets[:-1])


@dataclass
class LanguageModel:
    """``table`` holds each bucket's embedding times the softmax weights, all that a prediction needs."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, column: pa.Array) -> np.ndarray:
        total, count = np.zeros((len(column), len(self.languages))), np.zeros(len(column))
        for bucket, start, end in subwords(column):
            count += end - start
            for i, weights in enumerate(self.table.T):
                sums = np.concatenate([[0.0], np.cumsum(weights[bucket], dtype=np.float64)])
                total[:, i] += sums[np.minimum(end, len(bucket))] - sums[np.minimum(start, len(bucket))]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's language, and its calibrated probability."""
        p = softmax(self.logits(column) / self.temperature)
        return p.argmax(axis=1), p.max(axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str],
        size: int = 8, epochs: int = 6, rate: float = 4.0, seed: int = 5) -> LanguageModel:
    """Train on bags of (buckets, shares that sum to 1), one bag for each text."""
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, size))
    weights, bias = random.normal(0, 0.5, (size, len(languages))), np.zeros(len(languages))
    steps = max(1, epochs * -(-len(bags) // 16))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for part in np.array_split(order, -(-len(order) // 16)):
            lengths = [len(bags[i][0]) for i in part]
            buckets, shares = (np.concatenate([bags[i][k] for i in part]) for k in (0, 1))
            row = np.repeat(np.arange(len(part)), lengths)
            hidden = np.add.reduceat(embedding[buckets] * shares[:, None], np.cumsum([0, *lengths[:-1]]))
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(part)), labels[part]] -= 1
            now = rate * (1 - step / steps) / len(part)
            back = error @ weights.T
            weights -= now * hidden.T @ error
            bias -= now * 0.01 * error.sum(axis=0)
            # An n-gram's share of a text is small, so its embedding takes longer steps.
            np.add.at(embedding, buckets, -now * 50 * shares[:, None] * back[row])
            step += 1
    return LanguageModel(languages, (embedding @ weights).astype(np.float32), bias)


def calibrate(model: LanguageModel, logits: np.ndarray, labels: np.ndarray) -> None:
    """Choose the temperature under which the true languages of held-back rows are likeliest.

    One further row of unknown language is counted in, so that a few rows,
    all predicted rightly, can't make the model certain.
    """
    if len(labels):
        def loss(t: float) -> float:
            log = np.log(softmax(logits / t) + 1e-12)
            return -log[np.arange(len(labels)), labels].mean() - log.mean() / len(labels)

        model.temperature = float(min(np.geomspace(0.05, 20, 49), key=loss))


def train_language_model(labelled: DataFrame, per_language: int = 300, seed: int = 5) -> LanguageModel | None:
    """Fit and calibrate on at most ``per_language`` whole texts of each lang value in ``labelled`` (doc_id, text, lang).

    None if no row has both a lang and a letter in its text.
    """
    small_batches(labelled.sparkSession)
    rows = labelled_sample(labelled.filter(F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang"), "lang", per_language, seed)

    def bags(batches):
        for batch in slices(batches):
            parts = list(subwords(batch.column("text")))
            buckets, shares = [], []
            for i in range(len(batch)):
                found, n = np.unique(np.concatenate([b[s[i] : e[i]] for b, s, e in parts]), return_counts=True)
                buckets.append(found.astype(np.uint16).tobytes())
                shares.append((n / n.sum()).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").cast(pa.int64()), "lang": batch.column("lang"), "buckets": buckets, "shares": shares},
                schema=pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("buckets", pa.binary()),
                                  ("shares", pa.binary())]))

    sample = rows.mapInArrow(bags, "doc_id long, lang string, buckets binary, shares binary").toPandas()
    sample = sample[sample["buckets"].map(len) > 0].sort_values("doc_id", kind="stable")
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    labels = sample["lang"].map(languages.index).to_numpy()
    bags_ = [(np.frombuffer(b, np.uint16), np.frombuffer(n, np.float32)) for b, n in zip(sample["buckets"], sample["shares"])]
    held = np.random.default_rng(seed).random(len(bags_)) < 0.2
    if held.all():
        held[:] = False
    model = fit([b for b, h in zip(bags_, held) if not h], labels[~held], languages, seed=seed)
    rest = [b for b, h in zip(bags_, held) if h]
    calibrate(model, np.array([n @ model.table[b] + model.bias for b, n in rest]), labels[held])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, least: float = 0.5) -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_accepted, replacing columns of these names.

    Only the text is read.  A text that is null or has no letter is ``und``
    with score 0 and rejected, as is every text without a model.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        names, scores = [], []
        for part in slices([batch]):
            which, score = model.predict(part.column("text"))
            names += [model.languages[i] for i in which]
            scores += score.tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
    found = docs.withColumn("_lang", predict(F.when(known, F.col("text")).otherwise("")) if model else
                            F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))).withColumn("_known", known)
    return (found.withColumn("lang_pred", F.when(F.col("_known"), F.col("_lang.lang_pred")).otherwise(UNKNOWN))
            .withColumn("lang_score", F.when(F.col("_known"), F.col("_lang.score")).otherwise(0.0))
            .withColumn("lang_accepted", F.col("lang_score") >= least).drop("_lang", "_known"))
