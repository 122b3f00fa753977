"""A quality score from compression: does a text shrink more beside good texts or beside bad ones?

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text is compressed in
small blocks with each; the normalised difference of the sizes, and how far the text shrinks by itself, are
turned into a probability by a logistic fit on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
DICTIONARY = 112_640
# At most this many labelled texts of each label are used to fit, each with at most so many characters.
SAMPLE = 6000
EXCERPT = 8192


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: list[float]

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        measure = _measure(self.good, self.bad)
        weights = np.array(self.weights)
        return lambda texts: 1 / (1 + np.exp(-np.clip(np.array([measure(t) for t in texts]).reshape(-1, 3) @ weights, -30, 30)))


def _dictionary(texts: list[str]) -> bytes:
    import zstandard
    blocks = [b for t in texts for b in _blocks(t) if len(b) >= 8]
    total = sum(map(len, blocks))
    try:
        return zstandard.train_dictionary(min(DICTIONARY, max(1024, total // 4)), blocks).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: take them as they are
        return b"".join(blocks)[-DICTIONARY:]


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def _measure(good: bytes, bad: bytes):
    import zstandard

    def sizes(dictionary: bytes):
        found = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(level=3, dict_data=found, write_content_size=False).compress

    as_good, as_bad, alone = sizes(good), sizes(bad), sizes(b"")

    def measure(text: str) -> tuple[float, float, float]:
        blocks = _blocks(text)
        if not blocks:
            return 1.0, 0.0, 0.0
        g, b = sum(len(as_good(x)) for x in blocks), sum(len(as_bad(x)) for x in blocks)
        own, size = sum(len(alone(x)) for x in blocks), sum(map(len, blocks))
        return 1.0, 10 * (b - g) / (b + g), min(1.0, own / size) - 0.5

    return measure


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled texts of each label, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows without either are left out, as are ids without a
    text. Half the texts build the dictionaries, the others calibrate the score. If one label is missing, the
    score is the share of good labels.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = known.where("quality = 1").orderBy(order, "doc_id").limit(sample).unionAll(
        known.where("quality = 0").orderBy(order, "doc_id").limit(sample))
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - EXCERPT + 1)).cast("int") + 1
    # both limits bound this broadcast and what reaches the driver
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", F.substring("text", begin, F.lit(EXCERPT)).alias("text")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    rate = counts.get(1, 0) / max(1, counts.get(0, 0) + counts.get(1, 0)) if counts else 0.5
    rate = min(max(rate, 1e-3), 1 - 1e-3)
    by_label = {q: [r["text"] for r in rows if r["quality"] == q] for q in (0, 1)}
    prior = float(np.log(rate / (1 - rate)))
    if min(map(len, by_label.values())) < 4:
        return QualityModel(b"", b"", [prior, 0.0, 0.0])
    good, bad = _dictionary(by_label[1][::2]), _dictionary(by_label[0][::2])
    measure = _measure(good, bad)
    held = [(measure(t), q) for q, texts in by_label.items() for t in texts[1::2]]
    x, y = np.array([m for m, _ in held]), np.array([q for _, q in held], float)
    weights = _logistic(x, y)
    # the sample may hold the labels in other proportions than the table
    weights[0] += prior - float(np.log(y.mean() / (1 - y.mean())))
    return QualityModel(good, bad, weights.tolist())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs``: doc_id and score, the probability that its whole text is good.

    Null and empty texts get the score of a text that tells nothing. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        scores = shared.value.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores(batch["text"].to_pylist()), pa.float64())],
                                             names=["doc_id", "score"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``; all their columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        scores = shared.value.scorer()
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(scores(texts) >= least))

    place = docs.columns.index("text")
    return docs.mapInArrow(keep, docs.schema)
