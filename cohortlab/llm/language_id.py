"""Language identification by a small convolutional network over bytes, trained with numpy.

A window of text goes through byte vectors, filters of several widths, the
maximum of each filter over the window, and a softmax over the languages. A
document's prediction is the mean over all windows of its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.text import LOWER, column_bytes, spans

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, VECTOR = 12, 8
SAMPLE_CHARS = 2000


@dataclass
class LanguageModel:
    """Learned weights. ``filters`` has a column for each filter over the widest span of byte vectors."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def spans_of(self, windows: np.ndarray) -> np.ndarray:
        """Byte vectors of every run of the widest filter's length."""
        x = self.vectors[windows].reshape(len(windows), -1)
        runs = np.lib.stride_tricks.sliding_window_view(x, max(WIDTHS) * VECTOR, axis=1)
        return np.ascontiguousarray(runs[:, ::VECTOR])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities for every window of bytes."""
        found = (self.spans_of(windows) @ self.filters).max(1)
        return softmax(np.maximum(found + self.bias, 0) @ self.weights + self.offsets)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of bytes, the last one of each filled with zeros; and each window's row."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[:-1][rows] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    real = at < offsets[1:][rows][:, None]
    return np.where(real, LOWER[data][np.minimum(at, max(len(data) - 1, 0))], 0) if len(rows) else np.zeros((0, WINDOW), np.uint8), rows


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 256,
        rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Train on labelled windows by Adam; every language is drawn equally often."""
    draw = np.random.default_rng(seed)
    total = len(WIDTHS) * FILTERS
    model = LanguageModel(languages, *(draw.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.5, (256, VECTOR)), (0.2, (max(WIDTHS) * VECTOR, total)), (0.0, total), (0.2, (total, len(languages))), (0.0, len(languages)))))
    used = np.concatenate([np.tile(np.arange(max(WIDTHS) * VECTOR)[:, None] < w * VECTOR, FILTERS) for w in WIDTHS], 1)
    model.filters *= used
    share = 1 / np.bincount(labels, minlength=len(languages))[labels]
    params = [model.vectors, model.filters, model.bias, model.weights, model.offsets]
    means, squares = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, steps + 1):
        picked = draw.choice(len(labels), batch, p=share / share.sum())
        x, y = windows[picked], labels[picked]
        runs = model.spans_of(x)
        response = runs @ model.filters
        where = response.argmax(1)
        raw = np.take_along_axis(response, where[:, None], 1)[:, 0] + model.bias
        pooled = np.maximum(raw, 0)
        error = softmax(pooled @ model.weights + model.offsets)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ model.weights.T) * (raw > 0)
        best = runs[np.arange(batch)[:, None], where]
        vectors = np.zeros_like(model.vectors)
        parts = (back[:, :, None] * model.filters.T).reshape(batch, total, max(WIDTHS), VECTOR)
        np.add.at(vectors, x[np.arange(batch)[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))], parts)
        slopes = [vectors, np.einsum("bf,bfk->kf", back, best) * used, back.sum(0), pooled.T @ error, error.sum(0)]
        for p, slope, mean, square in zip(params, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= rate * (1 - step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return model


def train_language_model(docs: DataFrame, text: str = "text", language: str = "lang",
                         per_language: int = 1000) -> LanguageModel | None:
    """Learn from ``per_language`` documents of each language at most, chosen by a hash of their text.

    Each gives a stretch of ``SAMPLE_CHARS`` characters from anywhere in it, so what
    the driver holds is bounded. Rows without text or language teach nothing; None
    if there are no others.
    """
    order = F.xxhash64(text)
    room = F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1))
    nth = F.row_number().over(Window.partitionBy("language").orderBy("order"))
    rows = (docs.where(F.col(text).isNotNull() & F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
            .select(F.col(language).alias("language"), order.alias("order"),
                    F.substring(F.col(text), F.pmod(order, room).cast("int") + 1, F.lit(SAMPLE_CHARS)).alias("sample"))
            .where(F.length("sample") > 0).withColumn("nth", nth).where(F.col("nth") <= per_language)
            .orderBy("language", "nth").select("language", "sample").toArrow())
    if not len(rows):
        return None
    languages = sorted(set(rows["language"].to_pylist()))
    windows, which = text_windows(*column_bytes(rows["sample"]))
    labels = np.searchsorted(languages, rows["language"].to_pylist())[which]
    return fit(windows, labels, languages)


def identify_language(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (mean probability over the text) of every row.

    A text that is null or has no letter, and every text if nothing was learned,
    gets ``und`` with score 0.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    readable = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            names, scores = np.full(len(batch), "und", object), np.zeros(len(batch))
            for first, last in spans(offsets, 1 << 18) if model else ():
                windows, rows = text_windows(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                if not len(rows):
                    continue
                total = np.zeros((last - first, len(model.languages)))
                for at in range(0, len(rows), 512):
                    np.add.at(total, rows[at:at + 512], model.probabilities(windows[at:at + 512]))
                seen = np.flatnonzero(total.any(1))
                share = total[seen] / total[seen].sum(1, keepdims=True)
                names[first + seen] = np.array(model.languages, object)[share.argmax(1)]
                scores[first + seen] = share.max(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(doc_id), readable.alias("readable")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")
