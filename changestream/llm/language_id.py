"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads each window of a text's UTF-8 bytes forwards, another one
backwards, and both together give every byte a probability for each language. A
document's probabilities are the means over its bytes. Training runs in numpy on a
bounded sample of labelled windows; prediction covers every byte of every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.llm.words import text_slices

UNKNOWN = "und"


@dataclass(frozen=True)
class Training:
    """Settings of the network and of the sample it is trained on."""

    #: About so many documents of each language are in the sample, with one window of characters each.
    documents_per_language: int = 1500
    characters: int = 400
    hidden: int = 12
    window: int = 64
    batch: int = 128
    steps: int = 500
    rate: float = 0.01
    seed: int = 1


@dataclass
class Reader:
    """One direction of the network: h moves towards a candidate by a gate between 0 and 1."""

    weights: dict[str, np.ndarray]
    trace: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    @classmethod
    def new(cls, rng: np.random.Generator, hidden: int, languages: int) -> Reader:
        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        return cls({"bytes": draw(256, 2 * hidden), "back": draw(hidden, 2 * hidden), "out": draw(hidden, languages)})

    def read(self, rows: np.ndarray, keep: bool = False) -> np.ndarray:
        """Language scores (time, language, window) for bytes (time, window)."""
        into, back, out = self.weights["bytes"], self.weights["back"], self.weights["out"]
        hidden = len(back)
        state = np.zeros((rows.shape[1], hidden), dtype=np.float32)
        scores = np.empty((len(rows), out.shape[1], rows.shape[1]), dtype=np.float32)
        for t, row in enumerate(rows):
            total = into.take(row, axis=0)
            total += state @ back
            np.minimum(total, 1, out=total)
            np.maximum(total, -1, out=total)
            if keep:
                self.trace.append((row, state, total))
            move = total[:, hidden:] - state
            move *= total[:, :hidden] * np.float32(0.5) + np.float32(0.5)
            state = state + move
            np.matmul(out.T, state.T, out=scores[t])
        return scores

    def learn(self, wrong: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by backpropagation through time, from those of the scores."""
        back, out = self.weights["back"], self.weights["out"]
        hidden = len(back)
        found = {name: np.zeros_like(values) for name, values in self.weights.items()}
        carried = np.zeros((wrong.shape[2], hidden), dtype=np.float32)
        for t in range(len(wrong) - 1, -1, -1):
            row, state, total = self.trace.pop()
            gate, move = total[:, :hidden] * np.float32(0.5) + np.float32(0.5), total[:, hidden:] - state
            found["out"] += (wrong[t] @ (state + gate * move)).T
            carried = carried + wrong[t].T @ out.T
            slope = np.concatenate([carried * move * np.float32(0.5), carried * gate], axis=1) * (np.abs(total) < 1)
            np.add.at(found["bytes"], row, slope)
            found["back"] += state.T @ slope
            carried = carried * (1 - gate) + slope @ back.T
        return found


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores (time, language, window) as probabilities that add up to 1 over the languages."""
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


@dataclass
class LanguageModel:
    """Both readers and the languages they tell apart."""

    languages: list[str]
    forwards: Reader
    backwards: Reader
    window: int

    def of_bytes(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, window) for bytes (time, window)."""
        return probabilities(self.forwards.read(rows) + self.backwards.read(rows[::-1])[::-1])

    def of_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes of each text; even ones for an empty text."""
        sizes = np.diff(offsets)
        windows = -(-sizes // self.window)
        text = np.repeat(np.arange(len(sizes)), windows)
        first = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * self.window
        totals = np.zeros((len(sizes), len(self.languages)))
        for k in range(0, len(text), _WINDOWS_AT_ONCE):
            own = text[k : k + _WINDOWS_AT_ONCE]
            inner = first[k : k + _WINDOWS_AT_ONCE] + np.arange(self.window)[:, None]
            there = inner < sizes[own]
            rows = np.where(there, data[np.minimum(offsets[own] + inner, len(data) - 1)], 0)
            by_window = (self.of_bytes(rows) * there[:, None, :]).sum(axis=0).T
            np.add.at(totals, own, by_window)
        return np.where(sizes[:, None] > 0, totals / np.maximum(sizes, 1)[:, None], 1 / len(self.languages))


_WINDOWS_AT_ONCE = 4096


def trained(texts: Sequence[str], labels: Sequence[str], settings: Training = Training()) -> LanguageModel:
    """A model for the languages in `labels`, each with the same weight."""
    rng = np.random.default_rng(settings.seed)
    languages = sorted(set(labels))
    by_language = [[text.encode() for text, own in zip(texts, labels, strict=True) if own == name and text] for name in languages]
    model = LanguageModel(
        languages,
        Reader.new(rng, settings.hidden, len(languages)),
        Reader.new(rng, settings.hidden, len(languages)),
        settings.window,
    )
    weights = [*model.forwards.weights.values(), *model.backwards.weights.values()]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, settings.steps + 1):
        target = rng.integers(0, len(languages), settings.batch)
        rows = np.zeros((settings.window, settings.batch), dtype=np.uint8)
        for i, language in enumerate(target):
            text = by_language[language][rng.integers(len(by_language[language]))]
            at = rng.integers(max(1, len(text) - settings.window + 1))
            piece = np.frombuffer(text[at : at + settings.window], dtype=np.uint8)
            rows[: len(piece), i] = piece
        wrong = probabilities(model.forwards.read(rows, keep=True) + model.backwards.read(rows[::-1], keep=True)[::-1])
        wrong[:, target, np.arange(settings.batch)] -= 1
        wrong *= np.float32(1 / (settings.batch * settings.window))
        slopes = [*model.forwards.learn(wrong).values(), *model.backwards.learn(wrong[::-1]).values()]
        rate = settings.rate * (1 - (step - 1) / settings.steps)
        for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_sample(labelled: DataFrame, settings: Training = Training()) -> tuple[list[str], list[str]]:
    """A window from about `documents_per_language` texts of each language in `labelled` (doc_id, text, lang)."""
    usable = labelled.where("lang is not null and length(text) > 0")
    counts = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    draw = F.pmod(F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for name, n in counts.items():
        chosen = F.when(F.col("lang") == name, draw < settings.documents_per_language / n).otherwise(chosen)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - settings.characters, F.lit(1))) + 1
    rows = usable.where(chosen).select(F.substring(F.col("text"), start.cast("int"), F.lit(settings.characters)), "lang", "doc_id").collect()
    rows.sort(key=lambda row: (row[2], row[1], row[0]))
    return [row[0] for row in rows], [row[1] for row in rows]


def identified(docs: DataFrame, model: LanguageModel | None, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, lang_pred and score (the document's probability of that language) for each row of `docs` (doc_id, text).

    A null text, one without any letter, and every text if there is no model are
    `und` with score 0. Repeated rows get equal predictions. Of other columns those
    named in `keep` follow.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), *keep)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        languages = np.array(sent.value.languages, dtype=object)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                pooled = sent.value.of_texts(data, offsets)
                letters = batch.column(2)[first : first + len(pooled)].to_numpy(zero_copy_only=False)
                best = np.where(letters, languages[pooled.argmax(axis=1)], UNKNOWN)
                score = np.where(letters, np.clip(pooled.max(axis=1), 0, 1), 0.0)
                own = batch.slice(first, len(pooled))
                kept = [own.column(name if name == "text" else f"kept_{name}") for name in keep]
                columns = [own.column(0), pa.array(best, pa.string()), pa.array(score), *kept]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", *keep])

    others = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    rows = docs.select("doc_id", "text", has_letter(F.col("text")).alias("letters"), *[F.col(name).alias(f"kept_{name}") for name in keep if name != "text"])
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double" + others)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
