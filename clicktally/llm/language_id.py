"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, gives every
byte a probability for each language, and averages them over the text. Texts
are read whole, in windows of a fixed length that run side by side. Training is
backpropagation through time in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.llm.arrays import row_blocks, utf8

UNKNOWN = "und"
UNITS = 12
#: Texts that fit no language better than this are taken for noise.
MIN_SCORE = 0.35
WINDOW_BYTES = 64
WINDOWS_AT_ONCE = 1024
#: The training sample: for each language at most so many texts, a stretch of at most so many characters of each.
SAMPLED_TEXTS, SAMPLED_CHARS = 400, 512
STEPS, BATCH, RATE = 320, 256, 0.02


class Gru:
    """One direction: update and reset gates and a candidate state; input weights have a row for each byte.

    Gates are piecewise linear, which costs a fraction of a sigmoid. Arrays are
    laid out (time, units, windows), so that every step works on long rows.
    """

    def __init__(self, rng: np.random.Generator, units: int):
        self.weights = {
            "bytes": rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
            "gates": rng.normal(0, units**-0.5, (2 * units, units)).astype(np.float32),
            "state": rng.normal(0, units**-0.5, (units, units)).astype(np.float32),
        }

    def run(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``x`` (time, windows); ``trace`` receives what the way back needs."""
        w, units = self.weights, len(self.weights["state"])
        states = np.zeros((len(x) + 1, units, x.shape[1]), np.float32)
        for t, symbols in enumerate(x):
            h, given = states[t], np.ascontiguousarray(w["bytes"].take(symbols, axis=0).T)
            gates = w["gates"] @ h
            gates += given[: 2 * units]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            update, reset = gates[:units], gates[units:]
            inner = w["state"] @ h
            new = reset * inner
            new += given[2 * units :]
            np.tanh(new, out=new)
            out = np.subtract(h, new, out=states[t + 1])
            out *= update
            out += new
            if trace is not None:
                trace.append((symbols, h, update, reset, inner, new))
        return states[1:]

    def back(self, trace: list, grads: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given those of the states after each byte."""
        w = self.weights
        out, carried = {k: np.zeros_like(v) for k, v in w.items()}, np.zeros_like(grads[0])
        for t in range(len(trace) - 1, -1, -1):
            symbols, h, update, reset, inner, new = trace[t]
            grad = grads[t] + carried
            d_new = grad * (1 - update) * (1 - new**2)
            d_inner = d_new * reset
            d_gates = np.concatenate([grad * (h - new) * ((update > 0) & (update < 1)), d_new * inner * ((reset > 0) & (reset < 1))]) * np.float32(0.25)
            out["gates"] += d_gates @ h.T
            out["state"] += d_inner @ h.T
            np.add.at(out["bytes"], symbols, np.concatenate([d_gates, d_new]).T)
            carried = grad * update + w["gates"].T @ d_gates + w["state"].T @ d_inner
        return out


@dataclass
class LanguageModel:
    """Two networks, one for each direction, and the layer that labels each byte from both states."""

    languages: list[str]
    forward: Gru
    backward: Gru
    labels: dict[str, np.ndarray]

    def label(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of each language for each byte: (time, languages, windows)."""
        return self._probabilities(self.forward.run(x), self.backward.run(x[::-1])[::-1])

    def _probabilities(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        out = self.labels["ahead"] @ ahead
        out += self.labels["behind"] @ behind
        out += self.labels["bias"][:, None]
        out -= out.max(axis=1, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(axis=1, keepdims=True)
        return out

    def pooled(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each row."""
        sizes = np.diff(starts)
        counts = -(-sizes // WINDOW_BYTES)
        row = np.repeat(np.arange(len(sizes)), counts)
        first = starts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW_BYTES
        length = np.minimum(starts[row + 1] - first, WINDOW_BYTES)
        sums = np.zeros((len(sizes), len(self.languages)))
        time = np.arange(WINDOW_BYTES)[:, None]
        for at in range(0, len(row), WINDOWS_AT_ONCE):
            some = slice(at, at + WINDOWS_AT_ONCE)
            inside = time < length[some]
            x = np.where(inside, data[np.minimum(first[some] + time, len(data) - 1)], 32).astype(np.intp)
            np.add.at(sums, row[some], (self.label(x) * inside[:, None]).sum(axis=0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def train(texts: list[str], languages: list[str], units: int = UNITS, steps: int = STEPS, seed: int = 0) -> LanguageModel:
    """Fit a model to labelled texts. Each language is drawn equally often, and each byte of a window is a training case."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    wide = max(1, len(names))
    layer = {k: rng.normal(0, 0.3, (wide, units)).astype(np.float32) for k in ("ahead", "behind")} | {"bias": np.zeros(wide, np.float32)}
    model = LanguageModel(names, Gru(rng, units), Gru(rng, units), layer)
    coded = [np.frombuffer(text.encode("utf-8", "replace").ljust(WINDOW_BYTES), np.uint8) for text in texts]
    by_name = [[c for c, name in zip(coded, languages, strict=True) if name == n] for n in names]
    parts = [model.forward.weights, model.backward.weights, model.labels]
    means, squares = ([{k: np.zeros_like(v) for k, v in p.items()} for p in parts] for _ in range(2))
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        truth = rng.integers(0, len(names), BATCH)
        chosen = [by_name[i][rng.integers(len(by_name[i]))] for i in truth]
        x = np.stack([c[(s := rng.integers(len(c) - WINDOW_BYTES + 1)) : s + WINDOW_BYTES] for c in chosen], axis=1).astype(np.intp)
        ahead_trace, behind_trace = [], []
        ahead, behind = model.forward.run(x, ahead_trace), model.backward.run(x[::-1], behind_trace)[::-1]
        error = model._probabilities(ahead, behind)
        error[:, truth, np.arange(BATCH)] -= 1
        error /= x.size
        grads = [
            model.forward.back(ahead_trace, layer["ahead"].T @ error),
            model.backward.back(behind_trace, (layer["behind"].T @ error)[::-1]),
            {k: np.einsum("tkb,thb->kh", error, states) for k, states in (("ahead", ahead), ("behind", behind))} | {"bias": error.sum(axis=(0, 2))},
        ]
        rate = RATE * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, mean, square in zip(parts, grads, means, squares, strict=True):
            for k in weights:
                mean[k] += 0.1 * (grad[k] - mean[k])
                square[k] += 0.001 * (grad[k] ** 2 - square[k])
                weights[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return model


def train_on(labelled: DataFrame, texts: int = SAMPLED_TEXTS, chars: int = SAMPLED_CHARS) -> LanguageModel:
    """Train on ``text`` and ``lang`` of at most ``texts`` rows for each language, evenly drawn by a hash of ``doc_id``.

    The sample takes one stretch of ``chars`` characters from each text, at a
    place drawn the same way. Rows without text, letters or language are left out.
    """
    draw = F.xxhash64("doc_id")
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    start = F.pmod(draw, F.greatest(F.length("text") - chars, F.lit(1))) + 1
    rows = rows.select("lang", draw.alias("draw"), F.substr("text", start.cast("int"), F.lit(chars)).alias("text"))
    # Each language's rows are thinned out to a few more than wanted before any are ranked, so that a language
    # with very many rows is no task of its own. The draw is even, so too few are left less than once in a billion.
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    spare = texts + 7 * texts**0.5 + 30
    limits = {lang: min((1 << 63) - 1, int(spare / n * (1 << 64)) - (1 << 63)) for lang, n in counts.items()}
    near = rows.filter(F.col("draw") <= F.create_map(*(F.lit(v) for pair in limits.items() for v in pair))[F.col("lang")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = near.withColumn("rank", rank).filter(F.col("rank") <= texts).orderBy("lang", "rank").collect()
    return train([row.text for row in sample], [row.lang for row in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score``.

    The score is the mean probability of the language over all bytes of the
    text. Texts that are null or have no letter are ``und`` with score 0, as is
    everything if the model has learned no language. Only the text is read;
    repeated rows get equal answers and an empty table gives an empty one.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_predict(shared.value, batch.column(1))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), _lettered()).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _lettered() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    data, starts = utf8(texts)
    pooled = np.zeros((len(texts), max(1, len(model.languages))))
    for first, last in row_blocks(starts) if model.languages else ():
        pooled[first:last] = model.pooled(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first])
    known = (np.diff(starts) > 0) & bool(model.languages)
    names = [model.languages[i] if k else UNKNOWN for i, k in zip(pooled.argmax(axis=1), known, strict=True)]
    return pa.array(names, pa.string()), pa.array(np.where(known, np.clip(pooled.max(axis=1), 0, 1), 0.0))


def in_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is clear: not those without letters, nor those whose best language scores less than ``min_score``.

    A missing ``lang`` is filled with the prediction; all else stays as it is.
    If the model has learned no language, all documents with letters are kept.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.schema.get_field_index("lang")
            names, scores = _predict(shared.value, batch.column("text"))
            batch = batch.set_column(lang, "lang", pc.coalesce(batch.column(lang), names))
            yield batch.filter(pc.greater_equal(scores, min_score)) if shared.value.languages else batch

    return docs.filter(F.col("text").rlike(r"\p{L}")).mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """A fixed quarter of all documents that no model is trained on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def language_report(docs: DataFrame) -> DataFrame:
    """Train on three quarters of the labelled documents and predict all: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    model = train_on(docs.filter(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
