"""Toxic language by a linear-chain conditional random field.

Document labels are turned into token labels: words that turn up in many
different surroundings of toxic documents and hardly ever in others are marked
in the toxic documents. A two-state chain (clean, toxic) learns from windows
around marked and unmarked tokens. Its forward-backward marginals give the
offending spans and, calibrated on the labels, a score for the document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraroute.llm.common import materialise
from terraroute.session import ensure_package_on_workers

TRAINING_DOCUMENTS = 4_000  # of each label at most
TRAINING_WINDOWS = 50_000  # of these documents at most
MIN_SURROUNDINGS = 8
WINDOW = 5  # tokens on either side in training
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence of each word, the chain's log potentials and the calibration of scores."""

    evidence: dict[str, float]
    emission: tuple[float, float]  # toxic state: constant, and factor of a word's evidence
    transition: tuple[float, float, float, float]  # clean to clean, to toxic; toxic to clean, to toxic
    calibration: tuple[float, float]


def _marginals(potentials: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward passes over (chains x tokens).

    ``potentials`` has the toxic state's emission per token, relative to clean.
    Returns the probability of each state per token, and of each pair of states
    per pair of neighbours.
    """
    n = potentials.shape[1]
    emit = np.stack([np.ones_like(potentials), potentials], axis=2)
    ahead, back = emit.copy(), emit.copy()  # both with the token's own emission
    for t in range(1, n):
        x = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in range(n - 2, -1, -1):
        x = (back[:, t + 1] @ step.T) * emit[:, t]
        back[:, t] = x / x.sum(axis=1, keepdims=True)
    single = ahead * back / emit
    pair = ahead[:, :-1, :, None] * step * back[:, 1:, None, :]
    return single / single.sum(axis=2, keepdims=True), pair / pair.sum(axis=(2, 3), keepdims=True)


class Tagger:
    """Marginals of the chain for one text after another.

    Tokens without evidence all have the same potentials, so a run of them is
    one power of a 2 x 2 matrix: the passes visit only tokens with evidence and
    give the same marginals there as passes over every token.
    """

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.evidence = model.evidence
        constant = math.exp(model.emission[0])
        self.start = np.array([1.0, constant])
        step = np.exp(np.array(model.transition)).reshape(2, 2)
        self.quiet = step * self.start  # one step into a token without evidence
        self.step = step
        self._runs: dict[int, np.ndarray] = {}

    def _run(self, length: int) -> np.ndarray:
        """The potentials of ``length`` tokens without evidence in a row, scaled."""
        if length not in self._runs:
            if len(self._runs) > 50_000:
                self._runs.clear()
            out, power, k = np.eye(2), self.quiet, length
            while k:
                if k & 1:
                    out = out @ power
                    out = out / out.sum()
                power = power @ power
                power, k = power / power.sum(), k >> 1
            self._runs[length] = out
        return self._runs[length]

    def toxic_tokens(self, words: list[str]) -> list[tuple[int, float]]:
        """(token, probability) for every token with evidence."""
        known = self.evidence
        at = [k for k, w in enumerate(words) if w in known]
        if not at:
            return []
        constant, factor = self.model.emission
        emit = [np.array([1.0, math.exp(constant + factor * known[words[k]])]) for k in at]
        if at[0]:
            first = (self.start @ self._run(at[0] - 1)) @ self.step
        else:
            first = np.ones(2)
        ahead = [first * emit[0]]
        gaps = [self._run(b - a - 1) @ self.step for a, b in pairwise(at)]
        for gap, e in zip(gaps, emit[1:]):
            x = (ahead[-1] @ gap) * e
            ahead.append(x / x.sum())
        back = self._run(len(words) - 1 - at[-1]).sum(axis=1)
        out = []
        for k in range(len(at) - 1, -1, -1):
            both = ahead[k] * back
            out.append((at[k], float(both[1] / both.sum())))
            if k:
                back = gaps[k - 1] @ (emit[k] * back)
                back = back / back.sum()
        return out[::-1]

    def score(self, tokens: list[tuple[int, float]]) -> float:
        a, b = self.model.calibration
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * raw_score(tokens)))))


def raw_score(tokens: list[tuple[int, float]]) -> float:
    """Log odds that any of the tokens is toxic, taking their marginals as independent."""
    clean = min(-1e-6, sum(math.log1p(-min(p, 1 - 1e-9)) for _, p in tokens))
    return math.log(-math.expm1(clean)) - clean


def _tokens(text: str | None) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)] if text else []


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, previous word, toxic) once per document and pair."""
    for batch in batches:
        for k in range(0, len(batch), 200):
            rows = [(w, p, t) for text, t in zip(batch["text"][k:k + 200], batch["toxic"][k:k + 200])
                    for p, w in set(pairwise(["", *_tokens(text)]))]
            yield pd.DataFrame(rows, columns=["word", "previous", "toxic"])


def _evidence(sample: DataFrame) -> dict[str, float]:
    """Log odds of the words that separate the labels, from distinct surroundings.

    A word counts once for each word that precedes it, so that a passage copied
    into many documents weighs no more than one document.
    """
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    seen = (sample.mapInPandas(_surroundings, "word string, previous string, toxic int").distinct()
            .groupBy("word").agg(toxic.alias("t"), clean.alias("c")))
    total = seen.agg(F.sum("t"), F.sum("c")).first()
    if not total[0] or not total[1]:
        return {}
    odds = F.log((F.col("t") + 0.5) / (total[0] + 1.0)) - F.log((F.col("c") + 0.5) / (total[1] + 1.0))
    telling = seen.where(F.col("t") + F.col("c") >= MIN_SURROUNDINGS).withColumn("odds", odds).where("odds > 1")
    return {r["word"]: r["odds"] for r in telling.select("word", "odds").collect()}


def _windows(batches: Iterator[pd.DataFrame], evidence: dict[str, float]) -> Iterator[pd.DataFrame]:
    """Evidence and token labels around each document's tokens with evidence, and its middle, with a number to pick by."""
    size = 2 * WINDOW + 1
    for batch in batches:
        rows = []
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = _tokens(text)
            if not words:
                continue
            x = [evidence.get(w, 0.0) for w in words]
            own = zlib.crc32(text.encode("utf-8", "replace"))
            for c in [*(k for k, v in enumerate(x) if v), len(words) // 2]:
                a = max(0, min(c - WINDOW, len(x) - size))
                part = (x[a:a + size] + [0.0] * size)[:size]
                rows.append((part, [float(bool(toxic) and v > 2) for v in part], zlib.crc32(b"%d" % c, own)))
        yield pd.DataFrame(rows, columns=["x", "y", "pick"])


def _fit_chain(x: np.ndarray, y: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Constant, factor and transitions that maximise the token labels' likelihood.

    The gradient is the difference between the counts in the labelled chains
    and those expected under the model, with a small pull towards zero.
    """
    w = np.array([-3.0, 1.0, 0.0, -1.0, 0.0, 0.0])
    speed, scale = np.zeros(6), np.full(6, 1e-8)
    state = np.stack([1 - y, y], axis=2)
    pairs = (state[:, :-1, :, None] * state[:, 1:, None, :]).mean(axis=(0, 1)).ravel()
    for k in range(1, rounds + 1):
        single, pair = _marginals(np.exp(np.clip(w[0] + w[1] * x, -30, 30)), np.exp(w[2:]).reshape(2, 2))
        off = y - single[:, :, 1]
        g = np.concatenate([[off.mean(), (off * x).mean()], pairs - pair.mean(axis=(0, 1)).ravel()]) - 1e-4 * w
        speed = 0.9 * speed + 0.1 * g
        scale = 0.99 * scale + 0.01 * g * g
        w = w + 0.1 * speed / (1 - 0.9**k) / np.sqrt(scale / (1 - 0.99**k))
    return w


def _calibrate(raw: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the raw score, by Newton's method."""
    x, w = np.stack([np.ones_like(raw), raw], axis=1), np.array([0.0, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - 1e-2 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return float(w[0]), float(max(w[1], 0.0))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the chain on at most ``documents`` labelled documents of each label and ``TRAINING_WINDOWS`` windows of them.

    The documents are picked by a hash of their id. Without documents of both
    labels the model has no evidence and scores every text alike, below 0.5.
    """
    ensure_package_on_workers(docs.sparkSession)
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    counts = {r[0]: r[1] for r in marked.groupBy(label_col).count().collect()}
    picked = [marked.where(F.col(label_col) == k).select(id_col, F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(documents) for k in (0, 1)]
    sample = materialise(docs.select(id_col, F.col(text_col).alias("text"))
                         .join(F.broadcast(picked[0].unionByName(picked[1])), id_col).select("text", "toxic"),
                         "labelled")
    evidence = _evidence(sample)
    if not evidence:
        return ToxicityModel({}, (-5.0, 0.0), (0.0, 0.0, 0.0, 0.0), (-3.0, 0.0))
    windows = sample.mapInPandas(lambda b: _windows(b, evidence), "x array<double>, y array<double>, pick long")
    rows = windows.orderBy("pick", "x").limit(TRAINING_WINDOWS).toPandas()
    x, y = (np.array(rows[c].tolist()) for c in ("x", "y"))
    w = _fit_chain(x, y)
    draft = ToxicityModel(evidence, (w[0], w[1]), tuple(w[2:]), (0.0, 1.0))

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(draft)
        for b in batches:
            yield pd.DataFrame({"raw": [raw_score(tagger.toxic_tokens(_tokens(t))) for t in b["text"]], "toxic": b["toxic"]})

    scored = sample.mapInPandas(raw, "raw double, toxic int").toPandas()
    toxic = scored["toxic"].to_numpy(float)
    share = {k: counts.get(k, 0) / max(1, (toxic == k).sum()) for k in (0, 1)}
    weight = np.where(toxic == 1, share[1], share[0])
    return ToxicityModel(evidence, draft.emission, draft.transition,
                         _calibrate(scored["raw"].to_numpy(), toxic, weight / weight.mean()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: ``score`` (0 to 1) and ``spans``, for whole texts.

    Spans are (start, end) in code points of the tokens that are more likely
    toxic than not. Null and empty texts get the score of a text without
    evidence and no spans. A column that already has the name is replaced.
    """
    ensure_package_on_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(shared.value)
        for texts in batches:
            scores, spans = [], []
            for text in texts:
                tokens = tagger.toxic_tokens(_tokens(text))
                scores.append(tagger.score(tokens))
                bad = {k for k, p in tokens if p >= 0.5}
                spans.append([{"start": m.start(), "end": m.end()}
                              for k, m in enumerate(_WORD.finditer(text)) if k in bad] if bad else [])
            yield pd.DataFrame({"score": scores, "spans": spans})

    tag = F.pandas_udf(found, "score double, spans array<struct<start:int,end:int>>")
    return docs.withColumn(into, tag(F.col(text_col)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more; columns stay as they are."""
    name = "toxicity" + "_" * max([0, *(len(c) for c in docs.columns)])
    return score_toxicity(docs, model, text_col, name).where(F.col(name)["score"] < limit).drop(name)
