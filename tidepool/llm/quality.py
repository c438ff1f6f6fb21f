"""Document quality by attention-based multiple-instance learning.

Only whole documents carry a label, but quality shows in passages.  Every
passage is encoded from counts of its characters and from its words: half of
the labelled documents teach how much each word speaks for quality, the other
half how to use that.  Gated attention learns from the document labels which
passages matter, and the weighted mean of the passage codes gives the
document's score.
"""

from __future__ import annotations

import functools
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import bounded_sample, fold, map_texts, read

#: Characters in a passage.
PASSAGE_CHARS = 600
#: Width of the passage codes and of the attention gate.
CODE, GATE = 16, 8

_LOWER, _UPPER, _DIGIT, _BLANK, _BREAK, _STOP, _SYMBOL = range(7)
_WIDTH = 16
#: Documents that a word must stand in to say anything.
LEAST_DOCUMENTS = 3


@dataclass
class QualityModel:
    """What words say, scaling of the features, then the weights of the network by name."""

    words: dict[str, float]

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


@functools.cache
def _classes() -> np.ndarray:
    """Class of each code point below 0x300; other letters count as lower case."""
    table = np.full(0x300, _SYMBOL, np.int64)
    for code in range(0x300):
        char = chr(code)
        if char.isalpha():
            table[code] = _UPPER if char.isupper() else _LOWER
        elif char.isdigit():
            table[code] = _DIGIT
        elif char == "\n":
            table[code] = _BREAK
        elif char.isspace():
            table[code] = _BLANK
        elif char in ".,;:?'":
            table[code] = _STOP
    table[0x2FF] = _LOWER
    return table


def _word_evidence(texts: list[str | None], labels: np.ndarray) -> dict[str, float]:
    """Logarithm of how much likelier good documents hold a word than poor ones, smoothed."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, labels):
        counts[int(label > 0.5)].update(set((text or "").lower().split()))
    totals = [max(1, int(np.sum((labels > 0.5) == side))) for side in (False, True)]
    return {
        word: float(np.log((counts[1][word] + 1) / (totals[1] + 2)) - np.log((counts[0][word] + 1) / (totals[0] + 2)))
        for word in counts[0] | counts[1] if counts[0][word] + counts[1][word] >= LEAST_DOCUMENTS
    }


def _features(passage: str, evidence: dict[str, float]) -> list[float]:
    """Shares of character classes, how long, short and repetitive the words are, and what they say."""
    codes = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), np.uint32)
    shares = np.bincount(_classes()[np.minimum(codes, 0x2FF)], minlength=7) / max(len(codes), 1)
    found = passage.split()
    n = max(len(found), 1)
    short = sum(len(w) <= 3 for w in found)
    pairs = len(set(zip(found, found[1:])))
    said = np.array([evidence.get(w, 0.0) for w in passage.lower().split()] or [0.0])
    words = [said.mean(), (said > 0.5).mean(), (said < -0.5).mean(), np.abs(said).mean()]
    return [*shares, len(set(found)) / n, pairs / n, short / n, min(len(passage) / n, 40) / 10, np.log1p(len(found)), *words]


def passages(text: str | None, evidence: dict[str, float]) -> np.ndarray:
    """One row of features for each passage of the whole text; a single one if it is empty."""
    text = text or ""
    return np.array([_features(text[i : i + PASSAGE_CHARS], evidence) for i in range(0, max(len(text), 1), PASSAGE_CHARS)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
    """``bag`` is the document of each passage; ``starts`` the first passage of each document."""
    code = np.tanh(x @ w["encode"] + w["shift"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    logit = (view * gate) @ w["attend"]
    raised = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
    share = raised / np.add.reduceat(raised, starts)[bag]
    pooled = np.add.reduceat(share[:, None] * code, starts, axis=0)
    return {"code": code, "view": view, "gate": gate, "share": share, "pooled": pooled, "p": _sigmoid(pooled @ w["out"] + w["bias"])}


def _gradients(w, x, starts, bag, y) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    f = _forward(w, x, starts, bag)
    error = (f["p"] - y) / len(y)
    d_pooled = (error[:, None] * w["out"])[bag]
    along = np.sum(d_pooled * f["code"], axis=1)
    d_logit = f["share"] * (along - np.add.reduceat(f["share"] * along, starts)[bag])
    d_view = d_logit[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
    d_gate = d_logit[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
    d_code = f["share"][:, None] * d_pooled + d_view @ w["view"].T + d_gate @ w["gate"].T
    d_in = d_code * (1 - f["code"] ** 2)
    return {
        "encode": x.T @ d_in, "shift": d_in.sum(axis=0), "view": f["code"].T @ d_view, "gate": f["code"].T @ d_gate,
        "attend": (f["view"] * f["gate"]).T @ d_logit, "out": f["pooled"].T @ error, "bias": np.array([error.sum()]),
    }


def train(texts: list[str | None], labels: np.ndarray, steps: int = 600, rate: float = 0.02) -> QualityModel:
    """Learn words from every second document, then fit encoder, attention and classifier on the others with Adam."""
    labels = np.asarray(labels, float)
    evidence = _word_evidence(texts[::2], labels[::2])
    rest = slice(1, None, 2) if len(texts) > 1 else slice(None)
    bags = [passages(t, evidence) for t in texts[rest]] or [passages("", evidence)]
    y = labels[rest] if len(texts) else np.zeros(1)
    x = np.concatenate(bags)
    sizes = np.array([len(b) for b in bags])
    starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
    model = QualityModel(evidence, x.mean(axis=0), x.std(axis=0) + 1e-3, {})
    x = (x - model.centre) / model.scale
    rng = np.random.default_rng(0)
    w = {
        "encode": rng.normal(0, 0.3, (_WIDTH, CODE)), "shift": np.zeros(CODE), "view": rng.normal(0, 0.3, (CODE, GATE)),
        "gate": rng.normal(0, 0.3, (CODE, GATE)), "attend": rng.normal(0, 0.3, GATE), "out": rng.normal(0, 0.3, CODE), "bias": np.zeros(1),
    }
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in _gradients(w, x, starts, bag, y).items():
            g = g + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model.weights = w
    return model


def predict(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    bags = [passages(t, model.words) for t in texts]
    sizes = np.array([len(b) for b in bags])
    x = (np.concatenate(bags) - model.centre) / model.scale
    return _forward(model.weights, x, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes))["p"]


def score(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and ``score``, 0 to 1, of its whole text.

    Null and empty texts are one empty passage and all get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text, "score double", lambda texts: [predict(shared.value, texts)])


def document_quality(spark: SparkSession, tables_dir: str, max_training_rows: int = 6_000) -> DataFrame:
    """Quality of every document, learned from three of four folds of the labels.

    At most about ``max_training_rows`` labelled documents are used.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where((fold("doc_id", 4) != 2) & F.col("quality").isNotNull())
    sample = bounded_sample(labels.select("doc_id", "quality"), "doc_id", max_training_rows)
    rows = docs.join(F.broadcast(sample), "doc_id").select("text", "quality").toPandas()
    model = train(rows["text"].tolist(), rows["quality"].to_numpy(float))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
