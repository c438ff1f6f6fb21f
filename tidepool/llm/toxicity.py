"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what marks toxic texts and one
on ordinary text.  Each window of a text is compressed with both; a window
that the toxic dictionary shortens by clearly more is a toxic window.  The
number and share of toxic windows, calibrated on labelled texts that neither
dictionary has seen, give the score.

A window is one to three words, compressed as a short run of copies of itself.
The run makes every window compressible, so the difference of the two lengths
is what one dictionary already knew of the window, and windows that recur are
compressed only once.  Words that are harmless one by one can be toxic as a
phrase: the toxic dictionary then holds the phrase and the ordinary one its
words, so that only the whole phrase is shortened.  Windows of several words
are compressed where each of them is in such a phrase; the toxic dictionary
knows nothing of the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import bounded_sample, fold, map_texts, read

#: Copies of a window that are compressed together.
COPIES = 3
#: Words a dictionary may hold, and their least length in characters.
SNIPPETS = 512
SNIPPET_CHARS = 3
#: Words in a phrase, and phrases of each length that the toxic dictionary may hold.
PHRASE_WORDS = (2, 3)
PHRASES = 512
#: Toxic texts that hold a snippet, and log-likelihood ratio, from which it marks toxic text.
LEAST_TEXTS = 3
LEAST_EVIDENCE = 6.0
#: Bytes saved from which a window counts; each threshold gets its own weights.
LEAST_GAINS = (2, 3, 5)
#: Windows whose result a worker remembers.
REMEMBERED = 400_000

_WORD = re.compile(r"[^\W\d_]+")
_SETTINGS = dict(
    window_log=16, hash_log=12, chain_log=15, search_log=5, min_match=3, target_length=16,
    strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False,
    format=zstandard.FORMAT_ZSTD1_MAGICLESS,
)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    #: Words of the phrases in the toxic dictionary.
    in_phrases: frozenset[str]
    weights: np.ndarray


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _phrases(found: list[str], n: int) -> list[str]:
    return [" ".join(run) for run in zip(*(found[i:] for i in range(n)))]


def _run(snippet: str) -> bytes:
    return (f" {snippet}" * COPIES).encode("utf-8", "replace")


def _evidence(toxic: int, ordinary: int, rate: float) -> float:
    """Signed log-likelihood ratio of a snippet's texts against the overall toxic rate."""
    share = toxic / (toxic + ordinary)
    ratio = toxic * np.log(share / rate) if toxic else 0.0
    ratio += ordinary * np.log((1 - share) / (1 - rate)) if ordinary else 0.0
    return ratio if share > rate else -ratio


def _snippets(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """Words that mark toxic texts, weakest first, and as many frequent ordinary words."""
    counts = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        counts[int(label)].update({w for w in words(text) if len(w) >= SNIPPET_CHARS})
    rate = min(max(float(np.mean(toxic)), 1e-6), 1 - 1e-6) if len(toxic) else 0.5
    evidence = {w: _evidence(n, counts[0][w], rate) for w, n in counts[1].items() if n >= LEAST_TEXTS}
    marks = sorted((w for w in evidence if evidence[w] >= LEAST_EVIDENCE), key=lambda w: (-evidence[w], w))[:SNIPPETS]
    common = sorted((w for w in counts[0] if evidence.get(w, 0) <= 0), key=lambda w: (-counts[0][w], w))
    return marks[::-1], common[: max(len(marks), 16)]


def _toxic_phrases(texts: list[str], toxic: np.ndarray, marks: set[str], rate: float) -> list[str]:
    """Phrases that mark toxic texts though nothing shorter in them does, weakest first.

    The more phrases are tried, the more evidence each has to have.
    """
    known = set(marks)
    chosen = []
    for n in PHRASE_WORDS:
        counts = Counter(p for text, label in zip(texts, toxic) if label for p in set(_phrases(words(text), n)))
        counts = {p: c for p, c in counts.items() if c >= LEAST_TEXTS}
        ordinary = Counter(p for text, label in zip(texts, toxic) if not label for p in set(_phrases(words(text), n)) if p in counts)
        least = LEAST_EVIDENCE + np.log(max(len(counts), 1))
        evidence = {p: _evidence(c, ordinary[p], rate) for p, c in counts.items()}
        parts = lambda p: {part for m in range(1, n) for part in _phrases(p.split(" "), m)}
        strong = sorted((p for p in counts if evidence[p] >= least and not parts(p) & known), key=lambda p: (-evidence[p], p))[:PHRASES]
        known.update(strong)
        chosen = strong[::-1] + chosen
    return chosen


def _gain(model: ToxicityModel) -> Callable[[str], int]:
    """Bytes that the toxic dictionary saves on a window, beyond the ordinary one."""

    def compressor(content: bytes) -> Callable[[bytes], bytes]:
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings).compress

    toxic, ordinary = compressor(model.toxic), compressor(model.ordinary)
    known: dict[str, int] = {}

    def gain(window: str) -> int:
        found = known.get(window)
        if found is None:
            if len(known) >= REMEMBERED:
                known.clear()
            run = _run(window)
            found = known[window] = len(ordinary(run)) - len(toxic(run))
        return found

    return gain


def _windows(found: list[str], in_phrases: frozenset[str]) -> list[str]:
    """All words, and the runs of words that may be a phrase of the toxic dictionary."""
    if in_phrases.isdisjoint(found):
        return found
    inside = [w in in_phrases for w in found]
    runs = [" ".join(found[i : i + n]) for n in PHRASE_WORDS for i in range(len(found) - n + 1) if all(inside[i : i + n])]
    return found + runs


def _features(gain: Callable[[str], int], model: ToxicityModel, text: str | None) -> list[float]:
    """1, then for each threshold the logarithm of the number of toxic windows and their share."""
    gains = [gain(w) for w in _windows(words(text), model.in_phrases)]
    found = [1.0]
    for least in LEAST_GAINS:
        hits = sum(g >= least for g in gains)
        found += [float(np.log1p(hits)), 20.0 * hits / max(len(gains), 20)]
    return found


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Dictionaries from one half of the distinct texts, thresholds and weights from the other."""
    labels = {t or "": int(y) for t, y in zip(texts, toxic)}
    distinct = sorted(labels)
    y = np.array([labels[t] for t in distinct], int)
    marks, ordinary = _snippets(distinct[::2], y[::2])
    phrases = _toxic_phrases(distinct[::2], y[::2], set(marks), min(max(float(np.mean(y[::2])), 1e-6), 1 - 1e-6)) if len(y) else []
    in_phrases = frozenset(w for p in phrases for w in p.split(" "))
    content = lambda snippets: b"".join(map(_run, snippets)) or b" " * 8
    model = ToxicityModel(content(phrases + marks), content(ordinary + sorted(in_phrases)), in_phrases, np.zeros(0))
    gain = _gain(model)
    model.weights = _fit(np.array([_features(gain, model, t) for t in distinct[1::2]] or [_features(gain, model, "")]), y[1::2] if len(y) > 1 else np.zeros(1))
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and ``score``, 0 to 1, of its whole text.

    Null, empty and wordless texts have no toxic window and get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready: list[Callable[[str], int]] = []

    def scorer(texts: list[str | None]) -> list[np.ndarray]:
        if not ready:
            ready.append(_gain(shared.value))
        x = np.array([_features(ready[0], shared.value, t) for t in texts])
        return [1 / (1 + np.exp(-x @ shared.value.weights))]

    return map_texts(docs, keep, text, "score double", scorer)


def document_toxicity(spark: SparkSession, tables_dir: str, max_training_rows: int = 12_000) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels.

    At most about ``max_training_rows`` labelled documents are used.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where((fold("doc_id", 3) != 1) & F.col("toxic").isNotNull())
    sample = bounded_sample(labels.select("doc_id", "toxic"), "doc_id", max_training_rows)
    rows = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic").toPandas()
    model = train(rows["text"].tolist(), rows["toxic"].to_numpy(int))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
