"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a labelled corpus per language in Spark; the
resulting log-probability matrix has a fixed number of rows and is broadcast.
Texts are then scored in numpy, many at a time, by summing matrix rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import bounded_sample, fold, free_name, map_texts, read

#: Hash buckets of the n-grams, and the lengths of the n-grams.
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Characters of text turned into n-grams at once; longer texts are scored in pieces.
BLOCK_CHARS = 1 << 19
#: What a text without letters gets.
UNDETERMINED = "und"

_SPACE = 32
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass
class LanguageModel:
    """``log_probs``: one row per bucket and a last one of zeros, one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """Maps each code point to its lower-case letter, and everything else to a space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letters of the texts, concatenated, and the number of the text that each belongs to."""
    pieces: list[np.ndarray] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), BLOCK_CHARS):
            raw = f" {text[start : start + BLOCK_CHARS]} ".encode("utf-32-le", "surrogatepass")
            pieces.append(_letters()[np.frombuffer(raw, np.uint32)])
            owners.append(i)
            size += len(pieces[-1])
            if size >= BLOCK_CHARS:
                yield np.concatenate(pieces), np.repeat(owners, [len(p) for p in pieces])
                pieces, owners, size = [], [], 0
    if pieces:
        yield np.concatenate(pieces), np.repeat(owners, [len(p) for p in pieces])


def _buckets(chars: np.ndarray, owner: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram starting at each character; ``BUCKETS`` where there is none.

    N-grams that reach into the next text, or that start or end a run of
    anything but letters, do not count.
    """
    n = len(chars) - order + 1
    if n <= 0:
        return np.full(len(chars), BUCKETS, np.int64)
    mixed = np.full(n, order, np.uint32)
    for k in range(order):
        mixed = (mixed ^ chars[k : k + n]) * _MULTIPLIERS[k]
        mixed ^= mixed >> np.uint32(15)
    found = np.full(len(chars), BUCKETS, np.int64)
    empty = (chars[:n] == _SPACE) & (chars[order - 1 :] == _SPACE)
    found[:n] = np.where(empty | (owner[:n] != owner[order - 1 :]), BUCKETS, mixed % np.uint32(BUCKETS))
    return found


def train(labelled: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn a model from labelled texts.  Rows without a language or text teach nothing."""
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1).to_pylist()
            for name in set(names):
                into = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                for chars, owner in _blocks([texts[i] for i in np.flatnonzero(names == name)]):
                    for order in ORDERS:
                        into += np.bincount(_buckets(chars, owner, order), minlength=BUCKETS + 1)
        for name, found in totals.items():
            used = np.flatnonzero(found[:BUCKETS])
            yield pa.RecordBatch.from_pydict({"language": [name] * len(used), "bucket": used, "n": found[used]})

    counted = known.select(F.col(language).alias("language"), text).mapInArrow(
        count, "language string, bucket long, n long"
    )
    # At most one row per language and bucket.
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    documents = {r["name"]: r["n"] for r in known.groupBy(F.col(language).alias("name")).agg(F.count("*").alias("n")).collect()}
    languages = sorted(documents)
    counts = np.full((BUCKETS, len(languages)), smoothing)
    columns = table["language"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    counts[table["bucket"].to_numpy(np.int64), columns] += table["n"].to_numpy()
    log_probs = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    log_probs[:BUCKETS] = np.log(counts / counts.sum(axis=0))
    priors = np.array([documents[name] for name in languages], float)
    return LanguageModel(languages, np.log(priors / max(priors.sum(), 1)), log_probs)


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
    """Most probable language of each text, its posterior probability, and how well it fits.

    The fit is by how much the language's model expects the text's n-grams more
    than chance would, as a mean logarithm.  It is below 0 for letters that the
    model has hardly seen.
    """
    if not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
    total = np.tile(model.log_priors, (len(texts), 1))
    grams = np.zeros(len(texts))
    lettered = np.zeros(len(texts), bool)
    for chars, owner in _blocks(texts):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        rows = owner[starts]
        for order in ORDERS:
            buckets = _buckets(chars, owner, order)
            total[rows] += np.add.reduceat(np.take(model.log_probs, buckets, axis=0), starts, axis=0, dtype=np.float64)
            grams[rows] += np.add.reduceat(buckets < BUCKETS, starts, dtype=np.int64)
        lettered[rows] |= np.maximum.reduceat(chars != _SPACE, starts)
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
    fit = (total.max(axis=1) - model.log_priors[best]) / np.maximum(grams, 1) + np.log(BUCKETS)
    return names, np.where(lettered, share, 0.0).tolist(), np.where(lettered, fit, 0.0).tolist()


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, with ``lang_pred`` and ``score`` of its whole text.

    A null or empty text, or one without letters, is ``und`` with score 0.
    Ties go to the language whose name sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text, "lang_pred string, score double", lambda texts: predict(shared.value, texts)[:2])


def keep_known(docs: DataFrame, model: LanguageModel, text: str = "text", languages: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows, with all their columns.

    Null and empty texts, those without letters, and those whose letters the
    model finds no likelier than chance are in none.  With ``languages``, only
    texts in one of these stay.  A model without languages rejects nothing.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name, fit = free_name(docs.columns, "name"), free_name(docs.columns, "fit")
    judged = map_texts(docs, docs.columns, text, f"{name} string, {fit} double", lambda texts: predict(shared.value, texts)[::2])
    kept = (F.col(name) != UNDETERMINED) & (F.col(fit) > 0)
    return judged.where(kept if languages is None else kept & F.col(name).isin(*languages)).drop(name, fit)


def document_languages(spark: SparkSession, tables_dir: str, max_training_rows: int = 20_000) -> DataFrame:
    """Language of every document, learned from two of three folds.

    At most about ``max_training_rows`` labelled documents are counted.
    """
    docs = read(spark, tables_dir, "documents")
    labelled = docs.where((fold("doc_id", 3) != 1) & F.col("lang").isNotNull())
    model = train(bounded_sample(labelled.select("doc_id", "text", "lang"), "doc_id", max_training_rows))
    found = identify(docs, model, ["doc_id"])
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
