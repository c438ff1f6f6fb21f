"""Periodic runs of words: stretches that repeat themselves over and over.

Suffixes of a text's words are united by falling length of their common
prefix, as Kruskal's method takes edges by weight.  Each class keeps its
positions in order.  Where a union makes two positions neighbours that lie no
further apart than their common prefix reaches, the words between them repeat:
they seed a run.  Common prefixes too short for any wanted run are never
looked at, so that ordinary prose costs little more than splitting it.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import map_texts

#: A run has at least this many words and this many repeats of its period.
LEAST_WORDS, LEAST_REPEATS = 24, 3


def _common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their words, and the common prefix of each with the next.

    ``words`` are numbers.  Ranks of stretches are doubled in length until no
    two are equal, which for prose is soon.
    """
    ranks, length = [np.unique(words, return_inverse=True)[1]], 1
    while length < len(words) and (count := int(ranks[-1].max()) + 1) < len(words):
        after = np.zeros(len(words), np.int64)
        after[:-length] = ranks[-1][length:] + 1
        ranks.append(np.unique(ranks[-1] * (count + 1) + after, return_inverse=True)[1])
        length *= 2
    order = np.argsort(ranks[-1], kind="stable")
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) < len(words))
        equal = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        for moved in (left, right, common):
            moved[equal] += 1 << level
    return order, common


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order.

    A run is a stretch with smallest period ``period`` that no neighbouring
    word extends, at least ``least_words`` long and ``least_repeats`` (2 or
    more) periods.
    """
    if len(words) < least_words:
        return []
    order, common = _common_prefixes(words)
    least = max(1, -(-least_words * (least_repeats - 1) // least_repeats))
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    found = []
    for a, b, prefix in zip(order[edges].tolist(), order[edges + 1].tolist(), common[edges].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        places = [bisect(large, x) for x in small]
        for i, (x, place) in enumerate(zip(small, places)):
            pairs = []
            if place and (i == 0 or places[i - 1] < place):
                pairs.append((large[place - 1], x))
            if place < len(large) and (i + 1 == len(small) or places[i + 1] > place):
                pairs.append((x, large[place]))
            for start, following in pairs:
                period = following - start
                long_enough = prefix >= (least_repeats - 1) * period and prefix + period >= least_words
                if long_enough and (start == 0 or words[start - 1] != words[following - 1]):
                    found.append((start, prefix + period, period))
        if places[0] == len(large):
            large += small
        else:
            for x, place in zip(reversed(small), reversed(places)):
                large.insert(place, x)
        for x in small:
            classes[x] = large
        classes[a] = classes[b] = large
    return sorted(found)


def _describe(texts: list[bytes | None], least_words: int, least_repeats: int) -> list:
    runs, collapsed = [], []
    for text in texts:
        words = (text or b"").split()
        number = {word: i for i, word in enumerate(dict.fromkeys(words))}
        own = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), least_words, least_repeats)
        if own:
            repeats = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                repeats[start + period] += 1
                repeats[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
        runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
        collapsed.append(b" ".join(words))
    return [runs, collapsed]


def collapse_runs(
    docs: DataFrame, id_column: str = "doc_id", text: str | Column = "text",
    least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS,
) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` holds
    the ``start``, ``length`` and ``period`` of each run in order;
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces.  Null and empty texts have no runs and an empty
    ``collapsed``; repeated rows each get their own result.
    """
    text = F.col(f"`{text}`") if isinstance(text, str) else text
    read_from = docs.select(F.col(f"`{id_column}`").alias("doc_id"), text.cast("binary").alias("text"))
    fields = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_texts(read_from, ["doc_id"], "text", fields, lambda texts: _describe(texts, least_words, least_repeats))


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest run of each document, and digests of all runs and of the collapsed text.

    Strongest is the run with most repeats of its period; ties go to the
    earliest, then to the shortest period.
    """
    # Ratios of whole numbers this small are equal as doubles only if they are equal.
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"),
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
