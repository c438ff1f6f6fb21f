"""Benchmark decontamination by pigeonhole edit matching.

An item that occurs in a document with at most ``k`` edits, cut into ``k + 1``
pieces, leaves one piece at least untouched.  So exact hits of pieces, found
for all items in one pass over a text, are the only places to look at; Myers'
bit-parallel algorithm then measures the edit distance there.

Short items would match by chance if edits were allowed.  They are found word
for word only, and those of one or two words only as a whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import free_name, map_texts, read


@dataclass(frozen=True)
class Matching:
    """When an item counts as held by a document.

    ``edit_share`` is the share of its characters that may be edited.  Items
    under ``least_chars`` must occur without edits, from one word's border to
    another's, and those under ``least_words`` words besides must be the whole
    document.
    """

    edit_share: float = 0.08
    least_chars: int = 40
    least_words: int = 3

    def edits(self, item: str) -> int:
        return int(len(item) * self.edit_share) if len(item) >= self.least_chars else 0


#: Characters of items that are searched in one pass over the documents.
BLOCK_CHARS = 16_000_000

HITS = "array<struct<item_id: bigint, distance: int>>"


def normal(text: Column) -> Column:
    """Lower case, with one blank for every run of anything but letters, their marks and digits."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items to search, a bounded number of characters at a time."""
    items = items.where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r["item_id"], r["text"]) for r in part.collect()]


def pieces(text: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of almost equal length, each with its offset."""
    cuts = [i * len(text) // (edits + 1) for i in range(edits + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance(pattern: str, text: str) -> int:
    """Least edit distance between ``pattern`` and any part of ``text``."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus = full, 0
    distance = best = len(pattern)
    for char in text:
        match = masks.get(char, 0)
        zero = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | (full & ~(zero | plus))
        down = zero & plus
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            if distance < best:
                best = distance
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(zero | up))
        minus = up & zero
    return best


def _matcher(items: list[tuple[int, str]], rule: Matching) -> Callable[[str], list[tuple[int, int]]]:
    where: dict[str, list[tuple[int, int]]] = defaultdict(list)
    whole: dict[str, list[int]] = defaultdict(list)
    for number, (_, text) in enumerate(items):
        if len(text) < rule.least_chars and text.count(" ") < rule.least_words - 1:
            whole[text].append(number)
            continue
        for offset, piece in pieces(text, rule.edits(text)):
            where[piece].append((number, offset))
    automaton = ahocorasick.Automaton()
    for piece, places in where.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()

    def matches(text: str) -> list[tuple[int, int]]:
        looked: dict[int, tuple[int, int]] = {}  # the last stretch measured for an item
        found: dict[int, int] = dict.fromkeys(whole.get(text, ()), 0)
        for end, (size, places) in automaton.iter(text) if where else ():
            for number, offset in places:
                item_id, item = items[number]
                edits = rule.edits(item)
                start = end + 1 - size - offset
                if len(item) < rule.least_chars:
                    if text[max(0, start - 1) : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        found[number] = 0
                    continue
                first, last = looked.get(number, (0, 0))
                if found.get(number) == 0 or (first <= max(0, start - edits) and start + len(item) + edits <= last):
                    continue
                # A stretch longer than needed, so that the next pieces of the same copy fall into it.
                looked[number] = first, last = max(0, start - 3 * edits), start + len(item) + 3 * edits
                distance = edit_distance(item, text[first:last])
                if distance <= edits:
                    found[number] = min(distance, found.get(number, distance))
        return sorted((items[number][0], distance) for number, distance in found.items())

    return matches


def _searched(docs: DataFrame, items: list[tuple[int, str]], keep: list[str], text: str, hits: str, rule: Matching) -> DataFrame:
    """Columns ``keep`` of every row, and the items it holds in column ``hits``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    ready: list[Callable] = []

    def scorer(texts: list[str | None]) -> list[list]:
        if not ready:
            ready.append(_matcher(shared.value, rule))
        return [[[{"item_id": i, "distance": d} for i, d in ready[0](t or "")] for t in texts]]

    return map_texts(docs, keep, normal(F.col(f"`{text}`")), f"{hits} {HITS}", scorer)


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select("item_id", normal(F.col("text")).alias("text"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", rule: Matching = Matching()
) -> DataFrame:
    """One row per document and benchmark item that it holds, with the edit ``distance``.

    Case, punctuation and white space do not count as edits.  Null and empty
    texts hold nothing; short items are found word for word (see ``Matching``);
    equal items are all reported.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], docs.select(id_column).schema).selectExpr(
        f"`{id_column}`", "bigint(null) item_id", "int(null) distance"
    )
    for items in _blocks(_items(benchmark)):
        hits = _searched(docs, items, [id_column], text, "hits", rule)
        found = found.unionByName(hits.select(id_column, F.inline("hits")))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", rule: Matching = Matching()) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    hits = free_name(docs.columns, "hits")
    for items in _blocks(_items(benchmark)):
        docs = _searched(docs, items, docs.columns, text, hits, rule).where(F.size(hits) == 0).drop(hits)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that the documents hold."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
