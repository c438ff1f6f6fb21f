"""N-gram Jaccard join by token groups.

Documents that may resemble one another are gathered into groups, and the
union of a group's tokens bounds what a document can share with any of its
members.  The bound is used three times, each time against smaller groups:

1. Against all other documents: one with too many tokens of its own links
   with nothing.  Counting a fixed range of the token hashes is enough.
2. What is left falls into families: documents that share one of their rarest
   tokens.  Two linked documents always do, so no link leaves a family.
3. Families are compared in blocks.  Only documents that the token union of
   both blocks allows enough overlap are opened and compared exactly.

Tokens travel as packed arrays, one row for many documents, so that a token
that a third of all documents hold is a few rows.  Only links that join
components are ever written, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import SLICE_ROWS, map_texts, read, staged
from tidepool.llm.components import connected_components
from tidepool.llm.shingles import shingle_sets

#: Documents link from this Jaccard similarity, in hundredths.
SIMILARITY = 75
#: Share of the token hashes, from the lowest, that the first bound counts.
RANGE = 0.4
#: Tokens that a task counts, tokens that a packed row holds, and documents in a block.
PART_TOKENS, ROW_TOKENS, BLOCK_DOCS = 2_000_000, 1_000_000, 256
#: Columns of the token matrix that are compared at once.
MATRIX_COLUMNS = 8192

_LIMIT = np.uint64(int(RANGE * 2**64))


#: Tokens that a set of ``size`` may have alone and still link, in SQL and for numpy.
_SPARE = f"size - ceil(size * {SIMILARITY} / 100)"


def _spare(size: np.ndarray) -> np.ndarray:
    return size - -(-SIMILARITY * size // 100)


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """A hash for each set; equal sets, and only they, have equal ones."""
    return np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)


def _describe(texts: list[bytes | None]) -> list:
    sets = shingle_sets(texts)
    return [[len(s) for s in sets], [int(np.searchsorted(s, _LIMIT)) for s in sets], _keys(sets)]


def _pack(texts: list[bytes | None]) -> list:
    sets = shingle_sets(texts)
    return [_keys(sets), [s.tobytes() for s in sets]]


def _postings(batches: Iterator[tuple[np.ndarray, list[np.ndarray]]], parts: int, top: int) -> Iterator[pa.RecordBatch]:
    """Packed (token, owner) entries, dealt into ``parts`` by ranges of the token hashes up to ``top``."""
    held: list[tuple[np.ndarray, list[np.ndarray]]] = []
    size, width = 0, np.uint64(-(-top // parts))

    def packed() -> pa.RecordBatch:
        tokens = np.concatenate([s for _, sets in held for s in sets])
        owners = np.concatenate([np.repeat(ids, [len(s) for s in sets]) for ids, sets in held])
        part = (tokens // width).astype(np.int64)
        order = np.argsort(part, kind="stable")  # keeps an owner's tokens together, which compresses well
        tokens, owners, part = tokens[order], owners[order], part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts[1:], len(part))
        return pa.RecordBatch.from_pydict({
            "part": part[starts], "tokens": [tokens[a:b].tobytes() for a, b in zip(starts, ends)],
            "owners": [owners[a:b].tobytes() for a, b in zip(starts, ends)],
        })

    for ids, sets in batches:
        held.append((ids, sets))
        size += sum(map(len, sets))
        if size >= ROW_TOKENS:
            yield packed()
            held, size = [], 0
    if size:
        yield packed()


_POSTINGS = "part long, tokens binary, owners binary"


def _entries(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (token, owner) entries sorted by token, and the number of owners of each one's token."""
    tokens = np.frombuffer(b"".join(rows["tokens"]), np.uint64)
    owners = np.frombuffer(b"".join(rows["owners"]), np.int64)
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    fresh = np.append(True, (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1]))
    tokens, owners = tokens[fresh], owners[fresh]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    counts = np.diff(np.append(starts, len(tokens)))
    return tokens, owners, np.repeat(counts, counts)


def _by_home(owners: np.ndarray, homes: int, **columns: np.ndarray) -> pd.DataFrame:
    """Entries packed into a row for each of ``homes`` to which their owners belong."""
    home = np.mod(owners, homes)
    order = np.lexsort((owners, home))
    starts = np.flatnonzero(np.diff(home[order], prepend=-1))
    cuts = list(zip(starts, np.append(starts[1:], len(order))))
    packed = {name: [values[order[a:b]].tobytes() for a, b in cuts] for name, values in {"owners": owners, **columns}.items()}
    return pd.DataFrame({"home": home[order][starts], **packed})


def _possible(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes of equal sets that share enough tokens with others to link with any."""
    parts = max(1, -(-(classes.agg(F.sum("low")).first()[0] or 0) // PART_TOKENS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets() -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
            for batch in batches:
                for a in range(0, batch.num_rows, SLICE_ROWS):
                    part = batch.slice(a, SLICE_ROWS)
                    found = shingle_sets(part.column(0).to_pylist())
                    yield _keys(found), [s[: np.searchsorted(s, _LIMIT)] for s in found]

        return _postings(sets(), parts, int(_LIMIT))

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        _, owners, count = _entries(rows)
        keys, n = np.unique(owners[count > 1], return_counts=True)
        return _by_home(keys, parts, n=n)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys, place = np.unique(np.frombuffer(b"".join(rows["owners"]), np.int64), return_inverse=True)
        n = np.bincount(place, np.frombuffer(b"".join(rows["n"]), np.int64), len(keys))
        return pd.DataFrame({"key": keys, "shared": n.astype(np.int64)})

    sent = docs.select("text").mapInArrow(send, _POSTINGS)
    counted = sent.groupBy("part").applyInPandas(shared, "home long, owners binary, n binary")
    counted = counted.groupBy("home").applyInPandas(add, "key long, shared long")
    alone = F.col("low") - F.coalesce("shared", F.lit(0))
    return classes.join(counted, "key", "left").where(alone <= F.expr(_SPARE)).select("key", "size", "first_id")


def _families(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every class that shares one of its rarest tokens with another.

    Of a set's tokens all but ``spare`` are in any set that it links with, so
    one of its ``spare + 1`` rarest is, and that is one of the other's rarest.
    """
    total = classes.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // PART_TOKENS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (
            (batch.column(0).to_numpy(), [np.frombuffer(t, np.uint64) for t in batch.column(1).to_pylist()]) for batch in batches
        )
        return _postings(unpacked, parts, 2**64 - 1)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, owners, n = _entries(rows)
        known = n > 1
        return _by_home(owners[known], parts, tokens=tokens[known], n=n[known])

    def rarest(rows: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        tokens = np.frombuffer(b"".join(rows["tokens"]), np.uint64)
        owners = np.frombuffer(b"".join(rows["owners"]), np.int64)
        order = np.lexsort((tokens, np.frombuffer(b"".join(rows["n"]), np.int64), owners))
        tokens, owners = tokens[order], owners[order]
        keys, starts, shared = np.unique(owners, return_index=True, return_counts=True)
        size = sizes.drop_duplicates("key").set_index("key")["size"].reindex(keys, fill_value=0).to_numpy(np.int64)
        wanted = _spare(size) + 1 - (size - shared)  # tokens that nobody shares are the rarest
        kept = np.arange(len(owners)) - np.repeat(starts, shared) < np.repeat(wanted, shared)
        return pd.DataFrame({"token": tokens[kept].view(np.int64), "owner": owners[kept]})

    counted = sets.select("key", "tokens").mapInArrow(send, _POSTINGS).groupBy("part").applyInPandas(
        count, "home long, owners binary, tokens binary, n binary"
    )
    sizes = classes.select("key", "size", F.pmod("key", F.lit(parts)).cast("long").alias("home"))
    rare = staged(counted.groupBy("home").cogroup(sizes.groupBy("home")).applyInPandas(rarest, "token long, owner long"), "rare")
    first = rare.groupBy("token").agg(F.min("owner").alias("b"))
    return connected_components(rare.join(first, "token").select(F.col("owner").alias("a"), "b"))


def _linked(keys: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between the sets, as many as it takes to join each component to its smallest key."""
    size = np.array([len(s) for s in sets])
    need = size - _spare(size)
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    open_ = np.bincount(owner[shared], minlength=len(sets)) >= need
    inside = shared & open_[owner]
    if not inside.any():
        return []
    rows, place = np.cumsum(open_) - 1, np.cumsum(np.bincount(column[inside], minlength=len(n)) > 0) - 1
    owner, column = rows[owner[inside]], place[column[inside]]
    keys, size = keys[open_], size[open_]
    common = np.zeros((len(keys), len(keys)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for a in range(0, int(column[-1]) + 1, MATRIX_COLUMNS):
        lo, hi = np.searchsorted(column, [a, a + MATRIX_COLUMNS])
        matrix = np.zeros((len(keys), min(MATRIX_COLUMNS, int(column[-1]) + 1 - a)), np.float32)
        matrix[owner[lo:hi], column[lo:hi] - a] = 1
        common += matrix @ matrix.T
    links = 100 * common.astype(np.int64) >= SIMILARITY * (size[:, None] + size - common.astype(np.int64))
    np.fill_diagonal(links, True)
    label, before = np.arange(len(keys)), None
    while before is None or (label != before).any():
        before, label = label, np.where(links, label, len(keys)).min(axis=1)
        label = label[label]
    return [(int(keys[i]), int(keys[j])) for i, j in enumerate(label) if i != j]


def _links(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` within families, found by comparing blocks of documents."""
    size = families.groupBy("root").agg(F.count("*").alias("members"))
    members = families.join(size, "root").withColumn("blocks", F.ceil(F.col("members") / BLOCK_DOCS))
    total = members.count()
    # Families of one block are compared many to a task; larger ones a pair of blocks at a time.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(total // 1024 + 1))).otherwise(F.col("root"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    members = members.select(
        F.col("node").alias("key"), "root", task.alias("task"), (F.col("blocks") > 1).alias("large"), own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    )
    pairs = sets.join(members, "key").select(
        "key", "tokens", "root", "task", "large", F.least("own", other).alias("low"), F.greatest("own", other).alias("high")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in rows.groupby("root"):
            family = family.drop_duplicates("key")
            if len(family) > 1:
                found += _linked(family["key"].to_numpy(), [np.frombuffer(t, np.uint64) for t in family["tokens"]])
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return pairs.groupBy("task", "large", "low", "high").applyInPandas(compare, "a long, b long")


def link_similar(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null and empty texts and those without words have no shingles
    and link with nothing; equal sets always link.
    """
    binary = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    described = staged(map_texts(binary, ["id"], "text", "size long, low long, key long", _describe), "described")
    classes = described.where("size > 0").groupBy("key", "size", "low").agg(F.min("id").alias("first_id"))
    classes = staged(classes, "classes")
    possible = staged(_possible(binary, classes), "possible")
    # The list of ids grows with the corpus, so it is never broadcast.
    chosen = possible.select(F.col("first_id").alias("id")).hint("merge")
    sets = staged(map_texts(binary.join(chosen, "id", "left_semi"), [], "text", "key long, tokens binary", _pack), "sets")
    links = staged(_links(sets, _families(sets, possible)), "links")
    roots = connected_components(links).withColumnRenamed("node", "key")
    joined = classes.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = joined.join(smallest, "root").select("key", "component_id", F.lit(True).alias("worded"))
    result = described.withColumn("worded", F.col("size") > 0).join(found, ["key", "worded"], "left")
    return result.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_similar(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id.

    Rows without an id can't be told apart and all stay.
    """
    found = link_similar(docs.where(F.col(id_column).isNotNull()), id_column, text)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias(id_column))
    return docs.join(first, id_column, "left_semi").dropDuplicates([id_column]).select(*docs.columns).union(
        docs.where(F.col(id_column).isNull())
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and component of every document, by word 5-grams."""
    return link_similar(read(spark, tables_dir, "documents"))
