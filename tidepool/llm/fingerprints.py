"""Near-duplicate groups by 64-bit similarity hashes and multi-index hashing.

Each text gets a fingerprint whose bits are the majority of its shingles'
hashes.  Two fingerprints that differ in few bits differ in at most half as many
within one of their halves.  So each half is filed under every value at most
one bit away; near fingerprints meet under one of them, and only those are
compared in full.  Equal fingerprints are one entry from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import map_texts, read, staged
from tidepool.llm.components import connected_components

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
#: Seed of the shingles' hashes.
SEED = 42
#: Fingerprints of one bucket that are compared at once.
BLOCK = 16_384
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """Majority bits of the hashes of all word shingles, repeats included.

    Words are parted by ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle has them all as one; without words, 0.
    """
    plain = b" ".join((text or b"").lower().split())
    if not plain:
        return 0
    blanks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(plain)]
    spans = zip(starts, ends[min(SHINGLE_WORDS, len(ends)) - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at : at + COUNTED]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    # Of signed numbers, numpy would count the bits of the absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def _stars(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Distinct ``values`` that links join, each group with its first value."""
    while len(values) > 1:
        first, values, open_ = values[0], values[1:], [values[0]]
        joined = []
        while open_ and len(values):
            near = _near(values, open_.pop(), distance)
            if near.any():
                joined.append(values[near])
                open_.extend(joined[-1])
                values = values[~near]
        if joined:
            yield np.concatenate(joined), first


def _link_rows(groups: Iterator[np.ndarray], distance: int) -> tuple[np.ndarray, np.ndarray]:
    found = [(others, np.full(len(others), first)) for group in groups for others, first in _stars(group, distance)]
    return tuple(np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in (0, 1))


def _match(batches: Iterator[pa.RecordBatch], distance: int, size: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets that arrive in order; one of over ``size`` rows leaves as numbered blocks."""
    keys = values = np.empty(0, np.int64)
    block, ended = 0, False

    def rows(a=(), b=(), key=None, number=None, members=None) -> pa.RecordBatch:
        n = len(a) if members is None else 1
        columns = {
            "a": pa.array(a if members is None else [None], pa.int64()), "b": pa.array(b if members is None else [None], pa.int64()),
            "key": pa.array([key] * n, pa.int64()), "block": pa.array([number] * n, pa.int64()), "members": pa.array([members] * n, pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    while not ended:
        batch = next(batches, None)
        ended = batch is None
        if not ended:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
        if not len(keys):
            continue
        if block and (ended or keys[-1] != keys[0]):  # the crowded bucket ends here
            end = np.searchsorted(keys, keys[0], "right")
            yield rows(key=int(keys[0]), number=block, members=values[:end].tobytes())
            keys, values, block = keys[end:], values[end:], 0
        full = len(keys) if ended or not len(keys) else np.searchsorted(keys, keys[-1])
        starts = np.flatnonzero(np.diff(keys[:full], prepend=keys[0] - 1 if full else 0))
        sizes = np.diff(np.append(starts, full))
        pairs = starts[sizes == 2]
        pairs = pairs[_near(values[pairs], values[pairs + 1], distance)]
        a, b = _link_rows((values[s : s + n] for s, n in zip(starts[sizes > 2], sizes[sizes > 2])), distance)
        yield rows(np.concatenate([values[pairs + 1], a]), np.concatenate([values[pairs], b]))
        keys, values = keys[full:], values[full:]
        while len(keys) > size:
            yield rows(key=int(keys[0]), number=block, members=values[:size].tobytes())
            keys, values, block = keys[size:], values[size:], block + 1


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all near ones among distinct fingerprints."""
    moved = F.array(*(F.lit(m) for m in [0, *(1 << i for i in range(32))]))
    low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("fingerprint", 32)
    filed = F.concat(F.transform(moved, lambda m: low.bitwiseXOR(m)), F.transform(moved, lambda m: high.bitwiseXOR(m) + (1 << 32)))
    entries = prints.select(F.explode(filed).alias("key"), "fingerprint")
    dealt, size = entries.repartition("key").sortWithinPartitions("key"), BLOCK
    schema = "a long, b long, key long, block long, members binary"
    found = staged(dealt.mapInArrow(lambda batches: _match(batches, distance, size), schema), "near")
    # Blocks of a crowded bucket are compared two by two, in as many tasks.
    blocks = found.where("members is not null").select("key", "block", "members")
    counts = blocks.groupBy("key").agg(F.max("block").alias("last"))
    paired = blocks.join(counts, "key").select("key", "block", "members", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"))
    keys = ["key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]

    def compare(batch: pa.Table) -> pa.Table:
        a, b = _link_rows(iter([np.unique(np.frombuffer(b"".join(batch["members"].to_pylist()), np.int64))]), distance)
        return pa.table({"a": a, "b": b})

    crowded = paired.select(*keys, "members").groupBy("key", "first", "second").applyInArrow(compare, "a long, b long")
    return found.where("a is not null").select("a", "b").union(crowded)


def link_fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Texts link when their fingerprints differ in at most ``distance`` bits, 5 at
    most.  ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null texts and those without words have fingerprint 0 and link
    like any other.
    """
    if not 0 <= distance <= 5:
        raise ValueError(f"fingerprints are filed for distances up to 5, not {distance}")
    binary = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    described = staged(map_texts(binary, ["doc_id"], "text", "fingerprint long", lambda texts: [list(map(fingerprint, texts))]), "prints")
    prints = staged(described.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    joined = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = staged(joined.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return described.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document, by word 4-grams."""
    return link_fingerprints(read(spark, tables_dir, "documents"))
