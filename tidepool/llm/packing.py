"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has room for a number of tokens, a number of documents and an
attention cost (the sum of squared lengths).  Pieces are placed from the
longest down, each into the open sequence that it leaves with the smallest
weighted norm of what remains, if it fits in every respect.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import free_name, map_texts, read, staged, without

#: The id that ends every document.
END_ID = 0
#: Pieces packed together; a group wastes part of one sequence at most.
GROUP_PIECES = 8192

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each kind of room left over weighs."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)


def load_encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """Byte-level BPE with the ids of the ``byte_bpe_50k`` vocabulary, from its rank file."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={"<|endoftext|>": len(table)})
    return lambda text: encoding.encode(text, allowed_special="all")


def cut(length: int, room: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first."""
    first = length % room
    return ([first] if first else []) + [room] * (length // room)


def tokenised_pieces(docs: DataFrame, ranks: bytes, room: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of every row: id, ``piece``, ``start``, ``length`` and its token ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    ready: list[Callable] = []

    def scorer(texts: list[str | None]) -> list[list]:
        if not ready:
            ready.append(load_encoder(shared.value))
        rows = []
        for value in texts:
            ids = np.array([*ready[0](value or ""), END_ID], np.int32)
            ends = np.cumsum(cut(len(ids), room)).tolist()
            rows.append([{"start": a, "length": b - a, "ids": ids[a:b]} for a, b in zip([0, *ends], ends)])
        return [rows]

    fields = "pieces array<struct<start: bigint, length: bigint, ids: array<int>>>"
    found = map_texts(docs, [id_column], text, fields, scorer)
    return found.select(id_column, F.posexplode("pieces").alias("piece", "p")).select(id_column, "piece", "p.*")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``lengths`` must run from long to short."""
    size = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    room = np.empty((3, len(lengths)))
    number = np.empty(len(lengths), np.int64)  # of each open sequence
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    least = float(lengths[-1]) if len(lengths) else 0.0
    opened = count = 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        left = room[:, :count] - need[:, None]
        fits = (left >= 0).all(axis=0)
        if fits.any():
            norm = np.where(fits, (weights * (left / size[:, None]) ** 2).sum(axis=0), np.inf)
            at = int(norm.argmin())
        else:
            at, count = count, count + 1
            room[:, at], number[at] = size, opened
            opened += 1
        sequence[i], offset[i] = number[at], capacity.tokens - room[0, at]
        room[:, at] -= need
        if room[0, at] < least or room[1, at] < 1 or room[2, at] < least**2:
            count -= 1  # full: the last open sequence takes its place
            room[:, at], number[at] = room[:, count], number[count]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), order: Sequence[str] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as best-fit finds.

    ``pieces`` has a ``length`` of 1 to ``capacity.tokens``.  Pieces are dealt
    evenly into groups that are packed side by side.  Equally long pieces are
    placed in ``order``.  The new columns replace those of the same name.  Only lengths and ``order`` are packed; the other
    columns join their places afterwards.
    """
    pieces = pieces.select(*without(pieces.columns, ["sequence_id", "offset"]))
    row = free_name([*pieces.columns, "sequence_id", "offset"], "row")
    pieces = staged(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *order], ascending=[False] + [True] * len(order), kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({row: rows[row], "sequence_id": key[0] * (1 << 32) + sequence, "offset": offset})

    dealt = pieces.select(row, "length", *order, F.pmod(F.xxhash64(*order), F.lit(groups)).alias("_group"))
    places = dealt.groupBy("_group").applyInPandas(place, f"{row} bigint, sequence_id bigint, offset bigint")
    return pieces.join(places, row).drop(row)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise whole texts, end each with ``END_ID``, cut the too long ones, and pack all.

    One row per piece with its token ``ids``, which fill the places from
    ``offset`` on in the sequence ``sequence_id``.
    ``tokenizer_dir``, by default the environment's ``TOKENIZER_DIR``, holds
    the rank file.  Null and empty texts are a piece of one token.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return pack(tokenised_pieces(docs, ranks, capacity.tokens), capacity)


def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of each list of ids, written as little-endian 32-bit numbers."""
    return ids.map(lambda own: zlib.crc32(own.astype("<u4").tobytes()))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; a digest stands for each piece's ids."""
    packed = pack_documents(read(spark, tables_dir, "documents"))
    digest = F.pandas_udf(ids_crc32, "bigint")("ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", digest, "sequence_id", "offset")
