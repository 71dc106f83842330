"""Packing of documents into training sequences of a fixed number of tokens.

All documents are laid end to end and the line of tokens is cut every `size`
tokens, so only the last sequence is short. Pass one tokenizes each partition and
writes its tokens in blocks of consecutive documents, with the number of tokens
before each block in its partition. Prefix sums over the partitions' totals turn
these into global offsets. Pass two cuts each block at multiples of `size`: a
window that lies within a block is a finished sequence, and only the windows at
the edges of blocks (boundary records) are shuffled to be joined.

Null and empty texts hold just the end token. Repeated rows are packed as often as
they occur. Rows keep the order in which the documents are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.llm.tables import stored, utf8
from tillscope.llm.words import word_ids

SEQUENCE_TOKENS = 4096
END_ID = 2
BLOCK_TOKENS = 1 << 18  # a block ends with the document that reaches this
_GROUP = 1000  # partitions whose totals are summed together first


def _token_blocks(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int) -> DataFrame:
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("part", T.LongType()),
            T.StructField("before", T.LongType()),
            T.StructField("tokens", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(id_type)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        ids_of = word_ids(tokenizer_path).of_text
        for batch in batches:
            first, tokens, held, lengths = 0, 0, [], []
            for row, text in enumerate(batch.column(1)):
                held.append(ids_of(text.as_py()) + end)
                lengths.append(len(held[-1]) // 4)
                tokens += lengths[-1]
                if row + 1 == len(batch) or tokens >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part], pa.int64()),
                            pa.array([before], pa.int64()),
                            pa.array([tokens], pa.int64()),
                            pa.ListArray.from_arrays([0, len(held)], batch.column(0).slice(first, len(held))),
                            pa.array([lengths], pa.list_(pa.int64())),
                            pa.array([b"".join(held)], pa.binary()),
                        ],
                        names=schema.names,
                    )
                    before, first, tokens, held, lengths = before + tokens, row + 1, 0, [], []

    return docs.select(id_col, utf8(text_col)).mapInArrow(encode, schema)


def _partition_starts(blocks: DataFrame) -> DataFrame:
    """(part, start): the tokens before each partition. No window holds more than the totals of a group of partitions."""
    totals = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).withColumn("group", F.floor(F.col("part") / _GROUP))
    before = lambda order: F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = totals.groupBy("group").agg(F.sum("tokens").alias("tokens")).select("group", before(Window.orderBy("group")).alias("base"))
    inner = totals.withColumn("inner", before(Window.partitionBy("group").orderBy("part")))
    return inner.join(groups, "group").select("part", (F.col("base") + F.col("inner")).alias("start"))


def cut_block(lengths: np.ndarray, begin: int, size: int) -> dict[str, np.ndarray]:
    """The pieces of consecutive documents, of which the first token lies at `begin` in the whole line."""
    ends = np.cumsum(lengths)
    first, total = ends - lengths, int(ends[-1])
    at = np.union1d(first, np.arange(-begin % size, total, size))
    doc = np.searchsorted(first, at, "right") - 1
    return {
        "doc": doc,
        "start": at - first[doc],
        "length": np.diff(at, append=total),
        "doc_tokens": lengths[doc],
        "sequence": (begin + at) // size,
        "offset": (begin + at) % size,
        "at": at,
    }


def packed_windows(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Windows of the token line: sequence_id, offset, length, ids and pieces.

    `ids` holds little-endian unsigned 32-bit ids. `pieces` says which part of which
    document lies where: doc_id, start (tokens of the document before it), length,
    doc_tokens, offset in the sequence. A sequence at the edge of a block comes as
    several windows; `packed_sequences` joins them.
    """
    blocks = stored(_token_blocks(docs, id_col, text_col, tokenizer_path, end_id), "token-blocks", compression="zstd")
    # Two numbers for each partition of the input.
    placed = blocks.join(F.broadcast(_partition_starts(blocks)), "part").select(
        (F.col("start") + F.col("before")).alias("begin"), "doc_ids", "lengths", "ids"
    )
    long = lambda name: T.StructField(name, T.LongType())
    piece = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), *map(long, ["start", "length", "doc_tokens", "offset"])]
    )
    schema = T.StructType(
        [*map(long, ["sequence_id", "offset", "length"]), T.StructField("ids", T.BinaryType()), T.StructField("pieces", T.ArrayType(piece))]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, doc_ids, lengths, ids in zip(*batch.columns):
                p = cut_block(lengths.values.to_numpy(), begin.as_py(), size)
                window = np.flatnonzero(np.diff(p["sequence"], prepend=-1))  # the first piece of each
                bounds = np.append(window, len(p["at"])).astype(np.int32)
                at = np.append(p["at"][window], p["at"][-1] + p["length"][-1])
                data = memoryview(ids.as_buffer())
                pieces = pa.StructArray.from_arrays(
                    [doc_ids.values.take(pa.array(p["doc"])), *[pa.array(p[c]) for c in ("start", "length", "doc_tokens", "offset")]],
                    names=piece.names,
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(p["sequence"][window]),
                        pa.array(p["offset"][window]),
                        pa.array(np.diff(at)),
                        pa.array([data[4 * a : 4 * b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(bounds), pieces),
                    ],
                    names=schema.names,
                )

    return placed.mapInArrow(cut, schema)


def packed_pieces(windows: DataFrame) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    ids = lambda p: F.substring(F.col("ids"), (4 * (p["offset"] - F.col("offset")) + 1).cast("int"), (4 * p["length"]).cast("int"))
    pieces = F.transform("pieces", lambda p: p.withField("ids_crc32", F.crc32(ids(p))))
    return windows.select("sequence_id", F.explode(pieces).alias("p")).select(
        "p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset"
    )


def packed_sequences(windows: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per sequence: sequence_id, length, ids and pieces. All but the last have `size` tokens."""
    whole = windows.where(F.col("length") == size).select("sequence_id", "length", "ids", "pieces")
    # At most `size` records of a sequence meet, as each holds a token.
    edges = windows.where(F.col("length") < size).groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("records")
    )
    joined = edges.select(
        "sequence_id",
        "length",
        F.aggregate("records", F.lit(b""), lambda a, r: F.concat(a, r["ids"])).alias("ids"),
        F.flatten("records.pieces").alias("pieces"),
    )
    return whole.unionAll(joined)
