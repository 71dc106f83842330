"""Removal of long strings that occur more than once in the corpus.

Every byte goes that lies in a 200-byte string which also starts anywhere else, in
the same or another document. Strings are cut at document borders.

All 200-byte strings with the same smallest hash of 64 of their bytes go to the same
bucket, so equal strings always meet. Neighbouring strings that share the place of
this hash travel as one stretch. Stretches whose hash is unique have no repeats and
are dropped at once. Equal stretches are repeats as wholes and are reduced to one
before they meet the others, so thousands of copies cost as much as two. What is left
is suffix-sorted bucket by bucket (see `suffix_sort`). Where one hash has more than a
bucket's worth of different stretches, as with a short notice amid ever other text, their
strings are compared by hashes of their own instead, which spread over all tasks.

Null texts count as empty. Repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.llm.suffix_sort import LENGTH, repeated
from tillscope.llm.tables import stored, utf8

_HASHED = 64  # bytes
_SLICE = 1 << 19  # starts of strings that are looked at together
_GROUP_BYTES = 1 << 21  # of stretches that are sorted together
_MIX = np.uint64(0x9E3779B97F4A7C15)


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start, number of strings, smallest hash) of the stretches of a text."""
    for first in range(0, len(text) - LENGTH + 1, _SLICE):
        h = np.frombuffer(text, np.uint8, min(_SLICE + LENGTH - 1, len(text) - first), first).astype(np.uint64) + np.uint64(1)
        width = 1
        while width < _HASHED:
            h = h[:-width] * _MIX + h[width:]
            h ^= h >> np.uint64(31)
            width *= 2
        # The upper bits decide and the lower ones hold the place, so the leftmost of equal hashes wins.
        least = (h & ~np.uint64(0xFFFFF)) | np.arange(len(h), dtype=np.uint64)
        places, width = LENGTH - _HASHED + 1, 1
        while 2 * width <= places:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if places > width:
            least = np.minimum(least[: width - places], least[places - width :])
        start = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        yield first + start, np.diff(start, append=len(least)), h[(least[start] & np.uint64(0xFFFFF)).astype(np.int64)].view(np.int64)


def _stretch_rows(texts: DataFrame) -> DataFrame:
    schema = T.StructType(
        [texts.schema["doc_id"], texts.schema["text_hash"]] + [T.StructField(c, t) for c, t in [("start", T.LongType()), ("strings", T.LongType()), ("least", T.LongType()), ("digest", T.LongType())]]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, found = [], []
            for i, text in enumerate(batch.column(2)):
                data = text.as_py()
                for start, strings, least in stretches(data):
                    view = memoryview(data)
                    digest = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), (start + strings + LENGTH - 1).tolist())]
                    found.append((start, strings, least, np.array(digest, np.uint64).view(np.int64)))
                    docs.append(np.full(len(start), i))
            if docs:
                row = pa.array(np.concatenate(docs))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), *[pa.array(np.concatenate(c)) for c in zip(*found)]], names=schema.names
                )

    return texts.select("doc_id", "text_hash", "text").mapInArrow(rows, schema)


def _hashed_strings(rows: DataFrame) -> DataFrame:
    """The same as `_sorted_groups`, by counting the hash of each 200-byte string."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                texts = [memoryview(t) for t in part.column(2).to_pylist()]
                n = [len(t) - LENGTH + 1 for t in texts]
                row = pa.array(np.repeat(np.arange(len(n)), n))
                at = np.concatenate([np.arange(k) for k in n])
                own = np.array([xxhash.xxh3_64_intdigest(t[i : i + LENGTH]) for t, k in zip(texts, n) for i in range(k)], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), part.column(1).take(row), pa.array(at), pa.array(own.view(np.int64))], names=["least", "digest", "at", "own"]
                )

    each = rows.select("least", "digest", "bytes").mapInArrow(strings, "least long, digest long, at long, own long")
    again = stored(each.groupBy("own").count().where("count > 1").select("own"), "repeated-strings")
    found = each.join(again, "own", "left_semi").groupBy("least", "digest").agg(F.sort_array(F.collect_list("at")).alias("at"))  # the strings of one stretch
    at = F.col("at")
    low = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1))
    last = F.filter(at, lambda x, i: F.coalesce(F.get(at, i + 1) != x + 1, F.lit(True)))
    runs = F.zip_with(low, last, lambda a, b: F.struct(a.alias("low"), (b + 1).alias("high")))
    return found.select("least", "digest", F.explode(runs).alias("run")).select("least", "digest", "run.*")


def _sorted_groups(rows: DataFrame) -> DataFrame:
    """least, digest and the repeated ranges of strings of each stretch, from suffix sorts of whole buckets."""

    def sort(group: pa.Table) -> pa.Table:
        texts = group.column("bytes").to_pylist()
        sizes = np.array([len(t) for t in texts])
        strings, offset = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
        of = np.repeat(np.arange(len(texts)), strings)
        within = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
        found = repeated(b"".join(texts), offset[of] + within)
        # Runs of repeated strings, which end with their stretch.
        key = np.where(found, of, -1)
        edge = np.flatnonzero(np.diff(key, prepend=-2, append=-2))
        runs = [(a, b) for a, b in zip(edge, edge[1:]) if key[a] >= 0]
        low, last = np.array([a for a, _ in runs], np.int64), np.array([b - 1 for _, b in runs], np.int64)
        where = pa.array(of[low])
        return pa.Table.from_arrays(
            [group.column("least").take(where), group.column("digest").take(where), pa.array(within[low]), pa.array(within[last] + 1)],
            names=["least", "digest", "low", "high"],
        )

    size = rows.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
    bucket = F.pmod("least", F.lit(1 + size // _GROUP_BYTES))
    return rows.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(sort, "least long, digest long, low long, high long")


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """doc_id, text_hash and ranges (low, high): where strings start that occur elsewhere. Needs the binary column text."""
    rows = stored(_stretch_rows(texts), "stretches")
    again = stored(rows.groupBy("least").count().where("count > 1").select("least"), "repeated-hashes")
    rows = stored(rows.join(again, "least", "left_semi"), "possible-repeats")
    distinct = stored(
        rows.groupBy("least", "digest").agg(F.count("*").alias("copies"), F.max("strings").alias("strings"), F.min(F.struct("doc_id", "text_hash", "start")).alias("one")),
        "distinct-stretches",
    )
    mixed = distinct.groupBy("least").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 AND fewest = 1").select("least")
    # The bytes of one copy of each stretch that shares its bucket with others.
    wanted = distinct.join(mixed, "least", "left_semi").groupBy("one.doc_id", "one.text_hash").agg(
        F.collect_list(F.struct("least", "digest", "one.start", "strings")).alias("wanted")
    )
    cut = F.transform("wanted", lambda w: F.struct(w["least"].alias("least"), w["digest"].alias("digest"), F.substring(F.col("text"), (w["start"] + 1).cast("int"), (w["strings"] + LENGTH - 1).cast("int")).alias("bytes")))
    same = F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_hash") == F.col("w.text_hash"))
    pulled = texts.alias("t").join(wanted.alias("w"), same).select(F.explode(cut).alias("c")).select("c.*")
    pulled = stored(pulled, "mixed-stretches")
    sizes = pulled.groupBy("least").agg(F.sum(F.length("bytes")).alias("size"))
    crowded = stored(sizes.where(F.col("size") > _GROUP_BYTES).select("least"), "crowded-hashes")
    sorted_ones = _sorted_groups(pulled.join(crowded, "least", "left_anti"))
    if not crowded.isEmpty():
        sorted_ones = sorted_ones.unionAll(_hashed_strings(pulled.join(crowded, "least", "left_semi")))
    whole = distinct.where("copies > 1").select("least", "digest", F.lit(0).cast("long").alias("low"), F.col("strings").alias("high"))
    verdicts = stored(whole.unionAll(sorted_ones.select("least", "digest", "low", "high")), "repeated-stretches")
    return rows.join(verdicts, ["least", "digest"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("ranges")
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes that stay)."""
    text = utf8(text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    ranges = stored(repeated_ranges(texts), "repeated-ranges")

    @F.arrow_udf("n_removed long, n_spans long, kept_sha256 string, kept binary")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, ranges):
            text, kept, at, spans = text.as_py(), [], 0, 0
            for low, high in sorted((r["low"], r["high"] + LENGTH - 1) for r in found.as_py() or []):
                if low > at or not spans:
                    kept.append(text[at:low])
                    spans += 1
                at = max(at, high)
            rest = b"".join([*kept, text[at:]])
            out.append((len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
        columns = list(zip(*out)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["n_removed", "n_spans", "kept_sha256", "kept"])

    same = F.col("t.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("t.text_hash") == F.col("r.text_hash"))
    return texts.alias("t").join(ranges.alias("r"), same, "left").select(
        "t.doc_id", F.length("text").cast("long").alias("n_bytes"), remove("text", "ranges").alias("x")
    ).select("doc_id", "n_bytes", "x.*")
