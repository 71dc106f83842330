"""Near-duplicate documents by SimHash fingerprints within a few bits.

A fingerprint has a bit set when over half of the text's shingle hashes have it.
To find fingerprints at a small Hamming distance, each is mapped to the numbers
of set bits in its 32 segments of two bits. The Manhattan distance of two such
vectors never exceeds the Hamming distance, so it rules pairs out: with d bits
of difference at most d of d + 4 groups of segments can differ, and two near
fingerprints share a cell of the grid that any 4 of the groups span. Fingerprints
alone in all their cells are done. For the others the exact check works on the
bits themselves: fingerprints at Hamming distance 2r or less share a 64-bit value
that is r flips or fewer from both. Each value has at most 65 such fingerprints
for r = 1, so large groups of near copies yield links in proportion to their
size, not to its square.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.components import components
from tillscope.llm.tables import spare_name, stored, utf8

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_SEGMENTS = 32  # of two bits each
_SHARED_GROUPS = 4  # groups of segments that span a grid
_CHUNK = 1 << 18  # shingle hashes unpacked to bits at a time


def _shingle_hashes(text: bytes, width: int):
    words = text.lower().split()  # bytes: lower-cases A-Z only, splits at ASCII white space only
    if len(words) <= width:
        return iter([xxhash.xxh64_intdigest(b" ".join(words), _SEED)] if words else [])
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    return (xxhash.xxh64_intdigest(s, _SEED) for s in shingles)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one UTF-8 text; zero without words. Memory does not grow with the text's shingles."""
    hashes, ones, n = _shingle_hashes(text, width), np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, _CHUNK), "<u8")):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _with_fingerprint(docs: DataFrame, text_col: str, width: int, name: str) -> DataFrame:
    """Add the fingerprint as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), width) for t in texts), "<u8", len(texts))
        return pa.array(found.view("<i8"))

    return docs.withColumn(name, simhash(utf8(text_col)))


def _ball(centre: Column, steps: list[int], radius: int, move) -> Column:
    """All values at most `radius` steps from `centre`."""
    found = F.array(centre)
    choices = F.array(*[F.lit(s) for s in [0, *steps]])
    for _ in range(radius):
        found = F.array_distinct(F.flatten(F.transform(found, lambda x: F.transform(choices, lambda s: move(x, s)))))
    return found


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _grid_cells(fp: Column, max_bits: int) -> Column:
    """The cell of each grid: the bit counts of the segments, two bits each, with 3 (no count) where a grid leaves one out."""
    low, high = fp, F.shiftrightunsigned(fp, 1)  # bits of each segment
    one, two = (x.bitwiseAND(F.lit(0x5555555555555555)) for x in (low.bitwiseXOR(high), low.bitwiseAND(high)))
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    groups = max_bits + _SHARED_GROUPS
    group = [sum(3 << 2 * s for s in range(g, _SEGMENTS, groups)) for g in range(groups)]
    return F.array(*[counts.bitwiseOR(F.lit(_signed(sum(out))).cast("long")) for out in combinations(group, max_bits)])


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints `fp` at most `max_bits` apart, directly or through others.

    `max_bits` must be even. `fps` holds each fingerprint once.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2
    cells = fps.select("fp", F.explode(_grid_cells(F.col("fp"), max_bits)).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    near = cells.join(shared.select("cell"), "cell", "left_semi").select("fp").distinct()

    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    centres = near.select("fp", F.explode(_ball(F.col("fp"), flips, radius, lambda x, s: x.bitwiseXOR(s))).alias("centre"))
    # A centre has at most as many fingerprints as its ball has values.
    groups = centres.groupBy("centre").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("members")).where("size(members) > 1")
    return groups.select("a", F.explode("members").alias("b")).where("a <> b").distinct()


def _marked(docs: DataFrame, id_col: str, text_col: str, width: int, max_bits: int) -> DataFrame:
    """doc_id, fp, component_id and component_fp (the smallest fingerprint that its smallest id has) of every row."""
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = stored(_with_fingerprint(named, "text", width, "fp").drop("text"), "fingerprints")
    fps = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    found = components(links(fps, max_bits))
    ids = fps.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    # min over structs would take a null id first
    least = ids.groupBy("component").agg(F.min_by(F.struct("id", "fp"), F.when(F.col("id").isNotNull(), F.struct("id", "fp"))).alias("least"))
    labelled = ids.join(least, "component").select("fp", F.col("least.id").alias("component_id"), F.col("least.fp").alias("component_fp"))
    return marked.join(stored(labelled, "fingerprint-components"), "fp")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest id reachable over fingerprints that differ in
    `max_bits` bits or fewer. Null and wordless texts have fingerprint zero and are
    linked like any other. Repeated rows come out as often as they came in.
    """
    return _marked(docs, id_col, text_col, width, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents, whole rows, with one document (the smallest id) of each group of near duplicates.

    Rows without an id stay.
    """
    marked = _marked(docs, id_col, text_col, width, max_bits)
    fp, key = spare_name(docs, "_fp"), spare_name(docs, "_key")
    others = marked.where("doc_id <> component_id OR fp <> component_fp").select(
        F.col("doc_id").alias(key), F.col("fp").alias(fp)
    )
    others = stored(others.distinct(), "near-duplicates").alias("others")
    kept = _with_fingerprint(docs, text_col, width, fp).alias("docs").join(
        others, (F.col(f"docs.`{id_col}`") == F.col(key)) & (F.col(f"docs.{fp}") == F.col(f"others.{fp}")), "left_anti"
    )
    return kept.drop(fp)
