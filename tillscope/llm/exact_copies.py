"""Exact duplicate removal with a Bloom filter of repeated hashes.

Pass one counts the filter slots of all text hashes and keeps, as bitmaps, the
slots that were hit more than once. The bitmaps have a fixed total size, so
every executor can hold them. Pass two tests each row: a row with a slot hit
only once has no copy and passes straight through; only the others are shuffled
and grouped by their hash. A full filter lets more rows be grouped, never fewer,
so the result is exact at any size. What pass one shuffles is not rows but the
counted slots, 8 bytes each.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. A null text counts as empty. Among equal texts the row
with the smallest id stays; rows that share that id stay together. Rows without
an id form groups too and give way to any row that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import spare_name, stored

# Bits of the filter: 2^27 bits are 16 MB on each executor.
FILTER_BITS = 1 << 27
FILTER_HASHES = 2
_BITMAP_BITS = 8 * 4096  # bits in one bitmap of Spark's bitmap functions

EXACT_COPIES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_hash(text: str) -> Column:
    """SHA-256 (hex) of a text whose runs of white space are one space each."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _slot(hash_col: str, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.col(hash_col), F.lit(k)), F.lit(bits))


def _bit(bitmap: str, slot: Column) -> Column:
    """Whether the bitmap (null: no bit set) has the bit of this slot."""
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col(bitmap), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def mark_copies(
    rows: DataFrame, id_col: str, hash_col: str, filter_bits: int = FILTER_BITS, hashes: int = FILTER_HASHES
) -> tuple[DataFrame, DataFrame]:
    """Add keep_id, group_size and kept to rows that carry the hash of their text.

    Returned apart: the rows that passed straight through, and those that were grouped.
    """
    slots = F.explode(F.array(*[_slot(hash_col, k, filter_bits) for k in range(hashes)]))
    hit_again = rows.select(slots.alias("slot")).groupBy("slot").count().where("count > 1")
    bitmaps = stored(
        hit_again.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
        ),
        "repeated-hashes",
    )
    tested, maybe, added = rows, F.lit(True), []
    for k in range(hashes):
        slot, bucket, bits = _slot(hash_col, k, filter_bits), spare_name(rows, f"_bucket{k}"), spare_name(rows, f"_bits{k}")
        # At most filter_bits / 8 bytes, whatever the input.
        part = F.broadcast(bitmaps.select(F.col("bucket").alias(bucket), F.col("bits").alias(bits)))
        tested = tested.join(part, F.bitmap_bucket_number(slot) == F.col(bucket), "left")
        maybe = maybe & _bit(bits, slot)
        added += [bucket, bits]
    out = [F.col(f"`{c}`") for c in rows.columns]
    single = tested.where(~maybe).select(
        *out, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    repeated = tested.where(maybe).select(*out)
    # One row for each distinct text before the join, so that a text with many copies is no hot key here.
    key = spare_name(rows, "_key")
    groups = stored(
        repeated.groupBy(F.col(hash_col).alias(key)).agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size")),
        "copies",
    )
    joined = repeated.join(groups, F.col(hash_col) == F.col(key)).select(
        *out, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept")
    )
    return single, joined


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **filter_args) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    hashed = stored(docs.select(F.col(id_col).alias("doc_id"), text_hash(text_col).alias("text_sha256")), "text-hashes")
    single, grouped = mark_copies(hashed, "doc_id", "text_sha256", **filter_args)
    return single.unionAll(grouped).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **filter_args) -> DataFrame:
    """The documents, whole rows, without those that repeat the text of another.

    One row of each text stays, also where several share the smallest id.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    hashed = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"), text_hash(text_col).alias("hash"))
    single, grouped = mark_copies(hashed, "id", "hash", **filter_args)
    return single.unionAll(grouped.where("kept").dropDuplicates(["hash"])).select("row.*")
