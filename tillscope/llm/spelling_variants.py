"""Words of a corpus that differ by one letter, and the common word that a rare one stands for.

To compare words without comparing letters, each block of words gets an index of bitsets: one
for each position and letter, with a bit for every word that has the letter there. A word then
runs along its letters with four sets of candidates at once: those equal so far, and those one
replaced, inserted or missing letter away, for which the index is read one position further
on or back. Each step handles 64 candidates with a few word-wide operations.

Words meet only where they can match. Two words one letter apart are equal before and after the
place of the difference, so with each word cut at its middle they share all of the other half.
Halves shared by many words ("ander...", "...ción") are cut further, down to a single letter,
where no more words can meet than there are letters. The place of a difference is the length
of the words' common beginning, which lies in one part only: each pair is found once, and only
counts and best matches leave a block, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import stored

LEAST_LETTERS = 7
LEAST_USES = 2
COMMONER = 10  # a form occurs at least so many times as often as the word
_LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CROWDED = 2000  # words that share a half before it is cut further
_BLOCK = 1000  # words indexed together, if none share a key with the next
_SHARD = 20_000  # rows in a group of keys, on average


def word_uses(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """word and n, its number of uses, of all runs of letters that are long and frequent enough. Only A-Z is lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{_LETTERS}]{{{least_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses)


def _keyed(rows: DataFrame) -> DataFrame:
    """Add the key under which a word meets others that differ from it at positions low to high - 1.

    `least` is the length of the shorter words there: the word itself, or its neighbours if it is longer.
    """
    after = F.col("high") + 1 + F.length("word") - F.col("least")
    rest = F.expr("substring(word, high + 1 + length(word) - least)")
    return rows.withColumn("key", F.concat_ws("\n", "least", "low", "high", F.expr("substring(word, 1, low)"), F.when(after <= F.length("word"), rest)))


def _meetings(words: DataFrame) -> DataFrame:
    """word, n, least, low, high and key, for all keys under which a word can meet one that differs by a letter."""
    halves = "explode(array(struct(0 AS low, least div 2 AS high), struct(least div 2 AS low, least + 1 AS high)))"
    wide = words.select("word", "n", F.expr("explode(array(length(word), length(word) - 1))").alias("least"))
    wide = _keyed(wide.selectExpr("word", "n", "least", f"{halves} AS part").select("word", "n", "least", "part.*"))
    crowded = stored(wide.groupBy("key").count().where(F.col("count") > _CROWDED).select("key"), "crowded-halves")
    narrow = wide.join(crowded, "key", "left_semi").selectExpr("word", "n", "least", "explode(sequence(low, high - 1)) AS low")
    return wide.join(crowded, "key", "left_anti").unionByName(_keyed(narrow.withColumn("high", F.col("low") + 1)))


def _bitset(members: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, the first in the lowest bit."""
    bits = np.packbits(members, axis=-1, bitorder="little")
    return np.pad(bits, [(0, 0), (0, -bits.shape[1] % 8)]).view("<u8")


def _letters(words: list[str], width: int) -> np.ndarray:
    """A row of letter numbers for each word, with 0 after its end."""
    found = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    return np.unique(np.append(found.ravel(), 0), return_inverse=True)[1][:-1].reshape(found.shape)


def one_letter_apart(words: list[str], run: np.ndarray, least: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each word the bitset of the words one letter away, among those of the same run.

    `run` numbers the stretches of words with the same key. Pairs count that first differ
    before position `high`, unless both have more than `least` letters.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max()) + 2
    letters = _letters(words, width)
    alphabet = np.arange(letters.max() + 1)[:, None]
    index = [_bitset(letters[:, p] == alphabet) for p in range(width)]

    same_run = _bitset(np.arange(run[-1] + 1)[:, None] == run)[run]
    equal = same_run.copy()
    replaced, inserted, missing = np.zeros_like(equal), np.zeros_like(equal), np.zeros_like(equal)
    beyond = np.zeros_like(equal)  # words still equal at `high`
    for p in range(width - 1):
        letter = letters[:, p]
        here = index[p][letter]
        inserted = (inserted | equal) & index[p + 1][letter]
        missing = (missing & index[p - 1][letter] if p else missing) | equal
        replaced = (replaced & here) | (equal & ~here)
        equal &= here
        ends = high == p + 1
        beyond[ends] = equal[ends]
    found = (replaced | inserted | missing) & ~beyond & same_run
    short = _bitset((lengths == least)[None, :])
    return np.where((lengths == least)[:, None], found, found & short)


def _neighbours(meetings: pa.Table) -> pa.Table:
    """For words that meet others one letter away: how many, and the most frequent of them (ties: the first in order)."""
    table = meetings.sort_by([("least", "ascending"), ("key", "ascending"), ("n", "descending"), ("word", "ascending")])
    keys, words, uses = (table.column(c).combine_chunks() for c in ("key", "word", "n"))
    codes = keys.dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    sizes = np.diff(starts, append=len(codes))
    # Words that meet no other are done.
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    blocks = np.cumsum(sizes) // _BLOCK
    found = {"word": [], "near": [], "near_word": [], "near_n": []}
    for block in np.unique(blocks):
        of_block = blocks == block
        rows = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[of_block], sizes[of_block])])
        run = np.repeat(np.arange(of_block.sum()), sizes[of_block])
        least, high = (table.column(c).to_numpy()[rows] for c in ("least", "high"))
        held = words.take(pa.array(rows))
        near = one_letter_apart(held.to_pylist(), run, least, high)
        count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(count)
        # The first word found is the most frequent, as runs are in that order.
        first = (near[some] != 0).argmax(axis=1)
        bits = near[some, first]
        best = pa.array(rows[64 * first + np.bitwise_count((bits & -bits) - np.uint64(1))])
        for name, values in zip(found, (held.take(pa.array(some)), pa.array(count[some]), words.take(best), uses.take(best))):
            found[name].append(values)
    types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.table({name: pa.chunked_array(values, t) for (name, values), t in zip(found.items(), types)})


def _with_roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form that is reached from form to form, of words that have a form.

    Each form is at least `COMMONER` times as frequent as its word, so chains are short;
    every step doubles the reach.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES, commoner: int = COMMONER
) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters with at least `least_letters` letters and `least_uses` uses
    (n). n_near counts the words that differ by exactly one inserted, deleted or replaced letter.
    The most frequent of them (ties: the first in code-point order) is the word's form if it is
    at least `commoner` times as frequent; form_n is its number of uses. root follows forms to
    the last; it is the word itself if there is none. Null and empty texts have no words, and
    repeated rows count each time.
    """
    words = stored(word_uses(docs, text_col, least_letters, least_uses), "word-uses")
    meetings = _meetings(words)
    shards = 1 + 4 * words.count() // _SHARD
    sharded = meetings.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    near = sharded.groupBy("shard").applyInArrow(_neighbours, "word string, near long, near_word string, near_n long")
    first = F.struct((-F.col("near_n")).alias("order"), F.col("near_word").alias("form"))
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(first).alias("first"))
    common = F.col("first.order") * -1 >= commoner * F.col("n")
    described = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("first.form")).alias("form"),
            F.when(common, -F.col("first.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _with_roots(described.where("form IS NOT NULL"))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
