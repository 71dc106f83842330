"""Quality rules: text statistics, and divergence from what a language usually looks like.

Each document gets two histograms: the classes of its characters, and how often it
uses common words of each language. The reference of a language is the mean
histogram of its documents, over the whole corpus. It is fitted again on the half of them that is
nearest to the first reference, so that junk does not shape it.
A document is rejected when both its histograms are far, by Jensen-Shannon
distance, from those of the nearest language. Digits are left out of the classes:
numbers in prose say nothing about its quality. Every language that occurs has a
reference; where `COMMON_WORDS` has no list for it, its words are counted in the corpus.
Documents under `MIN_WORDS` words are too short to judge this way, and those without a
language can't be judged where no reference has their script; both are kept unless the
plain rules reject them.

Null texts count as empty: they have no words and fail the plain rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.tables import stored, utf8
from tillscope.llm.words import parts

# The most frequent words of some languages.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with be by on not from this are or an at which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas plus",
    "es": "de la que el en y los se del las un por con una su para es al lo como",
}
MIN_WORDS = 30
MAX_CLASS_DISTANCE = 0.12
MAX_WORD_DISTANCE = 0.25

_LISTED = 20  # words of each other language
_WINDOW = 8  # words
_SPACES = b"\x20\t\n\r\x0b\x0c"
# Classes of bytes; lead bytes stand for letters beyond ASCII, and continuation bytes and digits are not counted.
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _SPACES, b".,;:'\"-()", b"!?", b"@#$%&*+/<=>[\\]^_`{|}~", bytes(range(192, 248))]
_SYMBOLS = b"#*$%&|<>"
_LATIN = bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)])  # letters, and lead bytes of such
# First code points of scripts: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, others in blocks of 128, Latin, Greek, symbols, Kana, Han, Hangul.
_SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, *range(0x700, 0x1E00, 128), 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURED = ", ".join(f"{c} long" for c in COUNTS) + ", script int, classes array<float>, common array<float>"


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts / max(1, counts.sum())).astype(np.float32)


def repeated_words(hashes: np.ndarray, width: int = _WINDOW) -> int:
    """How many words lie in a window of `width` words that occurs again in the text."""
    n = len(hashes) - width + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n].view(np.uint64)
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    again = np.zeros(n + width, np.int64)
    at = order[np.append(same, False) | np.append(False, same)]
    again[at] += 1
    again[at + width] -= 1
    return int(np.count_nonzero(np.cumsum(again)))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _script(text: bytes) -> int:
    """The place in `_SCRIPTS` of the script that most letters beyond ASCII are in."""
    n = np.zeros(len(_SCRIPTS), np.int64)
    for part in parts(text):
        points = np.frombuffer(part.decode().encode("utf-32-le"), "<u4")
        n += np.bincount(np.searchsorted(_SCRIPTS, points[points > 127], "right") - 1, minlength=len(n))
    return int(n.argmax())


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[str]:
    """The words of `COMMON_WORDS`, and of each other language those that most of its documents hold."""
    found = {w for words in COMMON_WORDS.values() for w in words.split()}
    others = docs.where(~F.col(lang_col).isin(*COMMON_WORDS)).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    if not others.select("lang").isEmpty():
        words = F.array_distinct(F.split(F.lower("text"), r"[\x20\t\n\r\x0b\x0c]+"))
        counts = others.select("lang", F.explode(words).alias("word")).where(r"word RLIKE r'^[\p{L}\p{M}]+$'").groupBy("lang", "word").count()
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
        found |= {r["word"] for r in counts.withColumn("place", place).where(F.col("place") <= _LISTED).select("word").collect()}  # a few for each language
    return sorted(found)


class _Measure:
    """Statistics of one text; holds the hashes of the common words."""

    def __init__(self, vocabulary: list[str]):
        self.size = len(vocabulary) + 1
        bins = {hash(form.encode()): i for i, w in enumerate(vocabulary) for form in (w, w.title())}
        self.known = np.array(sorted(bins), np.int64)
        self.bins = np.array([bins[h] for h in self.known.tolist()])

    def __call__(self, text: bytes) -> tuple:
        hashes = np.fromiter((hash(w) for part in parts(text) for w in part.split()), np.int64)
        found = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        common = np.bincount(self.bins[found[self.known[found] == hashes]], minlength=self.size)
        common[-1] = len(hashes) - common.sum()
        by_byte = sum((np.bincount(np.frombuffer(part, np.uint8), minlength=256) for part in parts(text)), np.zeros(256, np.int64))
        total = lambda chars: int(by_byte[list(chars)].sum())
        return (
            len(hashes),
            total(range(128)) + total(range(192, 256)) - total(_SPACES),
            total(_SYMBOLS),
            _duplicate_lines(text),
            repeated_words(hashes),
            0 if total(_LATIN) >= total(range(0xCA, 256)) else _script(text),
            _shares(np.array([total(c) for c in _CLASSES])),
            _shares(common),
        )


def measured(docs: DataFrame, vocabulary: list[str], text_col: str = "text", name: str = "measured") -> DataFrame:
    """Add the column `name`: a struct of the counts, the script and both histograms of each text."""

    @F.arrow_udf(_MEASURED)
    def measure(texts: pa.Array) -> pa.Array:
        of_text = _Measure(vocabulary)
        columns = list(zip(*[of_text(t.as_py()) for t in texts])) or [[]] * (len(COUNTS) + 3)
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:-3]] + [pa.array(columns[-3], pa.int32())] + [pa.array(c, pa.list_(pa.float32())) for c in columns[-2:]],
            names=[*COUNTS, "script", "classes", "common"],
        )

    return docs.withColumn(name, measure(utf8(text_col)))


def base_failed(m: str = "measured") -> Column:
    """Under 20 words, or over 30 % of them in repeated windows."""
    return (F.col(f"{m}.n_words") < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * F.col(f"{m}.n_words"))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of `p` from `q`."""
    middle = (p + q) / 2
    part = lambda a: np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)
    return np.sqrt(np.clip((part(p) + part(q + 0 * p)) / 2, 0, 1))


def _with_distances(rows: DataFrame, references: dict[str, tuple], m: str) -> DataFrame:
    """Add class_distance and word_distance from the nearest language; null without references."""

    @F.arrow_udf("class_distance double, word_distance double")
    def distances(classes: pa.Array, common: pa.Array) -> pa.Array:
        near = np.full((2, len(classes)), 2.0)
        c, w = (a.flatten().to_numpy().reshape(len(a), -1).astype(float) for a in (classes, common))
        for of_classes, of_words, *_ in references.values():
            now = np.array([js_distance(c, np.array(of_classes)), js_distance(w, np.array(of_words))])
            near = np.where(now.sum(axis=0) < near.sum(axis=0), now, near)
        return pa.StructArray.from_arrays([pa.array(n, mask=n > 1) for n in near], names=["class_distance", "word_distance"])

    found = distances(f"{m}.classes", f"{m}.common")
    return rows.withColumn(m, F.struct(f"{m}.*", found.alias("distances")))


def _far(m: str) -> Column:
    d = F.col(f"{m}.distances")
    return (d["class_distance"] > MAX_CLASS_DISTANCE) & (d["word_distance"] > MAX_WORD_DISTANCE)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lang, place and total: the summed histograms, one after the other, without zeros."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        both = np.hstack([c.flatten().to_numpy().reshape(len(c), -1) for c in batch.columns[1:]]) if len(langs) else langs
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + both[langs == lang].sum(axis=0, dtype=float)
    for lang, total in sums.items():
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(place), pa.string()), pa.array(place), pa.array(total[place])], names=["lang", "place", "total"])


def fit_references(rows: DataFrame, vocabulary: list[str], lang_col: str = "lang", m: str = "measured") -> dict[str, tuple]:
    """Mean class and word histogram and the script of each language, from all measured rows."""
    usable = rows.where(~base_failed(m) & F.col(lang_col).isNotNull())

    def means(of: DataFrame) -> dict[str, tuple]:
        partial = of.select(F.col(lang_col).cast("string"), f"{m}.classes", f"{m}.common").mapInArrow(_sums, "lang string, place long, total double")
        found: dict[str, np.ndarray] = {}
        for r in partial.groupBy("lang", "place").agg(F.sum("total").alias("total")).collect():  # bins of each language
            found.setdefault(r["lang"], np.zeros(len(_CLASSES) + len(vocabulary) + 1))[r["place"]] = r["total"]
        halves = {lang: np.split(total, [len(_CLASSES)]) for lang, total in found.items()}
        return {lang: tuple((h / max(h.sum(), 1e-9)).tolist() for h in both) for lang, both in halves.items()}

    first = means(usable)
    distance, far = F.col(f"{m}.distances.class_distance"), F.lit(False)
    judged_rows = _with_distances(usable, first, m)
    for r in judged_rows.groupBy(F.col(lang_col).alias("lang")).agg(F.percentile_approx(distance, 0.5).alias("median")).collect():
        far = far | ((F.col(lang_col) == r["lang"]) & (distance > r["median"]))
    scripts = usable.groupBy(F.col(lang_col).alias("lang"), F.col(f"{m}.script").alias("script")).count()
    script = {r["lang"]: r["most"]["script"] for r in scripts.groupBy("lang").agg(F.max(F.struct("count", "script")).alias("most")).collect()}
    return {lang: (*both, script[lang]) for lang, both in means(judged_rows.where(~far)).items()}


def judged(rows: DataFrame, references: dict[str, tuple], lang_col: str = "lang", m: str = "measured") -> DataFrame:
    """Add base_failed and kept to the struct `m` of measured rows."""
    judgeable = (F.col(f"{m}.n_words") >= MIN_WORDS) & F.when(
        F.col(lang_col).isNull(), F.col(f"{m}.script").isin(*{script for *_, script in references.values()})
    ).otherwise(F.col(lang_col).isin(*references))
    with_distances = _with_distances(rows, references, m)
    return with_distances.withColumn(
        m, F.struct(f"{m}.*", base_failed(m).alias("base_failed"), (~base_failed(m) & ~(judgeable & _far(m))).alias("kept"))
    )


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept, class_distance and word_distance."""
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    vocabulary = common_words(named)
    rows = stored(measured(named, vocabulary).drop("text"), "text-statistics")
    verdicts = judged(rows, fit_references(rows, vocabulary))
    return verdicts.select("doc_id", *[f"measured.{c}" for c in [*COUNTS, "base_failed", "kept"]], "measured.distances.*")


def drop_low_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents, whole rows, that the rules keep."""
    of = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    vocabulary = common_words(of)
    references = fit_references(stored(measured(of.select("lang", "text"), vocabulary).drop("text"), "text-statistics"), vocabulary)
    return judged(measured(of, vocabulary), references).where("measured.kept").select("row.*")
