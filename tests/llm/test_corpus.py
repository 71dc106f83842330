"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillscope.llm import exact_copies, language_id, lattice_score, packing, quality, repeated_text, secret_scan, simhash, subwords, surrogates
from tillscope.llm.queries import packing_tokenizer, subword_vocabulary
from tillscope.llm.suffix_sort import repeated

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, fp string, hash string"
WORDS = {lang: words.split() for lang, words in quality.COMMON_WORDS.items()}


def _prose(seed: int, words: int, lang: str = "en") -> str:
    r = random.Random(seed)
    made = ["".join(r.choices(WORDS[lang], k=2)) for _ in range(words)]
    return " ".join(r.choice([r.choice(WORDS[lang]), w]) for w in made) + "."


@pytest.fixture(scope="module")
def texts() -> list:
    """Null, empty, blank, repeated, odd and long texts."""
    long = _prose(1, 9000)
    passage = _prose(2, 60)
    prose = [_prose(i, 80, lang) for i, lang in enumerate(list(WORDS) * 5)]
    return [None, "", " \n\t ", "a", "one  two", "one two", long, long, long + " end", "é▁ \U0001f600 x", "it's  Über-all!", passage + " one", "two " + passage, "ab" * 300, *prose]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves; one row is repeated, one id is null."""
    langs = [None] * 14 + list(WORDS) * 5
    rows = [(i, t, lang, "s", len(t or ""), "x", "x", "x") for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None, None, None)], SCHEMA).repartition(3).cache()


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def _pairs(docs) -> list:
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_packing_holds_every_id_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing_tokenizer())
    ids = collections.defaultdict(list)
    for i, t in _pairs(docs):
        ids[i].append(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4"))
    windows = packing.packed_windows(docs, packing_tokenizer(), size=256)
    pieces = packing.packed_pieces(windows).collect()
    assert sum(p["length"] for p in pieces) == sum(len(x) for of_id in ids.values() for x in of_id)
    for p in pieces:
        cut = [zlib.crc32(x[p["start"] : p["start"] + p["length"]].tobytes()) for x in ids[p["doc_id"]] if len(x) == p["doc_tokens"]]
        assert p["ids_crc32"] in cut
    sequences = packing.packed_sequences(windows, size=256).orderBy("sequence_id").collect()
    assert [s["length"] for s in sequences[:-1]] == [256] * (len(sequences) - 1)
    assert all(len(s["ids"]) == 4 * s["length"] == 4 * sum(p["length"] for p in s["pieces"]) for s in sequences)


def test_quality_counts_and_verdicts(spark, docs):
    def counts(t):
        w, seen, twice = re.findall(r"[^\x20\x09-\x0D]+", t), set(), 0
        for line in t.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                twice += line in seen
                seen.add(line)
        n = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if n[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), twice, len(again)

    found = quality.quality(docs)
    assert _rows(found.select("doc_id", *quality.COUNTS)) == sorted(((i, *counts(t)) for i, t in _pairs(docs)), key=repr)
    shouted = spark.createDataFrame([(99, _prose(5, 90).upper().replace(" ", "!! "), "en", "s", 1, "", "", "")], SCHEMA)
    kept = {r["doc_id"]: r["kept"] for r in quality.quality(docs.unionAll(shouted)).collect()}
    assert not kept[99] and all(kept[i] for i in range(14, 34))


def test_quality_of_texts_without_a_language_or_a_word_list(spark):
    russian = "и в не на я что он с как это по но они мы она так его за был от дом река город слово время".split()
    prose = lambda seed: " ".join(random.Random(seed).choices(russian, k=90))
    schema = "doc_id long, text string, lang string"
    english = [(i, _prose(i, 90), None) for i in range(6)]
    kept = lambda rows: {r["doc_id"]: r["kept"] for r in quality.quality(spark.createDataFrame(rows, schema)).collect()}
    assert all(kept(english).values())
    labelled = [(i, t, "en") for i, t, _ in english]
    assert kept([*labelled, (10, prose(1), None)])[10]
    shouted = prose(2).upper().replace(" ", "!! #")
    found = kept([*labelled, *[(20 + i, prose(20 + i), "ru") for i in range(8)], (30, shouted, "ru"), (31, shouted, None), (32, prose(3), None)])
    assert [i for i, keep in found.items() if not keep] == [30, 31]


def test_automaton_finds_a_format_that_no_rule_names(spark):
    r = random.Random(4)
    # Credentials made up for this test.
    known = [f"word AKIA{''.join(r.choices('ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', k=16))} word" for _ in range(200)]
    other = "key ASIA" + "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
    rows = spark.createDataFrame(list(enumerate([None, "", "plainword2withdigit", other, *known])), "doc_id long, text string")
    found = {x["doc_id"]: [f["order"] for f in x["found"]] for x in secret_scan.secrets(rows).collect()}
    assert found[0] == found[1] == found[2] == [] and found[3] == [3] and found[4] == [1]
    masked = {x["doc_id"]: x["text"] for x in secret_scan.mask_secrets(rows).collect()}
    assert masked[0] is None and masked[3] == "key [secret]" and masked[2] == "plainword2withdigit"


def test_secret_rules_match_plain_search():
    # Credentials made up for this test.
    text = "é password = 'abcdefABCDEF12' Token:short AKIA" + "A1" * 8 + " " + "0a" * 9
    assert [(f[1], text[f[0] : f[2]]) for f in secret_scan._rule_spans(text)] == [
        (0, "password = 'abcdefABCDEF12"), (1, "AKIA" + "A1" * 8), (2, "0a" * 9)
    ]


def test_lattice_scores(docs):
    found = lattice_score.scores(docs, F.col("doc_id") % 2 == 0, subword_vocabulary())
    words = lambda t: [*re.findall(rb"[^\x20\x09-\x0D]+", t.encode().lower()), None]
    n = collections.Counter(w for i, t in _pairs(docs) if i is not None and i % 2 == 0 for w in words(t))
    total, distinct = sum(n.values()), len(n)
    base = lambda t: sum(math.log10((n[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words(t))
    want = sorted((repr(i), len(words(t)), total, base(t)) for i, t in _pairs(docs))
    got = sorted((repr(r["doc_id"]), r["n_tokens"], r["train_tokens"], r["base_score"]) for r in found.collect())
    assert [x[:3] for x in got] == [x[:3] for x in want]
    assert [x[3] for x in got] == pytest.approx([x[3] for x in want])


def test_marginal_is_the_sum_over_all_segmentations():
    from tillscope.llm.pieces import pieces

    vocabulary = pieces(subword_vocabulary())

    def total(text):
        return 1 if not text else sum(10 ** vocabulary.scores[text[:i]][0] * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in vocabulary.scores)

    assert lattice_score.marginal("therein", vocabulary) == pytest.approx(math.log10(total("▁therein")))


def test_languages_of_held_out_texts(spark):
    rows = [(i, _prose(100 + i, 60, lang), lang) for i, lang in enumerate(list(WORDS) * 30)]
    model = language_id.fit(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    held_out = spark.createDataFrame([*rows[80:], (900, None, "en"), (901, "123 -", "en")], "doc_id long, text string, lang string")
    found = language_id.predict(held_out, model).select("doc_id", "lang", "language.lang_pred").collect()
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}
    assert np.mean([r["lang"] == r["lang_pred"] for r in found if r["doc_id"] < 900]) > 0.9


def test_surrogates_keep_references_and_distinctness(spark):
    # Personal data made up for this test.
    rows = [(1, "Mr Smith (a.b@mail.example) called Mrs Jones."), (2, "Ask a.b@mail.example or c.d@mail.example, г-жа Иванова"), (3, None), (4, ""), (5, "4111 1111 1111 1111 from 10.1.2.3"), (1, "same id 10.1.2.3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_found", F.lit(1))
    new = [r["text"] for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id", "text").collect()]
    assert new[3:5] == [None, ""]
    mail = re.findall(r"[\w.]+@[\w.]+\w", " ".join(filter(None, new)))
    assert len(mail) == 3 and len(set(mail)) == 2 and len({m.split("@")[1] for m in mail}) == 1
    assert new[0].startswith("Mr ") and "Mrs " in new[0] and not re.search("Smith|Jones", new[0])
    assert re.search("г-жа [А-Я][а-я]+рова", new[2])
    card = [int(d) for d in re.sub(r"\D", "", new[5].split(" from ")[0])]
    assert (sum(card[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in card[-2::-2])) % 10 == 0
    assert new[5].split()[-1] == new[1].split()[-1] != "10.1.2.3"


def test_personal_data_is_found_wherever_it_starts(spark):
    # Personal data made up for this test.
    whole = {
        "联系john@example.com": "john@example.com",
        "电话+86 138 0013 8000": "+86 138 0013 8000",
        "Tel.+49 170 1234567": "+49 170 1234567",
        "host-10.0.0.1": "10.0.0.1",
        "to josé.garcia@example.es": "josé.garcia@example.es",
        "call (212) 555-0143.": "(212) 555-0143",
        "212-555-0143": "212-555-0143",
        "Tel.030 12345678": "030 12345678",
        "01.23.45.67.89": "01.23.45.67.89",
        "+1 (843) 555-7672 4": "+1 (843) 555-7672",
        "0049 170 1234567": "0049 170 1234567",
        "card 3782 822463 10005": "3782 822463 10005",
        "卡号4111-1111-1111-1111": "4111-1111-1111-1111",
        "请问Mr Smith": "Mr Smith",
    }
    none = ["01.02.2024 10:30", "05/2023-06/2024", "(12) 1990-1995", "1.2.3.4.5", "7b0c0123-4567-8901-2345-678901234567", "12,300 400 5000"]
    rows = spark.createDataFrame([(t,) for t in [*whole, *none]], "text string")
    found = {r[0]: r[1] for r in rows.select("text", F.regexp_extract_all("text", F.lit(surrogates.ENTITY), F.lit(0))).collect()}
    assert found == {t: [e] for t, e in whole.items()} | {t: [] for t in none}


def test_surrogates_of_one_person_agree(spark):
    # Personal data made up for this test.
    rows = [
        (1, "Mr John Smith came. Mr Smith's son, John Smith, and MR. SMITH; Mr. Smith or Smith. Smithson stays."),
        (2, "+49 170 1234567, +49-170-1234567, 0170 1234567, +49 170 7654321"),
        (3, "4111 1111 1111 1111 4111-1111-1111-1111"),
        (4, "г-н Иванов и г-жа Иванова, к Иванову"),
        (5, "Smith alone is a trade. A.B@mail.example a.b@mail.example"),
    ]
    out = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    new, n = {r["doc_id"]: r["text"] for r in out}, {r["doc_id"]: r["n_replaced"] for r in out}
    given, surname = re.match(r"Mr (\w+) (\w+) came", new[1]).groups()
    assert new[1] == rows[0][1].replace("Smithson", "-").replace("John", given).replace("Smith", surname).replace("SMITH", surname.upper()).replace("-", "Smithson")
    assert n[1] == 7 and not {"John", "Smith"} & {given, surname}
    a, b, c, d = new[2].split(", ")
    assert re.fullmatch(r"\+49 \d{3} \d{7}", a) and b == a.replace(" ", "-") and c == a.replace("+49 ", "0") and d != a != rows[1][1][:15]
    assert new[3][:19] == new[3][20:].replace("-", " ") != rows[2][1][:19]
    stem = re.match(r"г-н (\w+ров) и", new[4])[1]
    assert new[4] == f"г-н {stem} и г-жа {stem}а, к {stem}у"
    assert new[5].startswith("Smith alone") and len(set(new[5].split()[-2:])) == 1


def _without_repeats(texts: list) -> list:
    pairs = [(i, t.encode()) for i, t in texts]
    n = collections.Counter(t[i : i + 200] for _, t in pairs for i in range(len(t) - 199))
    want = []
    for i, t in pairs:
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - 199):
            if n[t[j : j + 200]] > 1:
                gone[j : j + 200] = True
        rest = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest()))
    return sorted(want, key=repr)


def test_repeated_strings(docs):
    assert _rows(repeated_text.without_repeats(docs).drop("kept")) == _without_repeats(_pairs(docs))


def test_a_notice_amid_other_texts_is_not_sorted_in_one_group(spark, monkeypatch):
    most = 1 << 14

    def bounded(text, starts):
        if len(text) > 4 * most:
            raise MemoryError(f"{len(text)} bytes in one group")
        return repeated(text, starts)

    monkeypatch.setattr(repeated_text, "repeated", bounded)
    monkeypatch.setattr(repeated_text, "_GROUP_BYTES", most)
    r = random.Random(8)
    letters = lambda n: "".join(r.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    notice = letters(150)
    rows = [(i, letters(250) + notice + letters(250)) for i in range(400)]
    # Some share more than the notice: text before it, after it, or both.
    rows += [(500 + i, letters(99) + rows[i][1][250 - i : 400 + 2 * i] + letters(99)) for i in range(20, 60, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = _rows(repeated_text.without_repeats(docs).drop("kept"))
    assert found == _without_repeats(rows) and any(n for _, _, n, *_ in found)


def test_suffix_sort_on_few_letters():
    r = random.Random(7)
    base = bytes(r.choices(b"ab", k=260))
    for _ in range(20):
        text = b"".join(r.choice([base[r.randint(0, 30) :], bytes(r.choices(b"ab", k=90))]) for _ in range(6)) + base
        starts = np.arange(len(text) - 199)
        n = collections.Counter(text[i : i + 200] for i in starts)
        assert repeated(text, starts).tolist() == [n[text[i : i + 200]] > 1 for i in starts]


def test_near_duplicates(docs):
    def fingerprint(t):
        w = t.encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {(i, t): fingerprint(t) for i, t in _pairs(docs)}
    group = {f: f for f in prints.values()}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2:
                old, new = group[a], group[b]
                group.update({f: new for f, g in group.items() if g == old})
    least = {g: min((i for (i, _), f in prints.items() if group[f] == g and i is not None), default=None) for g in group.values()}
    want = sorted(((i, f"{prints[i, t]:016x}", least[group[prints[i, t]]]) for i, t in _pairs(docs)), key=repr)
    assert _rows(simhash.near_duplicates(docs)) == want


def test_fingerprints_link_over_few_bits(spark):
    fps = [0, 3, 15, 1 << 63 | 1 << 62, 0x7777 << 20]
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    found = simhash.links(spark.createDataFrame([(f,) for f in signed], "fp long"))
    near = {frozenset((r["a"], r["b"])) for r in found.collect()}
    assert frozenset((0, 3)) in near and not any(signed[4] in pair for pair in near)
    from tillscope.llm.components import components

    assert {r["node"] for r in components(found).collect()} == set(signed[:4])


def test_exact_copies_match_sql(docs):
    documents = docs.where("doc_id IS NOT NULL").toPandas()
    want = duckdb.sql(exact_copies.EXACT_COPIES_SQL).fetchall()
    found = exact_copies.exact_copies(docs.where("doc_id IS NOT NULL"), filter_bits=1 << 16)
    assert _rows(found) == sorted(want, key=repr)


def test_subwords_round_trip(docs):
    coded = subwords.decoded(subwords.encoded(docs, subword_vocabulary(), name="pieces"), subword_vocabulary(), "pieces")
    assert coded.where("decoded <> coalesce(text, '')").count() == 0


def test_stretches_searched_together_get_the_same_ids():
    vocabulary = subwords.pieces(subword_vocabulary())
    made_up = [" the", " thwhingouor", " \u00e9leauxelle", "a", " ", " internationalisation", " \u65e5\u672c", " zz\U0001f600", " qqqqqqq"]
    found = dict(subwords.ShortSearch(vocabulary).ids(made_up))
    assert len(found) >= 6 and " zz\U0001f600" not in found
    for stretch, ids in found.items():
        assert np.frombuffer(ids, np.int32).tolist() == [i for run in subwords.viterbi(stretch, vocabulary) for i in run]


def test_pipeline_stages(spark, docs, small_dir):
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows, stage(spark, rows, small_dir)
        assert rows.columns == before.columns
    kept = [r["doc_id"] for r in rows.collect()]
    assert len(set(kept)) == len(kept) and {6, *range(14, 34)} <= set(kept) and 7 not in kept
    empty = rows.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_copies.exact_copies(none).count() == simhash.near_duplicates(none).count() == 0
    assert repeated_text.without_repeats(none).count() == quality.quality(none).count() == 0
    assert lattice_score.scores(none, F.lit(True), subword_vocabulary()).count() == 0
    assert surrogates.replace_personal_data(none, "key").count() == secret_scan.secrets(none).count() == 0
    assert language_id.predict(docs, language_id.fit(none)).where("language.lang_pred <> 'und'").count() == 0
