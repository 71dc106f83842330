"""Centroid clusters, spelling variants and byte-pair ids against plain versions, on rows made here."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pytest
from tokenizers import Tokenizer

from tillscope.llm import byte_pairs, centroid_clusters, spelling_variants
from tillscope.llm.queries import packing_tokenizer

LOWER = {c: c + 32 for c in range(65, 91)}


def _clusters(rows: list, k: int, rounds: int) -> list:
    """Plain k-means over Python integers."""
    bound = lambda x: max(-(2**27), min(2**27, math.floor(1024 * x))) if abs(x) < 1e300 else math.copysign(2**27, x)
    fit = [(i, [int(bound(x)) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in fit)[:k]]

    def nearest(v: list) -> tuple:
        distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, v in fit:
            members[nearest(v)[0]].append(v)
        for c, vectors in members.items():
            centroids[c] = [sum(x) // len(vectors) for x in zip(*vectors)]
    found = [(i, *nearest(v)) for i, v in fit]
    inertia = collections.Counter()
    for _, c, d in found:
        inertia[c] += d
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, c, d, inertia[c], inertia.total(), digest(c)) for i, c, d in found)


def test_clusters_equal_plain_ones(spark):
    r = random.Random(1)
    rows = [(i, [r.gauss(i % 5, 1) for _ in range(4)]) for i in range(300)]
    odd = [None, [], [1.0], [math.nan] * 4, [1.0, None, 1.0, 1.0], [math.inf] * 4, [1e305, -1e305, 0.0, 0.0], [0.0] * 4, [0.0] * 4]
    rows += [rows[3], rows[3], *((1000 + i, v) for i, v in enumerate(odd))]
    df = spark.createDataFrame([(*row, 0, "x") for row in rows], "vec_id long, embedding array<double>, cluster int, v string").repartition(3)
    found = centroid_clusters.clusters(df, dimensions=4, clusters=3, rounds=4)
    assert sorted(map(tuple, found.collect())) == _clusters(rows, 3, 4)


def test_clusters_of_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroid_clusters.clusters(spark.createDataFrame([], schema), dimensions=2).count() == 0
    few = spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 4.0])], schema)
    assert sorted(r["distance"] for r in centroid_clusters.clusters(few, dimensions=2).collect()) == [0, 0]


def _near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _variants(texts: list) -> list:
    """Every word compared with every other."""
    uses = collections.Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    uses = {w: n for w, n in uses.items() if n >= 2}
    near = {w: [v for v in uses if _near(w, v)] for w in uses}
    best = {w: min(others, key=lambda v: (-uses[v], v), default=None) for w, others in near.items()}
    form = {w: b if b and uses[b] >= 10 * uses[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), uses.get(form[w])) for w, n in uses.items())


@pytest.mark.parametrize("crowded", [2000, 3])
def test_variants_equal_plain_comparison(spark, monkeypatch, crowded):
    """Also where so few words may share a half that most halves are cut further."""
    monkeypatch.setattr(spelling_variants, "_CROWDED", crowded)
    r = random.Random(5)
    words = ["x" * n for n in (5000, 5001, 5000, 5001)]
    for _ in range(50):
        word = "".join(r.choices("abÉ", k=r.randint(6, 10)))
        words += [word] * r.choice([2, 30, 500])
        for _ in range(6):
            i = r.randrange(len(word))
            words += [word[:i] + r.choice(["", r.choice("abÉX")]) + word[i + r.randint(0, 1) :]] * r.choice([1, 2, 3, 40])
    r.shuffle(words)
    texts = [" ".join(words[i::20]) for i in range(20)] + [None, "", "1 2"]
    found = spelling_variants.spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string"))
    assert sorted(map(tuple, found.collect())) == _variants(texts)


def test_no_texts_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def _odd_texts() -> list:
    r = random.Random(1)
    letters = "aqzjxéΣςİ̇ßñ \t\n\x1c 　<|>end'ts1²½漢字́ﬁKǅ\U0001f600"
    made = ["".join(r.choices(letters, k=r.randint(0, 40))) for _ in range(3000)]
    made += [f"{a}<|endoftext|>{b}" for a, b in zip(made[:200], made[200:])]
    return [None, "", "a" * 70_000, " ".join(made) * 20, *made]


def test_byte_pair_ids_are_the_librarys(spark):
    path = packing_tokenizer()
    library = Tokenizer.from_file(path)
    texts = _odd_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    found = byte_pairs.decoded(byte_pairs.encoded(rows, path), path).select("doc_id", "ids", "decoded").collect()
    assert len(found) == len(texts)
    for doc_id, ids, decoded in found:
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.encoded(rows.limit(0), path).count() == 0


def test_words_are_cut_only_where_no_token_reaches():
    pairs = byte_pairs.byte_pairs(packing_tokenizer())
    assert pairs.fragments("hello") == ["hello"]
    assert pairs.fragments("jazzqjam") == ["jazz", "q", "jam"]
