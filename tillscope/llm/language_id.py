"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams (one to three letters), weighted by TF-IDF
and of length one. Document frequencies come from all training documents. The
vectors of a bounded sample of each language are clustered, and each cluster's
centroid keeps the least cosine that most of its members have. A text gets the
language of the nearest centroid by cosine; it is marked as rejected when it is
further from it than nearly all training texts were.

Null texts and texts without a letter are `und` with score 0.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import utf8
from tillscope.llm.words import parts

BINS = 4096
SAMPLE = 1000  # training documents of each language that are clustered
CENTROIDS = 4  # for each language
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def grams(text: bytes) -> np.ndarray:
    """Number of n-grams of one to three bytes in each bin; A-Z are lower-cased, and what is no letter is a space."""
    counts = np.zeros(BINS, np.int64)
    for part in parts(text):
        b = np.frombuffer((b" " + part.lower().translate(_TO_SPACE) + b" "), np.uint8).astype(np.uint32)
        code = b
        for following in (b[1:], b[2:], None):
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=BINS)
            if following is not None:
                code = code[: len(following)] * np.uint32(257) + following + np.uint32(1)
    return counts


def _vector(text: bytes, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(grams(text)) * idf
    return (weighted / max(np.linalg.norm(weighted), 1e-9)).astype(np.float32)


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    def count(batches):
        seen = np.zeros(BINS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += grams(text.as_py()) > 0
        yield pa.RecordBatch.from_arrays([pa.array(range(BINS), pa.int32()), pa.array(seen)], names=["bin", "docs"])

    found = texts.mapInArrow(count, "bin int, docs long").groupBy("bin").agg(F.sum("docs").alias("docs")).collect()
    docs = np.zeros(BINS)
    docs[[r["bin"] for r in found]] = [r["docs"] for r in found]
    return np.log((1 + docs.max()) / (1 + docs)) + 0.1


def cluster(vectors: np.ndarray, k: int, steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means, and the cosine that 99 % of each one's members reach."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):  # start from vectors far from each other
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centroids.T
    nearest, best = cosines.argmax(axis=1), cosines.max(axis=1)
    return centroids, np.array([np.quantile(best[nearest == i], 0.01) if (nearest == i).any() else 1.0 for i in range(len(centroids))])


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict:
    """The model: inverse document frequencies, and language, centroid and least cosine of each cluster."""
    named = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.xxhash64(F.col(id_col)).alias("key"), F.col(lang_col).cast("string").alias("lang"), utf8(text_col).alias("text")
    )
    idf = _inverse_frequencies(named.select("text"))
    sizes = named.groupBy("lang").agg(F.count("*").alias("docs"))
    # A row for each language, of which the model holds centroids anyway; texts aren't shuffled.
    sampled = named.join(F.broadcast(sizes), "lang").where(F.pmod("key", F.lit(1 << 30)) < F.lit(SAMPLE << 30) / F.col("docs"))

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([_vector(t.as_py(), idf).tobytes() for t in texts], pa.binary())

    def clusters(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.frombuffer(v, np.float32) for v in rows.sort_values("key")["vector"]])
        centroids, least = cluster(x, CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centroids], "least": least})

    # About SAMPLE vectors for each language.
    found = sampled.select("lang", "key", vectors("text").alias("vector")).groupBy("lang").applyInPandas(clusters, "lang string, centroid binary, least double")
    found = sorted(found.collect())
    return {
        "idf": idf,
        "langs": [r["lang"] for r in found],
        "centroids": np.array([np.frombuffer(r["centroid"], np.float32) for r in found]).reshape(-1, BINS),
        "least": np.array([r["least"] for r in found]),
    }


def predict(docs: DataFrame, model: dict, text_col: str = "text", name: str = "language") -> DataFrame:
    """Add the column `name`: a struct of lang_pred, score (the cosine) and rejected."""

    def of_text(text: bytes) -> tuple[str, float, bool]:
        if not len(model["langs"]) or not any(any(map(str.isalpha, part.decode())) for part in parts(text)):
            return "und", 0.0, True
        cosines = model["centroids"] @ _vector(text, model["idf"])
        best = int(cosines.argmax())
        return model["langs"][best], float(min(1, max(0, cosines[best]))), bool(cosines[best] < model["least"][best])

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def language(texts: pa.Array) -> pa.Array:
        columns = list(zip(*[of_text(t.as_py()) for t in texts])) or [[], [], []]
        types = [pa.string(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang_pred", "score", "rejected"])

    return docs.withColumn(name, language(utf8(text_col)))
