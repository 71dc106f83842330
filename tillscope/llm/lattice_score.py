"""Language-model scores of texts from the lattice of their subwords.

The probability of a word is that of all its segmentations into pieces together:
a forward recursion in log space adds the paths of the lattice, weighted by the
scores that the vocabulary already has. Words of the training documents are known
as wholes, too: they share the probability that is left when new words get the
share that words seen once have in training. A text's probability is the product
over its words and one end mark.

Texts are turned to blocks of word numbers first. Each distinct word of the corpus
is counted and scored once; each block then gets the values of its own distinct
words. A word in every document is thus one row for each block, not one for each
document. Null texts count as empty and hold just the end mark.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.llm.pieces import SPACE, Pieces, pieces
from tillscope.llm.tables import stored, utf8
from tillscope.llm.words import parts

_END = b""


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def marginal(word: str, vocabulary: Pieces) -> float:
    """Log10 of the sum of the probabilities of all segmentations of a word and the space before it."""
    text, scores, longest = SPACE + word.replace(SPACE, "\0"), vocabulary.scores, vocabulary.longest
    logs = [0.0]
    for end in range(1, len(text) + 1):
        paths = []
        for start in range(max(0, end - longest), end):
            known = scores.get(text[start:end])
            if known:
                paths.append(logs[start] + known[0])
        if not paths:
            paths = [logs[-1] + vocabulary.character(text[end - 1])[0]]
        most = max(paths)
        logs.append(most if len(paths) == 1 else most + math.log10(sum(10 ** (p - most) for p in paths)))
    return logs[-1]


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbers of the block's distinct words, with each word's count in training documents."""
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
            T.StructField("training", T.ArrayType(T.BooleanType())),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("numbers", T.BinaryType()),
            T.StructField("words", T.ArrayType(T.BinaryType())),
            T.StructField("counts", T.ArrayType(T.LongType())),
        ]
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(batches):
            if not len(batch):
                continue
            known, numbers, lengths = _Numbers(), array("i"), []
            for text in batch.column(2):
                before = len(numbers)
                for part in parts(text.as_py()):
                    numbers.extend(map(known.__getitem__, part.lower().split()))
                numbers.append(known[_END])
                lengths.append(len(numbers) - before)
            all_numbers = np.frombuffer(numbers, np.int32)
            training = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), lengths)
            counts = np.bincount(all_numbers[training], minlength=len(known))
            row = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([first + i]),
                    row(batch.column(0)),
                    row(batch.column(1)),
                    row(pa.array(lengths, pa.int64())),
                    pa.array([numbers.tobytes()], pa.binary()),
                    row(pa.array(list(known), pa.binary())),
                    row(pa.array(counts)),
                ],
                names=schema.names,
            )

    return docs.select("doc_id", "training", "text").mapInArrow(number, schema)


def scores(docs: DataFrame, training, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, training, n_tokens, n_known, train_tokens, base_score and score (both log10).

    `training` is a boolean column: the documents to learn from. `base_score` is that
    of whole words only, with half a count added to each and to one unknown word.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), utf8(text_col).alias("text"))
    blocks = stored(_blocks(named), "word-blocks", compression="zstd")

    @F.arrow_udf("double")
    def subword_score(words: pa.Array) -> pa.Array:
        vocabulary = pieces(vocabulary_path)
        return pa.array([marginal(w.as_py().decode(), vocabulary) for w in words], pa.float64())

    counted = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n"))
    words = stored(counted.withColumn("subwords", subword_score("word")), "words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    total, distinct, once = totals
    new = (once + 0.5) / (total + 1)  # probability of a word that is not in the training documents

    places = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("number", "word"))
    values = places.join(words, "word").select("of_block", "number", "n", "subwords")
    schema = T.StructType(
        [T.StructField("doc_id", named.schema["doc_id"].dataType), T.StructField("training", T.BooleanType())]
        + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
        + [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]
    )

    def add_up(block: pa.Table, values: pa.Table) -> pa.Table:
        column = lambda name: block.column(name).combine_chunks()
        lengths = column("lengths").flatten().to_numpy()
        numbers = np.frombuffer(column("numbers")[0].as_buffer(), np.int32)
        order = np.argsort(values.column("number").to_numpy())
        n, subwords = (values.column(c).to_numpy()[order] for c in ("n", "subwords"))
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        with np.errstate(divide="ignore"):
            whole, spelt = np.log(n * (1 - new) / max(total, 1)), subwords * math.log(10) + math.log(new)
        model = np.logaddexp(whole, spelt) / math.log(10)
        by_doc = lambda of_word: np.add.reduceat(of_word[numbers], np.cumsum(lengths) - lengths)
        return pa.Table.from_arrays(
            [
                column("doc_ids").flatten(),
                column("training").flatten(),
                pa.array(lengths),
                pa.array(by_doc((n > 0).astype(np.int64))),
                pa.array(np.full(len(lengths), total, np.int64)),
                pa.array(by_doc(base)),
                pa.array(by_doc(model)),
            ],
            names=schema.names,
        )

    texts = blocks.select("block", "doc_ids", "training", "lengths", "numbers")
    return texts.groupBy("block").cogroup(values.groupBy("of_block")).applyInArrow(add_up, schema)
