"""Single cases that the corpus operators once got wrong, or could."""

from __future__ import annotations

from tillscope.llm import language_id, secret_scan, surrogates
from tillscope.llm.tables import limit_batches


def test_number_signs_are_no_letters(spark):
    rows = [(i, t, "en") for i, t in enumerate(["the cat and the dog", "a house by the sea", "½ ² ①", "", None, "１２ Ⅷ"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict(docs, language_id.fit(docs)).select("text", "language.lang_pred").collect()
    assert {t: p for t, p in found} == {**dict.fromkeys([r[1] for r in rows[2:]], "und"), rows[0][1]: "en", rows[1][1]: "en"}


def test_an_existing_count_column_stays(spark, tmp_path):
    # An invented address.
    docs = spark.createDataFrame([(1, "mail ann.lee@example.org", 7), (2, "none", 8)], "doc_id long, text string, n_replaced int")
    surrogates.replace_personal_data(docs, "key").write.parquet(str(tmp_path / "replaced"))
    found = spark.read.parquet(str(tmp_path / "replaced")).select("doc_id", "n_replaced", "_n_replaced").collect()
    assert sorted(map(tuple, found)) == [(1, 7, 1), (2, 8, 0)]


def test_long_credentials_teach_no_false_end(spark):
    # Made-up credentials: many share a form of 40 characters, others are far longer.
    short = [f"token={i:04d}" + "ab1" * 12 for i in range(40)]
    long = [f"token={i:04d}" + "xy9" * 200 for i in range(40)]
    learn = lambda texts: secret_scan.fit_formats(secret_scan.scanned(spark.createDataFrame([(t,) for t in texts], "text string")))
    assert learn(short) == learn(short + long)
    assert learn(long) == []


def test_a_limit_of_the_session_stays(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    limit_batches(spark, 1000)
    limit_batches(spark, 2000)
    assert spark.conf.get(setting) == "1000"
    spark.conf.unset(setting)
