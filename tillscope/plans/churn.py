"""Churn: labels, a logistic score per customer, forward-looking snapshot
models, rule baselines, bootstrap intervals and threshold sensitivity.

Two framings, as the business asks both questions:

* snapshot: a customer is churned when its last order is more than 90 days
  before the latest order; a logistic model on frequency and monetary value
  scores every customer (seeded, stratified 80/20 split);
* forward: features at a snapshot date, label = no order in the next 90 days;
  models trained at one snapshot are tested at a later one.

Models are Spark ML estimators. Rank metrics are exact and distributed
(`tillscope.operators.classification`); resamples are drawn over
(score, label) counts, so they cost the same for ten thousand or a hundred
million customers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import date_literal
from tillscope.operators.bootstrap import resamples
from tillscope.operators.classification import (
    auc_from_counts,
    average_precision_from_counts,
    brier_score,
    score_counts,
    top_share_metrics,
)
from tillscope.operators.ranking import exact_quantiles, running_totals
from tillscope.operators.scan import in_order, numbered, running_sums
from tillscope.plans.business import top_k
from tillscope.plans.cleaning import ValidationError
from tillscope.plans.reporting import MONEY, build_rfm, latest_order_date, order_summary_table, rfm_layer
from tillscope.plans.segmentation import CORE, CHURNED, segments_table
from tillscope.plans.workspace import Workspace

CHURN_DAYS = 90
HORIZON_DAYS = 90
SEED = 42
TEST_SHARE = 0.2
TOP_SHARE = 0.2
SNAPSHOT_OFFSETS = {"train": 182, "test": 90}
THRESHOLDS = [60, 75, 90, 120, 150, 180]
REACTIVATION_OFFSETS = [182, 274, 365, 455]
ALL_FEATURES = ["recency", "frequency", "monetary_log", "tenure", "orders_last_90d", "avg_gap"]
SMALL_FEATURES = ["frequency", "monetary_log"]


def rule_columns() -> dict:
    """Rule scores, higher meaning more likely churned: days since last order, and fewer orders."""
    return {"recency": F.col("recency").cast("double"), "fewer_orders": -F.col("frequency").cast("double")}


# ---------------------------------------------------------------- snapshot framing


def stratified_test_flag(df: DataFrame, label: str, id_col: str, share: float, seed: int) -> DataFrame:
    """Seeded split: per label value, the round(share * n) rows with the smallest id hash are test rows."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    keyed = df.withColumn("_h", F.xxhash64(F.col(id_col), F.lit(seed)))
    ranked = running_totals(keyed, ["_h", id_col], group_cols=[label], through="_pos")
    quota = F.lit(0)
    for value, n in sizes.items():
        quota = F.when(F.col(label) == value, F.lit(int(round(share * n)))).otherwise(quota)
    return ranked.withColumn("in_test", (F.col("_pos") <= quota).cast("int")).drop("_h", "_pos", "cum_before")


def _scaled_features(df: DataFrame, cols: Sequence[str], stats_from: DataFrame) -> DataFrame:
    """Standardise `cols` with mean and population standard deviation of `stats_from`."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}_mu"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_sd")]
    s = stats_from.agg(*aggs).first()
    scaled = []
    for c in cols:
        sd = s[f"{c}_sd"] or 1.0
        scaled.append(((F.col(c).cast("double") - F.lit(s[f"{c}_mu"])) / F.lit(sd)).alias(f"_z_{c}"))
    out = df.select("*", *scaled)
    return VectorAssembler(inputCols=[f"_z_{c}" for c in cols], outputCol="features").transform(out)


def build_churn_scores(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Scored segment table and a report of the logistic model on the test split."""
    seg = segments_table(ws).withColumn("churned", (F.col("recency") > CHURN_DAYS).cast("int"))
    split = stratified_test_flag(seg, "churned", "customer_id", TEST_SHARE, SEED).cache()
    train = split.where(F.col("in_test") == 0)
    n_train = train.count()
    feats = _scaled_features(split, ["frequency", "monetary"], train)
    model = LogisticRegression(
        featuresCol="features",
        labelCol="churned",
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    ).fit(feats.where(F.col("in_test") == 0))
    scored = model.transform(feats).withColumn("churn_probability", vector_to_array("probability")[1])
    out = scored.select(
        "customer_id", "recency", "frequency", "monetary", "cluster", "segment", "churned", "in_test", "churn_probability"
    )
    test = scored.where(F.col("in_test") == 1).select(F.col("churned").alias("y"), F.col("prediction").cast("int").alias("p"))
    c = test.agg(
        *[
            F.sum(((F.col("y") == a) & (F.col("p") == b)).cast("long")).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    ).first()
    rows = [("confusion", f"actual {a} predicted {b}", float(c[f"c{a}{b}"] or 0)) for a in (0, 1) for b in (0, 1)]
    total = sum(float(c[f"c{a}{b}"] or 0) for a in (0, 1) for b in (0, 1))
    rows.append(("accuracy", "all", (float(c.c00 or 0) + float(c.c11 or 0)) / total if total else None))
    for cls in (0, 1):
        tp = float(c[f"c{cls}{cls}"] or 0)
        predicted = float((c[f"c0{cls}"] or 0) + (c[f"c1{cls}"] or 0))
        actual = float((c[f"c{cls}0"] or 0) + (c[f"c{cls}1"] or 0))
        precision = tp / predicted if predicted else None
        recall = tp / actual if actual else None
        f1 = 2 * precision * recall / (precision + recall) if precision and recall else None
        rows += [("precision", str(cls), precision), ("recall", str(cls), recall), ("f1", str(cls), f1)]
    for name, coef in zip(["frequency", "monetary"], model.coefficients.toArray()):
        rows.append(("coefficient", name, float(coef)))
    rows.append(("intercept", "model", float(model.intercept)))
    report = ws.spark.createDataFrame(rows, "metric string, item string, value double")
    return out, report


def churn_scores_table(ws: Workspace) -> DataFrame:
    built: dict[str, DataFrame] = {}

    def scores() -> DataFrame:
        out, report = build_churn_scores(ws)
        built["report"] = report
        return out

    table = ws.table("customer_segments_churn", scores)
    if "report" in built:
        ws.table("churn_model_report", lambda: built["report"], refresh=True)
        missing = table.where(F.col("churn_probability").isNull()).count()
        if missing:
            raise ValidationError(f"{missing} customers have no churn probability")
    return table


def churn_logistic_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment, churn label and probability of every customer, published as customer_segments."""
    ws = Workspace(spark, source_dir)
    scores = churn_scores_table(ws)
    ws.publish(customer_segments="customer_segments_churn")
    return scores


def rank_curve(ws: Workspace, scores: DataFrame, group: str) -> DataFrame:
    """ROC points and AUC of scores (group, score, churned), higher meaning more likely churned.

    One row per group and distinct score: threshold, true_positive_rate, false_positive_rate
    (shares of the churned and of the others with that score or more) and auc. One scan from
    the highest score down carries both counts.
    """
    counts = score_counts(scores, "score", "churned", [group])
    placed = ws.table(f"placed_scores_by_{group}", lambda: in_order(counts, [group, F.col("score").desc()]), refresh=True)
    points = running_sums(placed, {"pos_from": "pos", "neg_from": "neg"}, [group])
    totals = points.groupBy(group).agg(
        F.sum("pos").alias("all_pos"),
        F.sum("neg").alias("all_neg"),
        # Pairs in which the churned customer has the lower score; equal scores count half.
        F.sum(F.col("pos") * (F.col("neg_from") - F.col("neg") / 2)).alias("lost"),
    )
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return points.join(totals, group).select(
        group,
        F.col("score").alias("threshold"),
        share("pos_from", "all_pos").alias("true_positive_rate"),
        share("neg_from", "all_neg").alias("false_positive_rate"),
        F.when((F.col("all_pos") > 0) & (F.col("all_neg") > 0), 1 - F.col("lost") / F.col("all_pos") / F.col("all_neg")).alias("auc"),
    )


def churn_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC curve and AUC of the logistic churn score on its test customers, beside the rule that fewer orders mean churn."""
    ws = Workspace(spark, source_dir)
    test = churn_scores_table(ws).where(F.col("in_test") == 1)
    score = lambda name, value: test.select(F.lit(name).alias("score_name"), value.cast("double").alias("score"), "churned")
    return rank_curve(ws, score("model", F.col("churn_probability")).unionByName(score("fewer_orders", -F.col("frequency"))), "score_name")


def churn_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion matrix, accuracy, per-class precision/recall/F1 and coefficients of the logistic score."""
    ws = Workspace(spark, source_dir)
    churn_scores_table(ws)
    return ws.spark.read.parquet(ws.path("churn_model_report"))


def churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and overall: customers, churned, churn rate, revenue at risk, shares, mean probability."""
    ws = Workspace(spark, source_dir)
    s = churn_scores_table(ws)
    totals = s.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("monetary").cast("double")).alias("m")).first()
    per = s.rollup("segment").agg(
        F.grouping("segment").alias("_all"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("churned").cast("bigint").alias("churned"),
        F.sum(F.when(F.col("churned") == 1, F.col("monetary"))).cast(MONEY).alias("revenue_at_risk"),
        F.sum(F.col("monetary").cast("double")).alias("_m"),
        F.avg("churn_probability").alias("avg_churn_probability"),
    )
    return per.select(
        F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col("segment")).alias("segment"),
        "customers",
        "churned",
        (F.col("churned") / F.col("customers")).alias("churn_rate"),
        F.coalesce("revenue_at_risk", F.lit(0).cast(MONEY)).alias("revenue_at_risk"),
        (F.col("customers") / F.lit(totals.n)).alias("pct_customers"),
        (F.col("_m") / F.lit(totals.m)).alias("pct_revenue"),
        "avg_churn_probability",
    )


def top_churned_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 churned customers with the highest monetary value (ties by customer_id)."""
    ws = Workspace(spark, source_dir)
    churned = rfm_layer(ws).where(F.col("recency") > CHURN_DAYS)
    return top_k(churned, [F.col("monetary").desc(), F.col("customer_id").asc()], 20).select(
        "rank_no", "customer_id", "recency", "frequency", "monetary"
    )


def winback_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and spend of the four win-back groups."""
    ws = Workspace(spark, source_dir)
    s = churn_scores_table(ws)

    def group(name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(
            F.lit(name).alias("target_group"),
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("monetary"), F.lit(0)).cast(MONEY).alias("spend"),
        )

    top100 = (
        s.where((F.col("churned") == 1) & (F.col("segment") == CORE))
        .orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
        .limit(100)
    )
    return (
        group("lapsed_91_180", s.where(F.col("recency").between(91, 180)))
        .unionByName(group("active_high_risk", s.where((F.col("churned") == 0) & (F.col("churn_probability") >= 0.5))))
        .unionByName(group("winback_top100", top100))
        .unionByName(group("lost_high_value", s.where((F.col("segment") == CHURNED) & (F.col("monetary") > 1000))))
    )


def recency_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency recomputed from orders against the stored segment table."""
    ws = Workspace(spark, source_dir)
    fresh = build_rfm(order_summary_table(ws), latest_order_date(ws)).select("customer_id", F.col("recency").alias("r1"))
    stored = segments_table(ws).select("customer_id", F.col("recency").alias("r2"))
    both = fresh.join(stored, on="customer_id", how="full_outer")
    return both.agg(
        F.sum((F.col("r1").isNotNull() & F.col("r2").isNotNull()).cast("long")).alias("customers"),
        F.coalesce(F.max(F.abs(F.col("r1") - F.col("r2"))), F.lit(0)).cast("int").alias("max_abs_difference"),
        F.sum((F.col("r1").isNull() | F.col("r2").isNull()).cast("long")).alias("missing"),
    )


# ---------------------------------------------------------------- forward framing


def identified_orders(ws: Workspace) -> DataFrame:
    return order_summary_table(ws).where(F.col("customer_id").isNotNull())


def latest_identified_order(ws: Workspace) -> dt.date:
    return ws.value("latest_identified_order", lambda: identified_orders(ws).agg(F.max("order_date")).first()[0])


def snapshot_features(orders: DataFrame, snapshots: dict[str, dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per (snapshot, customer with an order on or before it): past features and the next-`horizon`-days label."""
    snaps = F.array(
        *[F.struct(F.lit(name).alias("snapshot"), date_literal(d).alias("snapshot_date")) for name, d in snapshots.items()]
    )
    o = orders.select("customer_id", "order_date", F.col("order_revenue").cast("double").alias("rev")).withColumn(
        "s", F.explode(snaps)
    )
    snap = F.col("s.snapshot_date")
    past = F.col("order_date") <= snap
    future = (F.col("order_date") > snap) & (F.col("order_date") <= F.date_add(snap, horizon))
    agg = o.groupBy(F.col("s.snapshot").alias("snapshot"), snap.alias("snapshot_date"), "customer_id").agg(
        F.max(F.when(past, F.col("order_date"))).alias("_last"),
        F.min(F.when(past, F.col("order_date"))).alias("_first"),
        F.sum(past.cast("long")).alias("frequency"),
        F.coalesce(F.sum(F.when(past, F.col("rev"))), F.lit(0.0)).alias("monetary"),
        F.sum((past & (F.col("order_date") > F.date_sub(snap, 90))).cast("long")).alias("orders_last_90d"),
        F.max(future.cast("int")).alias("_returns"),
    )
    agg = agg.where(F.col("frequency") > 0)
    tenure = F.datediff("snapshot_date", "_first")
    return agg.select(
        "snapshot",
        "snapshot_date",
        "customer_id",
        F.datediff("snapshot_date", "_last").cast("int").alias("recency"),
        "frequency",
        "monetary",
        tenure.cast("int").alias("tenure"),
        "orders_last_90d",
        F.when(F.col("frequency") > 1, tenure / (F.col("frequency") - 1)).otherwise(tenure + 1).cast("double").alias("avg_gap"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("monetary_log"),
        (1 - F.col("_returns")).cast("int").alias("churned"),
    )


def features_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        latest = latest_identified_order(ws)
        snaps = {name: latest - dt.timedelta(days=off) for name, off in SNAPSHOT_OFFSETS.items()}
        return snapshot_features(identified_orders(ws), snaps)

    return ws.table("churn_snapshot_features", build)


def churn_snapshot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_table(Workspace(spark, source_dir))


def _rank_metrics(scored: DataFrame, group: str) -> DataFrame:
    """AUC, AP and top-share metrics per `group` of (group, score, churned, customer_id) rows."""
    counts = score_counts(scored, "score", "churned", [group])
    auc = auc_from_counts(counts, [group]).select(group, F.col("auc").alias("test_auc"))
    ap = average_precision_from_counts(counts, [group])
    top = top_share_metrics(scored, "score", "churned", "customer_id", TOP_SHARE, [group])
    return auc.join(ap, on=group).join(top, on=group)


def rule_scores(test: DataFrame) -> DataFrame:
    parts = [test.select(F.lit(name).alias("rule"), "customer_id", "churned", expr.alias("score")) for name, expr in rule_columns().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def churn_rule_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-snapshot AUC, average precision and top-20% metrics of the two rule scores."""
    ws = Workspace(spark, source_dir)
    test = features_table(ws).where(F.col("snapshot") == "test")
    return _rank_metrics(rule_scores(test), "rule").select(
        "rule", "test_auc", "average_precision", "precision_top", "recall_top", "lift_top", "base_rate"
    )


def _estimators(n_train: int) -> dict[str, tuple[object, list[str]]]:
    # Half the sum of squared weights beside the summed log loss, for features scaled by their
    # population deviation; the scaler divides by the sample deviation, a little more.
    penalty = max(n_train - 1, 1) / max(n_train, 1) ** 2

    def logistic(cols: list[str]) -> Pipeline:
        return Pipeline(
            stages=[
                VectorAssembler(inputCols=cols, outputCol="_raw"),
                StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
                LogisticRegression(
                    featuresCol="features", labelCol="churned", regParam=penalty,
                    elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-9,
                ),
            ]
        )

    def trees(estimator) -> Pipeline:
        return Pipeline(stages=[VectorAssembler(inputCols=ALL_FEATURES, outputCol="features"), estimator])

    return {
        "Logistic regression (frequency + monetary)": (logistic(SMALL_FEATURES), SMALL_FEATURES),
        "Logistic regression (all features)": (logistic(ALL_FEATURES), ALL_FEATURES),
        "Random forest": (
            trees(
                RandomForestClassifier(
                    featuresCol="features", labelCol="churned", numTrees=300, minInstancesPerNode=10,
                    featureSubsetStrategy="sqrt", maxDepth=30, seed=SEED,
                )
            ),
            ALL_FEATURES,
        ),
        "Gradient boosting": (
            trees(
                GBTClassifier(
                    featuresCol="features", labelCol="churned", maxIter=150, maxDepth=2, stepSize=0.05, seed=SEED,
                )
            ),
            ALL_FEATURES,
        ),
    }


# Each model of the forward framing, and its column among the scores.
FORWARD_MODELS = {
    "logistic_two": "Logistic regression (frequency + monetary)",
    "logistic_all": "Logistic regression (all features)",
    "forest": "Random forest",
    "boosting": "Gradient boosting",
}


def fit_forward_models(train: DataFrame, folder: str) -> None:
    """Fit every model on a snapshot with known outcomes and save each in a folder of its own."""
    estimators = _estimators(train.count())

    def fit(column: str) -> None:
        estimators[FORWARD_MODELS[column]][0].fit(train).save(f"{folder}/{column}")

    with ThreadPoolExecutor(max_workers=len(FORWARD_MODELS)) as pool:
        list(pool.map(fit, FORWARD_MODELS))


def forward_models(ws: Workspace) -> dict[str, PipelineModel]:
    """The saved models, fitted on the train snapshot the first time."""

    def fit() -> str:
        folder = f"{ws.root}/forward_models/{uuid.uuid4().hex}"
        train = features_table(ws).where(F.col("snapshot") == "train").cache()
        fit_forward_models(train, folder)
        train.unpersist()
        return folder

    folder = ws.value("forward_models", fit)
    return {column: PipelineModel.load(f"{folder}/{column}") for column in FORWARD_MODELS}


def apply_models(models: dict[str, PipelineModel], customers: DataFrame) -> DataFrame:
    """Add each model's churn probability. The customers need features, not outcomes."""
    for column, model in models.items():
        scored = model.transform(customers).withColumn(column, vector_to_array("probability")[1])
        customers = scored.select(*customers.columns, column)
    return customers


def forward_scores(ws: Workspace) -> DataFrame:
    """Churn probabilities at the test snapshot and at the latest order date, whose outcome nobody knows yet."""

    def build() -> DataFrame:
        latest = snapshot_features(identified_orders(ws), {"latest": latest_identified_order(ws)})
        test = features_table(ws).where(F.col("snapshot") == "test")
        customers = test.unionByName(latest.withColumn("churned", F.lit(None).cast("int")))
        scored = apply_models(forward_models(ws), customers)
        return scored.select("snapshot", "snapshot_date", "customer_id", "churned", *FORWARD_MODELS)

    return ws.table("churn_forward_scores", build)


def churn_forward_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return forward_scores(Workspace(spark, source_dir))


TIERS = ["top_core", "lapsed", "at_risk"]


def contacts(segments: DataFrame, probabilities: DataFrame, top: int = 100) -> DataFrame:
    """Customers to win back with tier_no, each in the first tier that fits.

    0: the `top` biggest spenders of the core segment who have lapsed; 1: last order 91 to
    180 days ago; 2: still active but likely to churn.
    """
    lapsed_core = segments.where((F.col("segment") == CORE) & (F.col("recency") > CHURN_DAYS))
    best = lapsed_core.orderBy(F.col("monetary").desc(), "customer_id").limit(top).select("customer_id", F.lit(0).alias("top_tier"))
    customers = segments.join(best, "customer_id", "left").join(probabilities, "customer_id", "left")
    at_risk = (F.col("recency") <= CHURN_DAYS) & (F.col("churn_probability") >= 0.5)
    lapsed = F.col("recency").between(CHURN_DAYS + 1, 2 * CHURN_DAYS)
    return customers.withColumn("tier_no", F.coalesce("top_tier", F.when(lapsed, 1).when(at_risk, 2))).where("tier_no IS NOT NULL")


def contact_list(ws: Workspace, found: DataFrame, held_out: int = 10) -> DataFrame:
    """Rank the contacts by tier and spend, and hold out every `held_out`-th of each tier.

    The draw goes by a hash of the id, so it depends on nothing else and repeats on a rerun.
    The first of a tier in that order is held out, so each tier of two or more has both kinds.
    """
    drawn = ws.table(
        "placed_contacts_by_draw",
        lambda: in_order(found.withColumn("one", F.lit(1)), ["tier_no", F.xxhash64("customer_id", F.lit(SEED)), "customer_id"]),
        refresh=True,
    )
    chosen = running_sums(drawn, {"draw": "one"}, ["tier_no"]).withColumn("is_holdout", (F.col("draw") % held_out == 1).cast("int"))
    placed = ws.table(
        "placed_contacts", lambda: in_order(chosen, ["tier_no", F.col("monetary").desc(), "customer_id"]), refresh=True
    )
    return numbered(placed, "contact_rank").select(
        "customer_id",
        F.element_at(F.array(*map(F.lit, TIERS)), F.col("tier_no") + 1).alias("tier"),
        F.col("contact_rank").cast("int"),
        "segment",
        "recency",
        "monetary",
        "churn_probability",
        "is_holdout",
    )


def winback_contact_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The win-back campaign list: customers by tier and spend, with a group held out to measure the effect."""
    ws = Workspace(spark, source_dir)
    latest = forward_scores(ws).where(F.col("snapshot") == "latest")
    return contact_list(ws, contacts(segments_table(ws), latest.select("customer_id", F.col("logistic_all").alias("churn_probability"))))


def _probability(df: DataFrame) -> DataFrame:
    return df.withColumn("score", vector_to_array("probability")[1])


def _auc_of(fitted, data: DataFrame) -> float | None:
    row = auc_from_counts(score_counts(_probability(fitted.transform(data)), "score", "churned")).first()
    return row.auc if row else None


def model_scores(ws: Workspace, folds: int = 5, parallel_fits: int = 8) -> DataFrame:
    """Test-snapshot probabilities of each model trained at the train snapshot, with CV AUC per model.

    The cross-validation fits are independent Spark jobs, so they are submitted
    concurrently from a small thread pool.
    """

    def build() -> DataFrame:
        feats = features_table(ws)
        train = feats.where(F.col("snapshot") == "train")
        test = feats.where(F.col("snapshot") == "test")
        train = (
            stratified_fold(train, "churned", "customer_id", folds, SEED) if folds > 1 else train.withColumn("_fold", F.lit(0))
        ).cache()
        n_train = train.count()
        estimators = _estimators(n_train)

        def run(task: tuple[str, int]):
            name, fold = task
            fitted = estimators[name][0].fit(train.where(F.col("_fold") != fold))
            return task, _auc_of(fitted, train.where(F.col("_fold") == fold))

        tasks = [(name, f) for name in estimators for f in (range(folds) if folds > 1 else [])]
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            results = dict(pool.map(run, tasks))
        final = {FORWARD_MODELS[column]: model for column, model in forward_models(ws).items()}

        parts, importances = [], []
        for name, (_, cols) in estimators.items():
            aucs = [results[(name, f)] for f in range(folds) if folds > 1 and results.get((name, f)) is not None]
            cv_mean = sum(aucs) / len(aucs) if aucs else None
            cv_sd = (sum((a - cv_mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
            fitted = final[name]
            parts.append(
                _probability(fitted.transform(test)).select(
                    F.lit(name).alias("model"), "customer_id", "churned", "score",
                    F.lit(cv_mean).cast("double").alias("cv_auc"), F.lit(cv_sd).cast("double").alias("cv_auc_sd"),
                )
            )
            if name == "Gradient boosting":
                weights = fitted.stages[-1].featureImportances.toArray()
                importances = [(c, float(w)) for c, w in zip(cols, weights)]
        ws.table(
            "churn_feature_importance",
            lambda: ws.spark.createDataFrame(importances, "feature string, importance double"),
            refresh=True,
        )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return ws.table("churn_model_scores", build)


def stratified_fold(df: DataFrame, label: str, id_col: str, folds: int, seed: int) -> DataFrame:
    """Fold number 0..folds-1 dealt round-robin in hash order within each label value."""
    keyed = df.withColumn("_h", F.xxhash64(F.col(id_col), F.lit(seed + 1)))
    ranked = running_totals(keyed, ["_h", id_col], group_cols=[label], before="_pos0", through="_pos1")
    return ranked.withColumn("_fold", (F.col("_pos0") % folds).cast("int")).drop("_h", "_pos0", "_pos1")


def churn_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models trained at the earlier snapshot, compared with the rules at the later one."""
    ws = Workspace(spark, source_dir)
    scores = model_scores(ws)
    test = features_table(ws).where(F.col("snapshot") == "test")
    rules = rule_scores(test).withColumnRenamed("rule", "model")
    rules = rules.select(
        F.concat(F.lit("Rule: "), F.col("model")).alias("model"), "customer_id", "churned", "score",
        F.lit(None).cast("double").alias("cv_auc"), F.lit(None).cast("double").alias("cv_auc_sd"),
    )
    all_scores = scores.unionByName(rules)
    metrics = _rank_metrics(all_scores, "model")
    cv = all_scores.groupBy("model").agg(F.max("cv_auc").alias("cv_auc"), F.max("cv_auc_sd").alias("cv_auc_sd"))
    brier = brier_score(scores.withColumnRenamed("score", "p"), "p", "churned", ["model"])
    return (
        metrics.join(cv, on="model")
        .join(brier, on="model", how="left")
        .select(
            "model", "cv_auc", "cv_auc_sd", "test_auc", "average_precision", "brier_score",
            "precision_top", "recall_top", "lift_top",
        )
    )


def churn_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature importances of the boosted-tree model, largest first."""
    ws = Workspace(spark, source_dir)
    model_scores(ws)
    return ws.spark.read.parquet(ws.path("churn_feature_importance")).orderBy(F.col("importance").desc(), "feature")


def churn_calibration_bins(spark: SparkSession, source_dir: str, bins: int = 8) -> DataFrame:
    """Eight equal-count bins of test-snapshot probability per model: mean predicted versus observed churn."""
    ws = Workspace(spark, source_dir)
    scores = model_scores(ws)
    edges = exact_quantiles(scores, "score", [i / bins for i in range(1, bins)], ["model"], names=[f"e{i}" for i in range(1, bins)])
    with_edges = scores.join(edges, on="model")
    bin_no = F.lit(0)
    for i in range(1, bins):
        bin_no = bin_no + (F.col(f"e{i}") <= F.col("score")).cast("int")
    return (
        with_edges.withColumn("bin", F.least(bin_no, F.lit(bins - 1)).cast("int"))
        .groupBy("model", "bin")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("score").alias("mean_predicted"),
            F.avg(F.col("churned").cast("double")).alias("observed_rate"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
    )


def churn_auc_interval(spark: SparkSession, source_dir: str, replicates: int = 1000) -> DataFrame:
    """Bootstrap 95% interval of the test AUC of each rule score (one-class resamples skipped)."""
    ws = Workspace(spark, source_dir)
    test = features_table(ws).where(F.col("snapshot") == "test")
    counts = (
        rule_scores(test)
        .groupBy("rule", "score", "churned")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    reps = resamples(counts, ["score", "churned"], "c", replicates, SEED, ["rule"])
    per = score_counts(reps, "score", "churned", ["rule", "replicate"], weight=F.col("weight"))
    # Scores are days or orders, so one replicate has few different ones.
    aucs = auc_from_counts(per, ["rule", "replicate"], buckets=1).where(F.col("auc").isNotNull())
    return exact_quantiles(aucs, "auc", [0.025, 0.975], ["rule"], names=["auc_low", "auc_high"], buckets=1)


def churn_threshold_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned customers, spend at risk and past reactivation rates for thresholds 60 to 180 days."""
    ws = Workspace(spark, source_dir)
    orders = identified_orders(ws)
    latest = latest_identified_order(ws)
    cust = orders.groupBy("customer_id").agg(
        F.datediff(date_literal(latest), F.max("order_date")).alias("recency"),
        F.sum(F.col("order_revenue").cast("double")).alias("spend"),
    )
    totals = cust.agg(F.count(F.lit(1)).alias("n"), F.sum("spend").alias("s")).first()
    at_risk = cust.agg(
        *[F.sum((F.col("recency") > t).cast("long")).alias(f"n{t}") for t in THRESHOLDS],
        *[F.sum(F.when(F.col("recency") > t, F.col("spend")).otherwise(0.0)).alias(f"s{t}") for t in THRESHOLDS],
    ).first()

    snaps = F.array(*[date_literal(latest - dt.timedelta(days=d)) for d in REACTIVATION_OFFSETS])
    o = orders.select("customer_id", "order_date").withColumn("snap", F.explode(snaps))
    per = o.groupBy("snap", "customer_id").agg(
        F.max(F.when(F.col("order_date") <= F.col("snap"), F.col("order_date"))).alias("_last"),
        F.max(
            ((F.col("order_date") > F.col("snap")) & (F.col("order_date") <= F.date_add(F.col("snap"), HORIZON_DAYS))).cast("int")
        ).alias("_back"),
    ).where(F.col("_last").isNotNull())
    gap = F.datediff("snap", "_last")
    rates = per.groupBy("snap").agg(
        *[F.avg(F.when(gap > t, F.col("_back").cast("double"))).alias(f"r{t}") for t in THRESHOLDS]
    ).collect()
    rows = []
    for t in THRESHOLDS:
        rs = [r[f"r{t}"] for r in rates if r[f"r{t}"] is not None]
        mean = sum(rs) / len(rs) if rs else None
        spend = float(at_risk[f"s{t}"] or 0.0)
        rows.append(
            (
                t,
                int(at_risk[f"n{t}"] or 0),
                (at_risk[f"n{t}"] or 0) / totals.n if totals.n else None,
                spend,
                spend / totals.s if totals.s else None,
                mean,
                min(rs) if rs else None,
                max(rs) if rs else None,
                spend * (1 - mean) if mean is not None else None,
            )
        )
    return spark.createDataFrame(
        rows,
        "threshold_days int, churned_customers bigint, share_of_customers double, revenue_at_risk double, "
        "share_of_revenue double, reactivation_rate double, reactivation_min double, reactivation_max double, "
        "at_risk_after_reactivation double",
    )
