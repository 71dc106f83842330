"""RFM segmentation: standardise recency, frequency and monetary value, cluster
with k-means, and name the clusters from their centres.

Spark ML's k-means has no multi-start option, so each fit is repeated over ten
seeds and the run with the lowest within-cluster sum of squares is kept; the
seeded fits run concurrently on the cluster. Cluster names follow the centres
in original units, so they do not depend on how k-means numbers clusters.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.pairwise import silhouettes
from tillscope.operators.ranking import exact_quantiles
from tillscope.plans.reporting import rfm_layer
from tillscope.plans.workspace import Workspace

RFM = ["recency", "frequency", "monetary"]
SEGMENT_K = 4
STARTS = 10
BASE_SEED = 42
K_RANGE = range(2, 11)

WHOLESALE = "Wholesale/B2B"
CHAMPIONS = "Potential Champions"
CHURNED = "Churned/Lost"
CORE = "Core/Average"


def standardised(rfm: DataFrame) -> DataFrame:
    """RFM with a `features` vector scaled to mean 0 and unit standard deviation."""
    base = rfm.select("customer_id", *[F.col(c).cast("double").alias(f"_{c}") for c in RFM], *RFM)
    raw = VectorAssembler(inputCols=[f"_{c}" for c in RFM], outputCol="_raw").transform(base)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(raw)
    return scaler.transform(raw).drop("_raw", *[f"_{c}" for c in RFM])


def best_kmeans(features: DataFrame, k: int, starts: int = STARTS, seed: int = BASE_SEED) -> KMeansModel:
    """Lowest-cost k-means model over `starts` seeded k-means|| initialisations."""

    def fit(s: int) -> KMeansModel:
        return KMeans(k=k, seed=s, maxIter=300, tol=1e-6, featuresCol="features").fit(features)

    with ThreadPoolExecutor(max_workers=min(starts, 4)) as pool:
        models = list(pool.map(fit, [seed + i for i in range(starts)]))
    return min(models, key=lambda m: m.summary.trainingCost)


def name_clusters(assigned: DataFrame) -> dict[int, str]:
    """Segment name per cluster from the cluster means in original units (four clusters)."""
    means = (
        assigned.groupBy("cluster")
        .agg(F.avg(F.col("monetary").cast("double")).alias("m"), F.avg("recency").alias("r"))
        .collect()
    )
    by_money = sorted(means, key=lambda row: (-row.m, row.cluster))
    names = {by_money[0].cluster: WHOLESALE}
    if len(by_money) > 1:
        names[by_money[1].cluster] = CHAMPIONS
    rest = sorted(by_money[2:], key=lambda row: (-row.r, row.cluster))
    if rest:
        names[rest[0].cluster] = CHURNED
    for row in rest[1:]:
        names[row.cluster] = CORE
    return names


def build_segments(rfm: DataFrame) -> DataFrame:
    feats = standardised(rfm).cache()
    model = best_kmeans(feats, SEGMENT_K)
    assigned = model.transform(feats).withColumn("cluster", F.col("prediction").cast("int"))
    names = name_clusters(assigned)
    segment = F.lit(None).cast("string")
    for cluster, name in names.items():
        segment = F.when(F.col("cluster") == cluster, name).otherwise(segment)
    out = assigned.select("customer_id", *RFM, "cluster", segment.alias("segment"))
    return out


def segments_table(ws: Workspace) -> DataFrame:
    """The customer segment table."""
    return ws.table("customer_segments", lambda: build_segments(rfm_layer(ws)))


def rfm_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The segment of every customer, published as customer_segments."""
    ws = Workspace(spark, source_dir)
    segments = segments_table(ws)
    ws.publish("customer_segments")
    return segments


def kmeans_k_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inertia (best of ten starts) and exact Euclidean silhouette for k = 2..10."""
    ws = Workspace(spark, source_dir)
    feats = standardised(rfm_layer(ws)).cache()
    label_cols, inertia = {}, {}
    scored = feats.select("customer_id", "features")
    for k in K_RANGE:
        model = best_kmeans(feats, k)
        inertia[k] = model.summary.trainingCost
        scored = model.transform(scored).withColumnRenamed("prediction", f"label_{k}")
        label_cols[k] = f"label_{k}"
    points = scored.select(
        "customer_id",
        *[vector_to_array("features")[i].alias(f"f{i}") for i in range(len(RFM))],
        *label_cols.values(),
    )
    sil = silhouettes(points, "customer_id", [f"f{i}" for i in range(len(RFM))], label_cols)
    costs = spark.createDataFrame([(k, float(v)) for k, v in inertia.items()], "k int, inertia double")
    return costs.join(sil, on="k", how="left").select("k", "inertia", "silhouette")


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: size, share (%), and mean, median and sample std of R, F and M."""
    ws = Workspace(spark, source_dir)
    seg = segments_table(ws)
    stats = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in RFM],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"{c}_std") for c in RFM],
    )
    for c in RFM:
        med = exact_quantiles(seg, c, [0.5], ["segment"], names=[f"{c}_median"])
        stats = stats.join(med, on="segment", how="left")
    total = seg.count()
    return stats.select(
        "segment",
        "customers",
        (F.col("customers") * 100.0 / F.lit(total)).alias("pct_customers"),
        *[F.col(f"{c}_{s}") for c in RFM for s in ("mean", "median", "std")],
    )


def segment_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: share of customers and of monetary value, and average R, F, M."""
    ws = Workspace(spark, source_dir)
    seg = segments_table(ws)
    totals = seg.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("monetary").cast("double")).alias("m")).first()
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.count(F.lit(1)) / F.lit(totals.n)).alias("pct_customers"),
        F.sum("monetary").cast("decimal(38,4)").alias("revenue"),
        (F.sum(F.col("monetary").cast("double")) / F.lit(totals.m)).alias("pct_revenue"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
    )


def rfm_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of recency, frequency and monetary."""
    ws = Workspace(spark, source_dir)
    rfm = rfm_layer(ws)
    parts = []
    for c in RFM:
        v = F.col(c).cast("double")
        basic = rfm.agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        ).first()
        q = exact_quantiles(rfm, c, [0.25, 0.5, 0.75], names=["p25", "p50", "p75"]).first()
        parts.append((c, basic["count"], basic["mean"], basic["std"], basic["min_value"], q["p25"], q["p50"], q["p75"], basic["max_value"]))
    return spark.createDataFrame(
        parts,
        "measure string, count bigint, mean double, std double, min_value double, p25 double, p50 double, p75 double, max_value double",
    )
