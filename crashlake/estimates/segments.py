"""Operator segmentation using k-means clustering."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, log

from crashlake.scratch import pin
from crashlake.warehouse.curation import plausible, read_crashes

FEATURES = ("mean_year", "mean_log_aboard", "fatality_share")


def build_operator_profiles(crashes: DataFrame, min_crashes: int = 5) -> DataFrame:
    """Compute era, aircraft size and fatality rate for operators that have enough crashes with plausible counts."""
    profiles = (
        plausible(crashes)
        .filter(isnotnull("operator"))
        .groupBy("operator")
        .agg(
            count("*").alias("n_crashes"),
            avg("year").alias("mean_year"),
            avg(log("aboard")).alias("mean_log_aboard"),
            (F.sum("fatalities") / F.sum("aboard")).alias("fatality_share"),
        )
    )
    return profiles.filter(col("n_crashes") >= min_crashes).drop("n_crashes")


def with_segment(profiles: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add a ``segment`` column using k-means on the standardised features. Segment ids are ordered by mean year."""
    profiles = pin(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    # Round so that floating-point error in a constant feature is not scaled up to unit variance.
    rounded_features = {f"rounded_{name}": F.round(name, 9) for name in FEATURES}
    dataset = profiles.withColumns(rounded_features)
    stages = [
        VectorAssembler(inputCols=list(rounded_features), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct operators than segments.
        KMeans(k=n_segments, seed=seed, tol=1e-2, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(dataset)
    centroids = [tuple(centroid) for centroid in model.stages[-1].clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(dataset).select(
        *profiles.columns, lit(segment_ids)[col("prediction")].alias("segment")
    )


def operator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators into five peer segments by era, aircraft size and fatality rate."""
    return with_segment(build_operator_profiles(read_crashes(spark, data_dir)))
