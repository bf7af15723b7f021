"""K-means segmentation of students by GPA and credits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.choices import null_to_zero
from rollbook.scratch import materialize
from rollbook.sources.records import Source, open_records
from rollbook.sources.sinks import write_report
from rollbook.students.warehouse import get_registered_rows

_FEATURES = ("gpa", "credits_earned", "transfer_credits")


def student_segments(
    spark: SparkSession,
    source: Source,
    centres: str | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster students into k-means segments by GPA, earned credits and transfer credits.

    Features are standardised, and ``distance`` is measured in those units. The centroids are
    written to the directory ``centres`` in the original feature units.
    """
    students = (
        get_registered_rows(open_records(spark, source))
        .groupBy("student_id")
        .agg(
            F.max("institutional_cumulative_gpa").cast("double"),
            F.max("institutional_cumulative_credits_earned").cast("double"),
            null_to_zero(F.max("transfer_earned_credits")).cast("double"),
        )
        .toDF("student_id", *_FEATURES)
        .dropna()
    )
    students = materialize(students, "students")
    stats = students.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURES)
    ).first()
    scale_params = [
        (name, mean or 0.0, std or 1.0) for name, (mean, std) in zip(_FEATURES, stats)
    ]
    scaled_cols = [(F.col(name) - mean) / std for name, mean, std in scale_params]

    centroids = _fit_centroids(
        students.select(F.array(*scaled_cols).alias("point")), segments, seed
    )
    unscaled_cols = [
        (F.col("centre")[i] * std + mean).alias(name)
        for i, (name, mean, std) in enumerate(scale_params)
    ]
    centroids_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids)).alias("segment", "centre")
    )
    write_report(centroids_df.select("segment", *unscaled_cols), centres)

    distances = [
        F.struct(
            F.sqrt(sum((x - c) * (x - c) for x, c in zip(scaled_cols, centroid))).alias(
                "distance"
            ),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    ]
    nearest = students.select(
        "student_id", F.array_min(F.array(*distances)).alias("nearest")
    )
    return nearest.select("student_id", "nearest.segment", "nearest.distance")


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    if points.isEmpty():
        return [[0.0] * len(_FEATURES)]
    features = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=seed, tol=0.01).fit(features)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
