"""Land cover clustering on the spectral bands, as an alternative to the NDVI legend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.spectral import OPACITY_BAND, is_opaque
from tillframe.session import get_parallelism
from tillframe.sources.schemas import BANDS

SPECTRAL_BANDS = tuple(band for band in BANDS if band != OPACITY_BAND)
MAX_PASSES = 40
# Band values are integers, so stop training once every centroid moves by less than one unit.
CONVERGENCE_TOLERANCE = 1.0


def spectral_clusters(pixels: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Run k-means on the opaque pixels that have all five bands and add ``cluster_no`` to each.

    K-means scans its input dozens of times, so pixels with identical band values are first
    aggregated into one weighted row. This changes neither the means nor the squared error.
    """
    valid_pixels = pixels.filter(is_opaque()).dropna(subset=SPECTRAL_BANDS)
    if valid_pixels.isEmpty():
        return valid_pixels.withColumn("cluster_no", F.lit(0))
    # The block solver fails when there are fewer distinct spectra than clusters.
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_PASSES,
        tol=CONVERGENCE_TOLERANCE,
        weightCol="pixel_count",
        solver="row",
    )
    model = kmeans.fit(_distinct_spectra(valid_pixels))

    # Find the nearest centroid with column arithmetic: faster than building a vector per pixel.
    distances = []
    for centroid in model.clusterCenters():
        deltas = [
            F.col(band) - float(value) for band, value in zip(SPECTRAL_BANDS, centroid)
        ]
        distances.append(sum(delta * delta for delta in deltas))
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    with_distances = valid_pixels.withColumn("distances", F.array(*distances))
    return with_distances.withColumn("cluster_no", nearest.cast("int")).drop(
        "distances"
    )


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return the pixel count and mean band values for each cluster."""
    means = [F.avg(band).alias(f"mean_{band}") for band in SPECTRAL_BANDS]
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("pixel_count"), *means
    )


def _distinct_spectra(pixels: DataFrame) -> DataFrame:
    """Count pixels per spectrum, partitioned and sorted by value for deterministic initialisation."""
    return (
        pixels.groupBy(*SPECTRAL_BANDS)
        .agg(F.count("*").alias("pixel_count"))
        .repartition(get_parallelism(pixels.sparkSession), *SPECTRAL_BANDS)
        .sortWithinPartitions(*SPECTRAL_BANDS)
        .select(
            array_to_vector(F.array(*SPECTRAL_BANDS)).alias("features"), "pixel_count"
        )
    )
