"""Diet types: clusters of users with similar shares of energy from protein, fat and carbohydrates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.distributed.workspace import materialize
from mealspark.functions.numbers import total

# Maps each share column to its source nutrient column and that nutrient's kilocalories per gram.
ENERGY_SOURCES = {
    "protein_share": ("protein_g", 4),
    "fat_share": ("fat_g", 9),
    "carbs_share": ("carbs_g", 4),
}


def energy_shares(items: DataFrame) -> DataFrame:
    """Compute the three macronutrient energy shares for each user with a positive energy intake."""
    total_energy = sum(F.col(share) for share in ENERGY_SOURCES)
    return (
        items.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *(
                (total(grams) * kcal).alias(share)
                for share, (grams, kcal) in ENERGY_SOURCES.items()
            )
        )
        .filter(total_energy > 0)
        .select(
            "user_id",
            *((F.col(share) / total_energy).alias(share) for share in ENERGY_SOURCES)
        )
    )


def cluster_diets(
    items: DataFrame,
    n_clusters: int = 6,
    max_runs: int = 10,
    max_cost_ratio: float = 0.2,
) -> DataFrame:
    """Cluster users with k-means and return each user's energy shares and ``cluster_id``.

    K-means can converge to a poor local optimum, so it restarts with a new seed until the within-cluster variance is
    at most ``max_cost_ratio`` of the total variance. If no run achieves that, the best of ``max_runs`` is used.
    """
    shares = materialize(energy_shares(items), "energy-shares")
    total_sum_of_squares = shares.agg(
        F.count("*") * sum(F.var_pop(share) for share in ENERGY_SOURCES)
    ).first()[0]
    if not total_sum_of_squares:
        return shares.withColumn("cluster_id", F.lit(0))
    points = shares.withColumn("features", array_to_vector(F.array(*ENERGY_SOURCES)))
    models = []
    for seed in range(max_runs):
        models.append(
            KMeans(k=n_clusters, seed=seed, tol=1e-3, predictionCol="cluster_id").fit(
                points
            )
        )
        if models[-1].summary.trainingCost <= max_cost_ratio * total_sum_of_squares:
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the user count and mean energy shares of each cluster."""
    means = (F.avg(share).alias(share) for share in ENERGY_SOURCES)
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("n_users"), *means)
