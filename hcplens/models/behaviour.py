"""Behaviour profiles: segments learned from them, and the HCPs most like a High Performer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.labels import is_active
from hcplens.functions.linear import distance
from hcplens.functions.measures import log_scale
from hcplens.models.linear import feature_vector
from hcplens.operators.neighbours import nearest_neighbours
from hcplens.plans.persona.rules import CALL_SCORE, EMAIL_SCORE, HIGH_PERFORMER
from hcplens.plans.persona.scorecard import score_market
from hcplens.plans.sales.features import COMPETITOR_TOTAL, SALES_TOTAL
from hcplens.sources.sinks import write_parquet
from hcplens.sources.tables import read_market, create_small_dataframe
from hcplens.workspace import materialise, new_run_dir

# These features are log-scaled so that a few very large buyers do not dominate the distances.
PROFILE_FEATURES = (
    SALES_TOTAL,
    COMPETITOR_TOTAL,
    EMAIL_SCORE,
    CALL_SCORE,
    "kol_count_24m",
)
NUM_SEGMENTS = 5
NUM_LOOKALIKES = 5

_K_MEANS_PARAMS = {
    "solver": "row",
    "initSteps": NUM_SEGMENTS,
    "tol": 0.01,
    "maxIter": 50,
}
_SCHEMA = "means array<double>, deviations array<double>, centres array<array<double>>"


@dataclass(frozen=True)
class Segmentation:
    """Standardisation parameters for the log-scaled `PROFILE_FEATURES`, and the cluster centres."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def scaling_of(cls, scored: DataFrame) -> Segmentation:
        """Fit the scaling that gives each feature zero mean and unit variance in ``scored``."""
        log_features = [log_scale(feature) for feature in PROFILE_FEATURES]
        means = (F.zeroifnull(F.avg(x)) for x in log_features)
        stddevs = (
            F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0)
            for x in log_features
        )
        return cls(*scored.agg(F.array(*means), F.array(*stddevs)).first())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        """Load a model written by `save`."""
        return cls(*spark.read.schema(_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table, overwriting ``path``."""
        write_parquet(create_small_dataframe(spark, [astuple(self)], _SCHEMA), path)

    def profiles(self, scored: DataFrame) -> DataFrame:
        """Log-scale and standardise the features in ``scored``. Constant features become 0."""
        return scored.withColumns(
            {
                feature: (log_scale(feature) - mean) / stddev if stddev else F.lit(0.0)
                for feature, mean, stddev in zip(
                    PROFILE_FEATURES, self.means, self.deviations
                )
            }
        )

    def distances(self) -> Column:
        """Return an array column of the distances from a profile to each cluster centre."""
        profile = [F.col(feature) for feature in PROFILE_FEATURES]
        return F.array([distance(profile, centre) for centre in self.centres]).cast(
            "array<double>"
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``cluster_no``, the index of each profile's nearest cluster centre."""
        nearest = F.array_position("distances", F.array_min("distances")) - 1
        return (
            profiles.withColumn("distances", self.distances())
            .withColumn("cluster_no", nearest.cast("int"))
            .drop("distances")
        )


def fit_segments(scored: DataFrame, seed: int = 0) -> tuple[Segmentation, DataFrame]:
    """Run k-means on the profiles; return the model and the profiles with their ``cluster_no``.

    The model's centres are the exact means of the final segments.
    """
    model = Segmentation.scaling_of(scored)
    profiles = model.profiles(scored)
    model = replace(model, centres=sorted(_fit_k_means_centres(profiles, seed)))
    assigned = model.assign(profiles)
    means = dict(
        assigned.groupBy("cluster_no")
        .agg(F.array(*map(F.avg, PROFILE_FEATURES)))
        .collect()
    )
    centres = [
        means.get(cluster_no, centre) for cluster_no, centre in enumerate(model.centres)
    ]
    return replace(model, centres=centres), assigned


def _fit_k_means_centres(profiles: DataFrame, seed: int) -> list[list[float]]:
    """Fit centres, treating duplicate profiles (e.g. HCPs with no activity) as one weighted point."""
    distinct_profiles = materialise(profiles.groupBy(*PROFILE_FEATURES).count())
    sample_profiles = distinct_profiles.select(*PROFILE_FEATURES).take(NUM_SEGMENTS + 1)
    if len(sample_profiles) <= NUM_SEGMENTS:
        return [list(profile) for profile in sample_profiles]
    model = KMeans(k=NUM_SEGMENTS, seed=seed, weightCol="count", **_K_MEANS_PARAMS).fit(
        distinct_profiles.select(feature_vector(PROFILE_FEATURES), "count")
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def find_lookalikes(scored: DataFrame, n_neighbours: int = NUM_LOOKALIKES) -> DataFrame:
    """For each High Performer, the ``count`` nearest Active HCPs of other personas."""
    profiles = Segmentation.scaling_of(scored).profiles(scored)
    is_exemplar = F.col("persona") == HIGH_PERFORMER
    exemplars = profiles.filter(is_exemplar)
    candidates = profiles.filter(is_active() & ~is_exemplar)
    nearest = nearest_neighbours(
        exemplars, candidates, "hcp_id", PROFILE_FEATURES, n_neighbours
    )
    return nearest.toDF("exemplar_hcp_id", "neighbour_rank", "hcp_id", "distance")


def behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster HCPs into five segments by behaviour alone, for comparison with the personas.

    Segments are numbered in ascending order of sales. ``distance`` is the distance to the assigned
    cluster centre, which measures how atypical an HCP is of its segment.
    """
    scored = score_market(read_market(spark, data_dir), keep=[COMPETITOR_TOTAL])
    if model_dir:
        model = Segmentation.load(spark, model_dir)
        assigned = model.assign(model.profiles(scored))
    else:
        model, assigned = fit_segments(scored)
        model.save(
            spark, f"{output_dir or new_run_dir(spark, 'behaviour_clusters')}/model"
        )
    centre_distance = F.get(model.distances(), "cluster_no")
    return assigned.select(
        "hcp_id", "persona", "cluster_no", centre_distance.alias("distance")
    )


def lookalike_hcps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five HCPs most like each High Performer, as the likeliest to become one."""
    return find_lookalikes(
        score_market(read_market(spark, data_dir), [COMPETITOR_TOTAL, "status"])
    )
