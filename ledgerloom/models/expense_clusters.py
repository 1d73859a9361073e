"""Clusters entities with a similar expense mix into peer groups using k-means."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import null_to_zero, to_cents
from ledgerloom.sources.scratch import materialize_and_measure

# Maps each profile column to its expense account code.
PROFILE_ACCOUNTS = {
    "cogs_share": "5001",
    "salaries_share": "5002",
    "rent_share": "5003",
    "marketing_share": "5004",
    "depreciation_share": "5005",
    "interest_share": "5006",
    "misc_share": "5007",
}

_PROFILES_PER_TASK = 100_000


def build_expense_profiles(
    lines: DataFrame, share_accounts: Mapping[str, str] = PROFILE_ACCOUNTS
) -> DataFrame:
    """Compute each account's share of the positive debits across the given accounts, per entity."""
    code = F.col("account_code")
    cents = to_cents("debit")
    shares = [
        (null_to_zero(F.sum(F.when(code == account, cents))) / F.sum(cents)).alias(name)
        for name, account in share_accounts.items()
    ]
    expenses = lines.filter(code.isin(*share_accounts.values()) & (F.col("debit") > 0))
    return expenses.groupBy("entity_id").agg(*shares)


def cluster_expense_profiles(
    lines: DataFrame,
    num_clusters: int = 6,
    share_accounts: Mapping[str, str] = PROFILE_ACCOUNTS,
) -> DataFrame:
    """Return expense profiles with a zero-based ``cluster_id``, weighting all entities equally."""
    profile = F.struct(*share_accounts)
    profiles, (profile_count, has_variation) = materialize_and_measure(
        build_expense_profiles(lines, share_accounts),
        "profiles",
        [F.count("*"), F.min(profile) < F.max(profile)],
    )
    if not has_variation:
        return profiles.select(
            "entity_id", F.lit(0).alias("cluster_id"), *share_accounts
        )
    features = profiles.withColumn(
        "features", array_to_vector(F.array(*share_accounts))
    )
    # K-means samples initial centers per partition, so the layout must depend only on the data.
    num_partitions = profile_count // _PROFILES_PER_TASK + 1
    training = features.repartition(num_partitions, "entity_id").sortWithinPartitions(
        "entity_id"
    )
    model = KMeans(k=num_clusters, seed=1, tol=1e-3, predictionCol="cluster_id").fit(
        training
    )
    return model.transform(features).select("entity_id", "cluster_id", *share_accounts)
