"""Peer groups of owners with a similar spending mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.bank.rules import filter_debits
from ledgerloom.conventions import HOME_CURRENCY
from ledgerloom.functions.numbers import to_micro_units, safe_divide
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.operators.scans import PrefixScan
from ledgerloom.session import reliable_checkpoint

_MAX_ITERATIONS = 100
_MAX_FIT_ATTEMPTS = 10


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An MLlib vector. SQL has no constructor for one, but can read it from JSON."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def _build_spending_profiles(operations: DataFrame) -> DataFrame:
    """Each account's `top_category`, and the `shares` of its rouble spending in the categories it uses, by `slot`.

    `profile` holds them as a sparse vector, so the number of categories is not limited.
    """
    paid = filter_debits(operations).filter(F.col("payment_currency") == HOME_CURRENCY)
    spending = reliable_checkpoint(
        paid.groupBy("account_id", "category").agg(
            to_micro_units(F.sum("amount")).alias("spent")
        )
    )
    slots = (
        PrefixScan.over(spending.select("category").distinct(), [], ["category"])
        .sums(slot=F.lit(1))
        .result()
    )

    accounts = (
        null_safe_join(spending, slots, ["category"])
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "spent"))).alias("uses"),
            F.sum("spent").alias("total"),
            F.min(F.struct(-F.col("spent"), "category"))["category"].alias(
                "top_category"
            ),
        )
    )

    def share(use: Column) -> Column:
        return F.struct(
            (use["slot"] - 1).alias("slot"),
            safe_divide(use["spent"], F.col("total")).alias("share"),
        )

    shared = accounts.select(
        "account_id", "top_category", F.transform("uses", share).alias("shares")
    )
    return shared.withColumn(
        "profile",
        _sparse_vector(slots.count(), F.col("shares.slot"), F.col("shares.share")),
    )


def _fit_kmeans(profiles: DataFrame, segments: int) -> KMeansModel:
    """Cluster the distinct profiles, weighted by their owners. A start that leaves a segment empty is retried."""
    distinct = reliable_checkpoint(
        profiles.groupBy("profile").agg(F.count("*").alias("owners"))
    )
    wanted = min(segments, distinct.count())
    k_means = KMeans(
        k=segments,
        featuresCol="profile",
        weightCol="owners",
        predictionCol="segment",
        maxIter=_MAX_ITERATIONS,
        solver="row",
    )
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = k_means.setSeed(seed).fit(distinct)
        if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
            break
    return model


def cluster_accounts_by_spending(operations: DataFrame, segments: int = 5) -> DataFrame:
    """Each account's k-means `segment`, and its distance from the mean profile of that segment."""
    profiles = reliable_checkpoint(_build_spending_profiles(operations))
    if profiles.isEmpty():
        assigned = profiles.withColumn("segment", F.lit(0))
    else:
        assigned = _fit_kmeans(profiles, segments).transform(profiles)

    shares = assigned.select(
        "account_id", "top_category", "segment", F.inline("shares")
    )
    sizes = F.broadcast(assigned.groupBy("segment").count())
    sums = (
        shares.groupBy("segment", "slot")
        .agg(F.sum("share").alias("sum"))
        .join(sizes, "segment")
    )
    centres = reliable_checkpoint(
        sums.selectExpr("segment", "slot", "sum / count as mean")
    )

    # The categories that an account lacks add the rest of the centre's squared length. In decimals, that is exact.
    square = F.sum(F.pow("mean", 2).cast("decimal(28,26)"))
    lengths = F.broadcast(centres.groupBy("segment").agg(square.alias("whole")))
    accounts = null_safe_join(shares, centres, ["segment", "slot"]).groupBy(
        "account_id", "top_category", "segment"
    )
    offsets = accounts.agg(
        F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("own"),
        square.alias("used"),
    )
    distance = F.sqrt(
        F.col("own") + (F.col("whole") - F.col("used")).cast("double")
    ).alias("centre_distance")
    return offsets.join(lengths, "segment").select(
        "account_id", "top_category", "segment", distance
    )
