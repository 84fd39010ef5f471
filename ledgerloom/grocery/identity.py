"""Entity resolution for products whose name, id or article number changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.session import reliable_checkpoint


def resolve_product_identities(lines_df: DataFrame) -> DataFrame:
    """Group product ids linked transitively by shared names or article numbers; `group_id` is the minimum id.

    Each id is linked only to the minimum id for a name or article number, so a name shared by n ids
    produces n edges rather than n^2.
    """
    name = F.col("product_name")
    article = F.nullif(F.col("article"), F.lit(0))
    match_keys = F.array(
        F.concat(F.lit("name "), name),
        F.concat(F.lit("article "), article.cast("string")),
    )
    products_df = lines_df.filter(F.col("product_id").isNotNull())
    product_keys_df = reliable_checkpoint(
        products_df.select("product_id", F.explode(match_keys).alias("mark")).distinct()
    )

    non_null_keys_df = product_keys_df.filter(F.col("mark").isNotNull())
    min_ids_df = non_null_keys_df.groupBy("mark").agg(F.min("product_id").alias("b"))
    components_df = connected_components(
        null_safe_join(
            non_null_keys_df.withColumnRenamed("product_id", "a"), min_ids_df, ["mark"]
        )
    )
    return (
        product_keys_df.select("product_id")
        .distinct()
        .join(
            components_df.withColumnRenamed("node", "product_id"), "product_id", "left"
        )
        .select(
            "product_id",
            F.coalesce("component", "product_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
