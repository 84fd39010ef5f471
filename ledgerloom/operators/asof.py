"""An as-of join, which Spark does not provide natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import union_all
from ledgerloom.operators.scans import PrefixScan


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: str,
    output_col: str,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time, as struct `output_col`.

    With `strict`, exact time matches are excluded. Ties between right rows are broken by the
    highest values in their remaining columns. Null times never match.

    Both sides are unioned and processed in one ordered scan, so the cost is that of a sort,
    regardless of key skew on either side.
    """
    value_cols = [
        column for column in right.columns if column not in (*keys, right_time)
    ]
    right_rows = right.filter(F.col(right_time).isNotNull()).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_is_left"),
        F.struct(right_time, *value_cols).alias("_offer"),
    )
    combined = union_all(
        [left.withColumns({"_time": left_time, "_is_left": F.lit(True)}), right_rows]
    )
    side_order = F.desc("_is_left") if strict else F.asc("_is_left")
    matched = (
        PrefixScan.over(combined, keys, ["_time", side_order])
        .maxima(**{output_col: F.col("_offer")})
        .result()
    )
    return matched.filter("_is_left").select(*left.columns, output_col)
