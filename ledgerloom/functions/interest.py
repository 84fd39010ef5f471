"""Annualized internal rate of return (XIRR) for dated cash flows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATE = -0.99
MAX_RATE = 10.0
DAYS_PER_YEAR = 365

# Enough iterations to narrow the search interval to less than 1e-12.
_BISECTION_ITERATIONS = 44


def cash_flow(amount: Column, days_until_today: Column) -> Column:
    """Build one element of the array passed to `balancing_rate`. `days_until_today` is negative for future flows."""
    return F.struct(
        (days_until_today / DAYS_PER_YEAR).alias("years"),
        amount.cast("double").alias("amount"),
    )


def balancing_rate(flows: Column) -> Column:
    """Use bisection to find the internal rate of return, at which the net present value (NPV) of `flows` is zero.

    Returns null unless the NPV has opposite signs at `MIN_RATE` and `MAX_RATE`.
    """

    def npv_sign(rate: Column) -> Column:
        def add_present_value(acc: Column, flow: Column) -> Column:
            return acc + flow["amount"] * F.pow(1 + rate, flow["years"])

        return F.signum(F.aggregate(flows, F.lit(0.0), add_present_value))

    def bisect_step(interval: Column, _: Column) -> Column:
        midpoint = interval["low"] + interval["width"] / 2
        low = F.when(npv_sign(midpoint) == interval["sign"], midpoint).otherwise(
            interval["low"]
        )
        return F.struct(
            low.alias("low"),
            (interval["width"] / 2).alias("width"),
            interval["sign"].alias("sign"),
        )

    low_sign = npv_sign(F.lit(MIN_RATE))
    initial_interval = F.struct(
        F.lit(MIN_RATE).alias("low"),
        F.lit(MAX_RATE - MIN_RATE).alias("width"),
        low_sign.alias("sign"),
    )
    iterations = F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS))
    root = F.aggregate(
        iterations,
        initial_interval,
        bisect_step,
        lambda interval: interval["low"] + interval["width"] / 2,
    )
    return F.when(low_sign * npv_sign(F.lit(MAX_RATE)) < 0, root)
