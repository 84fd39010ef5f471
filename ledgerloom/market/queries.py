"""Named market-data queries. Each reads its input tables from the warehouse at `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.conventions import DEFAULT_TODAY, REPORTING_CURRENCIES
from ledgerloom.market import bonds, fx, prices, worklists
from ledgerloom.storage import read_tables


def _with_currency_suffixes(*names: str) -> list[str]:
    return [
        f"{name}_{currency.lower()}"
        for name in names
        for currency in REPORTING_CURRENCIES
    ]


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange-rate history used for all conversions."""
    return fx.fx_rates(*read_tables(spark, data_dir, "prices"))


def fx_convert_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's price and fee to roubles and dollars at the trade date's closing rate."""
    trades, candles = read_tables(spark, data_dir, "trades", "prices")
    converter = fx.CurrencyConverter.from_prices(candles)
    for target in REPORTING_CURRENCIES:
        amounts = {f"{name}_{target.lower()}": F.col(name) for name in ("price", "fee")}
        trades = converter.on_day(
            trades, F.col("currency"), F.lit(target), F.col("trade_date"), **amounts
        )
    return trades.select(
        "id",
        "account_id",
        "trade_date",
        "currency",
        *_with_currency_suffixes("price", "fee"),
    )


def fx_convert_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each card operation's amount to roubles and dollars at the rate as of the operation time."""
    operations, candles = read_tables(spark, data_dir, "bank_operations", "prices")
    converter = fx.CurrencyConverter.from_prices(candles)
    source = F.col("payment_currency")
    time = F.col("operation_time")
    for target in REPORTING_CURRENCIES:
        amounts = {f"amount_{target.lower()}": F.col("payment_amount")}
        operations = converter.at_time(
            operations, source, F.lit(target), time, **amounts
        )
    return operations.select(
        "account_id", time, "payment_amount", source, *_with_currency_suffixes("amount")
    )


def price_asof(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the last known close per ticker and calendar day."""
    return prices.price_asof(*read_tables(spark, data_dir, "prices"), today)


def price_gaps(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return gaps of three or more weekdays in which a ticker had no positive close."""
    return prices.find_price_gaps(*read_tables(spark, data_dir, "prices"), today)


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily return, 20-day moving average and 20-day volatility per ticker."""
    return prices.price_volatility(*read_tables(spark, data_dir, "prices"))


def scheduled_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traded bonds that have a payment schedule."""
    return bonds.scheduled_bonds(
        *read_tables(spark, data_dir, "trades", "bond_payments")
    )


def coupon_period_asof(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the current coupon period per bond and calendar day."""
    return bonds.get_coupon_period_asof(
        *read_tables(spark, data_dir, "bond_payments"), today
    )


def bond_accrued_interest(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the accrued interest per traded bond and calendar day."""
    return bonds.compute_traded_accrued_interest(
        *read_tables(spark, data_dir, "trades", "bond_payments"), today
    )


def bond_yield_to_maturity(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the yield to maturity as of `today` for traded bonds whose remaining coupons are known."""
    return bonds.compute_yield_to_maturity(
        *read_tables(spark, data_dir, "trades", "prices", "bond_payments"), today
    )


def ticker_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of the price history required for each ticker."""
    return worklists.get_ticker_start_dates(*read_tables(spark, data_dir, "trades"))


def bond_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bonds whose coupon schedules need to be fetched."""
    return worklists.get_bond_tickers(*read_tables(spark, data_dir, "trades"))


def candle_windows(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the request date ranges, at most one year each, that cover all required price history."""
    return worklists.build_candle_windows(ticker_start_dates(spark, data_dir), today)
