"""Filters and exclusion rules that determine which card operations appear in the reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.conventions import FAILED_STATUS, OWN_TRANSFER_GROUP


def is_settled() -> Column:
    """Return a predicate for settled operations. A null status is treated as failed."""
    return F.col("status").isNotNull() & (F.col("status") != FAILED_STATUS)


def filter_debits(operations: DataFrame, *required_cols: str) -> DataFrame:
    """Return settled debits with no nulls in `required_cols`, adding a positive `amount` column."""
    debits = operations.filter(is_settled() & (F.col("payment_amount") < 0))
    valid_debits = reduce(
        lambda df, col_name: df.filter(F.col(col_name).isNotNull()),
        required_cols,
        debits,
    )
    return valid_debits.withColumn("amount", -F.col("payment_amount"))


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Exclusion:
    """A spending exclusion rule that matches operations in `category` meeting all other specified conditions.

    `start` and `end` are both inclusive. An operation with a null timestamp cannot be shown to fall
    outside a period or day, so it satisfies the `start`, `end` and `day` conditions.
    """

    category: str
    description: str | None = None
    start: datetime | None = None
    end: datetime | None = None
    day: date | None = None

    @classmethod
    def from_dict(cls, config: Mapping[str, str]) -> Exclusion:
        parsers = {
            "start": datetime.fromisoformat,
            "end": datetime.fromisoformat,
            "day": date.fromisoformat,
        }
        return cls(
            **{name: parsers.get(name, str)(value) for name, value in config.items()}
        )

    def applies(self) -> Column:
        operation_time = F.col("operation_time")
        condition = F.col("category").eqNullSafe(self.category)
        if self.description is not None:
            condition &= F.col("description").eqNullSafe(self.description)
        if self.start is not None:
            condition &= operation_time.isNull() | (
                operation_time >= _timestamp_ntz_literal(self.start)
            )
        if self.end is not None:
            condition &= operation_time.isNull() | (
                operation_time <= _timestamp_ntz_literal(self.end)
            )
        if self.day is not None:
            condition &= operation_time.isNull() | (
                operation_time.cast("date") == F.lit(self.day)
            )
        return condition


@dataclass(frozen=True)
class BankRules:
    """Report filters. Excluded cards and own transfers apply to both reports; `exclusions` only to spending."""

    excluded_cards: tuple[str, ...] = ()
    exclusions: tuple[Exclusion, ...] = ()
    own_transfer_group: str = OWN_TRANSFER_GROUP

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> BankRules:
        """Build rules from parsed JSON, with dates and timestamps in ISO 8601 format."""
        excluded_cards = tuple(config.get("excluded_cards", ()))
        exclusions = tuple(map(Exclusion.from_dict, config.get("exclusions", ())))
        return cls(
            **{**config, "excluded_cards": excluded_cards, "exclusions": exclusions}
        )

    def is_excluded_card(self) -> Column:
        return F.col("card").isNotNull() & F.col("card").isin(list(self.excluded_cards))

    def is_excluded_spending(self) -> Column:
        return reduce(
            or_, (exclusion.applies() for exclusion in self.exclusions), F.lit(False)
        )


DEFAULT_RULES = BankRules(
    excluded_cards=("*0002",),
    exclusions=(
        Exclusion("Переводы/иб", description="Перевод себе"),
        Exclusion("Наличные", start=datetime(2024, 3, 2), end=datetime(2024, 3, 4)),
        Exclusion("Вклад", day=date(2024, 3, 6)),
    ),
)
