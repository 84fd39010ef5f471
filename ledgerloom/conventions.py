"""Reserved values used in the stored tables, and default parameters for the named queries."""

from datetime import date

# The pseudo-ticker under which deposits, withdrawals, fees and taxes are booked.
CASH_TICKER = "MONEY"

# Ticker (ISIN) prefix shared by all Russian bonds.
BOND_PREFIX = "RU000A"

# Instruments whose close prices are used as exchange rates, and the start date of their retained history.
FX_PAIRS = {"USD000UTSTOM": "USD/RUB"}
FX_HISTORY_START = date(2016, 1, 1)

HOME_CURRENCY = "RUB"
REPORTING_CURRENCIES = ("RUB", "USD")

# Placeholder that the loads write for a missing operation category or trade note.
MISSING_TEXT_PLACEHOLDER = "-"

FAILED_STATUS = "FAILED"

# The curated category group that marks transfers between an owner's own accounts.
OWN_TRANSFER_GROUP = "Перевод между счетами"

# The grocery shop's merchant description on card statements.
GROCERY_MERCHANT = "Доставка Брюквица"

# Default as-of date for the named queries. Jobs never read the system clock.
DEFAULT_TODAY = date(2024, 12, 31)
DEFAULT_YEAR = DEFAULT_TODAY.year
