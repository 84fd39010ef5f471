"""Brokerage portfolios: positions, cash, valuation and the reports built on them."""
