"""Explicit schemas for every table that a job reads or writes. Schema inference is never used."""

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"
WIDE_TOTAL_TYPE = "decimal(38,6)"

Schema = dict[str, str]

BANK_OPERATIONS: Schema = {
    "account_id": "bigint",
    "operation_time": "timestamp_ntz",
    "payment_date": "date",
    "card": "string",
    "status": "string",
    "operation_amount": AMOUNT_TYPE,
    "operation_currency": "string",
    "payment_amount": AMOUNT_TYPE,
    "payment_currency": "string",
    "cashback": AMOUNT_TYPE,
    "category": "string",
    "mcc": "int",
    "description": "string",
    "bonuses": AMOUNT_TYPE,
}

BANK_MAPPING: Schema = {
    "category": "string",
    "description": "string",
    "approved": "boolean",
    "custom_category": "string",
    "custom_category_group": "string",
}

TRADES: Schema = {
    "id": "bigint",
    "account_id": "bigint",
    "transaction_code": "string",
    "asset": "string",
    "assetname": "string",
    "trade_date": "date",
    "price": AMOUNT_TYPE,
    "ticker": "string",
    "quantity": AMOUNT_TYPE,
    "fee": AMOUNT_TYPE,
    "nkd": AMOUNT_TYPE,
    "nominal": AMOUNT_TYPE,
    "note": "string",
    "currency": "string",
    "trade_type": "string",
    "operation": "string",
}

PRICES: Schema = {
    "ticker": "string",
    "o": AMOUNT_TYPE,
    "c": AMOUNT_TYPE,
    "h": AMOUNT_TYPE,
    "l": AMOUNT_TYPE,
    "v": "bigint",
    "candle_time": "timestamp",
    "candle_interval": "string",
}

BOND_PAYMENTS: Schema = {
    "bond": "string",
    "payment_date": "date",
    "coupon": AMOUNT_TYPE,
    "payment": AMOUNT_TYPE,
    "period_percent": AMOUNT_TYPE,
    "nominal": AMOUNT_TYPE,
}

RECEIPT_LINES: Schema = {
    "account_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "product_name": "string",
    "product_id": "bigint",
    "article": "bigint",
    "unit": "string",
    "amount": AMOUNT_TYPE,
    "price": AMOUNT_TYPE,
    "total": AMOUNT_TYPE,
}

PRODUCT_MAPPING: Schema = {"product_name": "string", "custom_category": "string"}

PORTFOLIO_PERFORMANCE: Schema = {
    "account_id": "bigint",
    "value_date": "date",
    "ticker": "string",
    "original_currency": "string",
    "currency": "string",
    "ticker_full": "string",
    "quantity": TOTAL_TYPE,
    "spent": "double",
    "fees": "double",
    "got": "double",
    "divs": "double",
    "current_price": "double",
    "current_value": "double",
    "outcome": "double",
    "income": "double",
    "total": "double",
    "visible": "boolean",
}

BANK_STATEMENTS: Schema = {
    "file_id": "bigint",
    "account_id": "bigint",
    "file_name": "string",
    "fetched_at": "timestamp",
    "body": "binary",
}

TRADE_EXPORTS: Schema = {
    "export_id": "bigint",
    "account_id": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}

BROKER_RESPONSES: Schema = {
    "response_id": "bigint",
    "kind": "string",
    "request_key": "string",
    "range_start": "date",
    "fetched_at": "timestamp",
    "body": "string",
}

BOND_PAGES: Schema = {
    "page_id": "bigint",
    "bond": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

SHOP_PAGES: Schema = {
    "page_id": "bigint",
    "account_id": "bigint",
    "kind": "string",
    "page_key": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

STORED_TABLES: dict[str, Schema] = {
    "bank_operations": BANK_OPERATIONS,
    "bank_mapping": BANK_MAPPING,
    "trades": TRADES,
    "prices": PRICES,
    "bond_payments": BOND_PAYMENTS,
    "receipt_lines": RECEIPT_LINES,
    "product_mapping": PRODUCT_MAPPING,
    "portfolio_performance": PORTFOLIO_PERFORMANCE,
}

# Landing tables hold raw documents as fetched. The first column of each is its primary key.
LANDING_TABLES: dict[str, Schema] = {
    "bank_statements": BANK_STATEMENTS,
    "trade_exports": TRADE_EXPORTS,
    "broker_responses": BROKER_RESPONSES,
    "bond_pages": BOND_PAGES,
    "shop_pages": SHOP_PAGES,
}

TABLES = STORED_TABLES | LANDING_TABLES

# Key columns for a merchant, a grocery order, a position and a series (one currency view of a position).
MERCHANT_KEY = ["category", "description"]
ORDER_KEY = ["account_id", "order_id"]
POSITION_KEY = ["account_id", "ticker"]
SERIES_KEY = [*POSITION_KEY, "original_currency", "currency"]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
