"""Schemas for the raw extracts, staging outputs and warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# When the source posted a row. Acts as a proxy for file order and is unchanged on redelivery.
POSTED_AT = "posted_at"
_POSTED = {POSTED_AT: "timestamp_ntz"}

BRANCH = {
    "branch_id": "string",
    "branch_name": "string",
    "city": "string",
    "province": "string",
}
PRODUCT = {
    "product_id": "string",
    "product_name": "string",
    "product_category": "string",
}
CUSTOMER = {
    "customer_id": "string",
    "name": "string",
    "dob": "date",
    "segment": "string",
    "city": "string",
    "province": "string",
}
CUSTOMER_RECORD = {**CUSTOMER, "signup_date": "date", "record_date": "date"}
VALIDITY = {"effective_date": "date", "expiry_date": "date", "is_current": "boolean"}
ACCOUNT = {
    "account_id": "string",
    "customer_id": "string",
    "branch_id": "string",
    "account_type": "string",
    "open_date": "date",
    "status": "string",
}
_TRANSACTION_DETAILS = {
    "amount": MONEY,
    "transaction_type": "string",
    "channel": "string",
    "is_fraud_flag": "boolean",
}
TRANSACTION = {
    "transaction_id": "string",
    "account_id": "string",
    "branch_id": "string",
    "product_id": "string",
    "txn_date": "date",
    **_TRANSACTION_DETAILS,
}
_LOAN_DETAILS = {
    "loan_amount": MONEY,
    "approved": "boolean",
    "defaulted": "boolean",
    "interest_rate": "decimal(5,2)",
}
LOAN_APPLICATION = {
    "application_id": "string",
    "customer_id": "string",
    "branch_id": "string",
    "product_id": "string",
    "app_date": "date",
    **_LOAN_DETAILS,
}

RAW_TABLES = {
    "raw_branches": BRANCH,
    "raw_products": PRODUCT,
    "raw_customers": {**CUSTOMER_RECORD, **_POSTED},
    "raw_accounts": {**ACCOUNT, **_POSTED},
    "raw_transactions": {**TRANSACTION, **_POSTED},
    "raw_loan_applications": {**LOAN_APPLICATION, **_POSTED},
}

# The landing schema for CSV files (one row per unparsed line) and each feed's expected schema.
LANDING_LINE = {
    "line_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
FEEDS = {
    "transactions": TRANSACTION,
    "customers": CUSTOMER_RECORD,
    "loan_applications": LOAN_APPLICATION,
}

_FACT_KEYS = {
    "customer_sk": "bigint",
    "branch_sk": "bigint",
    "product_sk": "bigint",
    "date_id": "int",
}
DIMENSIONS = {
    "dim_customer": {"customer_sk": "bigint", **CUSTOMER, **VALIDITY},
    "dim_branch": {"branch_sk": "bigint", **BRANCH},
    "dim_product": {"product_sk": "bigint", **PRODUCT},
    "dim_account": {"account_sk": "bigint", **ACCOUNT},
    "dim_date": {
        "date_id": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "quarter": "int",
        "year": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
}
FACTS = {
    "fact_transactions": {
        "transaction_id": "string",
        "account_sk": "bigint",
        **_FACT_KEYS,
        **_TRANSACTION_DETAILS,
    },
    "fact_loan_applications": {
        "application_id": "string",
        **_FACT_KEYS,
        **_LOAN_DETAILS,
    },
}
WAREHOUSE_TABLES = {**DIMENSIONS, **FACTS}

QUALITY_LOG = {
    "check_no": "int",
    "check_name": "string",
    "table_name": "string",
    "passed": "boolean",
    "observed": "bigint",
    "detail": "string",
}
STAGING_TABLES = {
    **WAREHOUSE_TABLES,
    "quarantine_transactions": TRANSACTION,
    "data_quality_log": QUALITY_LOG,
}

# The documented values of the categorical columns.
SEGMENTS = ("retail", "premium", "business")
ACCOUNT_TYPES = ("chequing", "savings", "credit")
ACCOUNT_STATUSES = ("active", "closed", "dormant")
PRODUCT_CATEGORIES = ("deposit", "card", "loan")
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer", "payment")
CHANNELS = ("branch", "atm", "online", "mobile")


def subset_schema(columns: Columns, *names: str) -> Columns:
    """Return a schema containing only the named columns."""
    return {name: columns[name] for name in names}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the given columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in columns.items())
    )
