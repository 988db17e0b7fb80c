"""Tables, namespaces and column layouts of the banking and user-profile sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import prepare, read_table, spread

ACCOUNT_TABLE = "mysql.core01.bank.account"
TXN_TABLE = "mysql.core01.bank.account_txn"
CARD_TABLE = "mysql.core01.bank.card"
PRODUCT_TABLE = "postgresql.shop03.shop.product"

# Typed columns of decoded account envelopes (cells bound by field name).
ACCOUNT_ENVELOPE_COLUMNS = {
    "ums_id_": "bigint",
    "ums_ts_": "timestamp",
    "ums_op_": "string",
    "account_id": "bigint",
    "owner_id": "bigint",
    "owner_name": "string",
    "branch_code": "string",
    "balance": "decimal(38,18)",
    "status": "string",
    "opened_on": "date",
}
ACCOUNT_STATE_COLUMNS = [
    "account_id", "owner_id", "owner_name", "branch_code", "balance", "status", "opened_on",
    "ums_id_", "ums_ts_", "ums_active_",
]

# Typed columns of decoded transaction envelopes.
TXN_COLUMNS = {
    "ums_id_": "bigint",
    "ums_ts_": "timestamp",
    "ums_op_": "string",
    "txn_id": "bigint",
    "account_id": "bigint",
    "amount": "decimal(38,18)",
    "currency": "string",
    "channel": "string",
    "memo": "string",
    "posted_at": "timestamp",
}

# Typed columns of decoded card envelopes.
CARD_COLUMNS = {
    "ums_id_": "bigint",
    "ums_ts_": "timestamp",
    "ums_op_": "string",
    "card_id": "bigint",
    "account_id": "bigint",
    "card_type": "string",
    "active": "boolean",
    "expires_on": "date",
}

# Typed columns of decoded product envelopes; attributes arrive as JSON text.
PRODUCT_COLUMNS = {
    "ums_id_": "bigint",
    "ums_ts_": "timestamp",
    "ums_op_": "string",
    "sku": "string",
    "title": "string",
    "price": "decimal(38,18)",
    "attrs": "string",
}

# Business columns of the account change log and state table.
ACCOUNT_BUSINESS = [
    "account_id", "owner_id", "owner_name", "branch_code", "balance", "status", "note", "opened_on", "updated_at",
]
ACCOUNT_KEY = ["account_id"]


# Tables whose rows carry heavy per-row work (JSON bodies to parse).
HEAVY_TABLES = {"envelope_messages", "custom_messages"}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table after applying the job session settings.

    Heavy tables stored in fewer splits than there are cores are spread
    over all cores first (a no-op for tables scanned in many splits).
    """
    df = read_table(prepare(spark), data_dir, name)
    return spread(df) if name in HEAVY_TABLES else df


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_changes")


def state(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_state")


# Orderings that settle version ties in reference SQL exactly as the jobs do:
# the jobs keep the greatest whole row, comparing columns in table order.
RAW_TIE = (
    "ums_op_ DESC, ums_uid_ DESC NULLS LAST, owner_id DESC NULLS LAST, owner_name DESC NULLS LAST, "
    "branch_code DESC NULLS LAST, balance DESC NULLS LAST, status DESC NULLS LAST, note DESC NULLS LAST, "
    "opened_on DESC NULLS LAST, updated_at DESC NULLS LAST"
)
STATE_TIE = (
    "owner_id DESC NULLS LAST, owner_name DESC NULLS LAST, branch_code DESC NULLS LAST, balance DESC NULLS LAST, "
    "status DESC NULLS LAST, note DESC NULLS LAST, opened_on DESC NULLS LAST, updated_at DESC NULLS LAST, "
    "CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END DESC"
)
