"""Column names and schemas for transactions, messages and their tables."""

TRANSACTION_FIELDS = (
    "txn_time",
    "txn_id",
    "account_id",
    "amount",
    "merchant",
    "txn_type",
    "txn_location",
)
TEXT_FIELDS = tuple(field for field in TRANSACTION_FIELDS if field != "amount")
CATEGORY_FIELDS = ("merchant", "txn_type", "txn_location")

# Maps each transaction field to its JSON key in the message payload.
MEMBER_NAMES = {
    "txn_time": "Timestamp",
    "txn_id": "TransactionID",
    "account_id": "AccountID",
    "amount": "Amount",
    "merchant": "Merchant",
    "txn_type": "TransactionType",
    "txn_location": "Location",
}

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
MAX_TEXT_LENGTH = 100

OFFSET_FIELDS = ("msg_partition", "msg_offset")
OFFSET_SCHEMA = "msg_partition bigint, msg_offset bigint"
MESSAGE_SCHEMA = f"{OFFSET_SCHEMA}, topic string, msg_key binary, msg_value binary, msg_time timestamp, msg_time_type int"
ENVELOPE_SCHEMA = "transaction string"
QUARANTINE_SCHEMA = f"{OFFSET_SCHEMA}, msg_value binary, reason string"


def transaction_schema(amount_type: str = MONEY_TYPE, text_type: str = "string") -> str:
    """Return the schema of the seven transaction fields as a DDL string."""
    return ", ".join(
        f"{field} {amount_type if field == 'amount' else text_type}"
        for field in TRANSACTION_FIELDS
    )


RESULT_SCHEMA = transaction_schema()
RESULT_WITH_OFFSET_SCHEMA = f"{OFFSET_SCHEMA}, {RESULT_SCHEMA}"
RESULT_COLUMN_TYPES = {
    field: MONEY_TYPE if field == "amount" else f"varchar({MAX_TEXT_LENGTH})"
    for field in TRANSACTION_FIELDS
}
