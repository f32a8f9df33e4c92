"""Column names and types for payment data in files, messages and tables."""

from collections.abc import Mapping

ROW_ID = "row_id"
LABEL = "is_fraud"

# Payment schema, in the same column order as the training file.
PAYMENT_TYPES = {
    "trans_date_trans_time": "string",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "bigint",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "string",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "bigint",
}
PAYMENT_COLUMNS = tuple(PAYMENT_TYPES)

# A training file or CSV export starts with its index column.
EXPORT_TYPES = {ROW_ID: "bigint", **PAYMENT_TYPES}
EXPORT_COLUMNS = tuple(EXPORT_TYPES)

# A published prediction contains the payment columns followed by the predicted class.
PREDICTION_TYPES = {**PAYMENT_TYPES, "prediction": "bigint"}

# The prediction table adds a log ID, the model score and the write timestamp.
LOG_TYPES = {
    "log_id": "bigint",
    **PREDICTION_TYPES,
    "score": "double",
    "stored_at": "timestamp_ntz",
}

# The live feed replaces the two time columns with a single timestamp in epoch milliseconds.
FEED_TIME_COLUMN = "current_time"
TIME_COLUMNS = ("trans_date_trans_time", "unix_time")
FEED_TYPES = {
    **{
        name: data_type
        for name, data_type in PAYMENT_TYPES.items()
        if name not in TIME_COLUMNS
    },
    FEED_TIME_COLUMN: "bigint",
}

NUMERIC_COLUMNS = tuple(
    name for name, data_type in EXPORT_TYPES.items() if data_type != "string"
)
FEATURES = tuple(name for name in NUMERIC_COLUMNS if name not in (ROW_ID, LABEL))

# Numeric columns excluding the row index and timestamp, which inherently increase over time.
STATIONARY_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in (ROW_ID, "unix_time")
)

# Message schema for both topics. The offset is the unique identifier and ordering key.
MESSAGE_TYPES = {
    "msg_offset": "bigint",
    "msg_key": "string",
    "msg_value": "string",
    "appended_at": "timestamp_ntz",
}
FEED_RESPONSE_TYPES = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}
REQUEST_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}
VERIFICATION_TYPES = {
    "verification_id": "bigint",
    "trans_num": "string",
    "true_value": "bigint",
    "confirmed_at": "timestamp_ntz",
}

CLASS_NAMES = {1: "Fraud", 0: "Not Fraud"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
