"""The clickstream event schema and constants shared by all jobs."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The fields that producers send, in their conventional order.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "product_id",
    "category",
    "price",
    "event_timestamp",
)

# All raw fields are strings except price; the timestamp is parsed during cleaning.
RAW_EVENT_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == "price" else StringType())
        for name in EVENT_FIELDS
    ]
)

# The valid event types.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)

# Maps each funnel output column to the event type that defines its stage.
FUNNEL_STAGES = {
    "view_sessions": VIEW,
    "cart_sessions": ADD_TO_CART,
    "purchase_sessions": PURCHASE,
}

# The partition columns of every date-partitioned table.
DATE_PARTITIONS = ("year", "month", "day")

# The columns of a clean event, as stored in the fact table.
FACT_COLUMNS = (*EVENT_FIELDS, "event_date", *DATE_PARTITIONS)

# Lineage columns identifying an ingested event's source file. Files are applied in the order of these columns.
ORIGIN_COLUMNS = ("landed_at", "file_id")

# An inactivity gap longer than this starts a new session.
SESSION_GAP_MINUTES = 30
