"""Column names, keys and schemas for sale records."""

PRICE = "resale_price"
AREA = "floor_area_sqm"
LEASE_YEAR = "lease_commence_date"

SALE_COLUMNS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    AREA,
    "flat_model",
    LEASE_YEAR,
    PRICE,
)
BUSINESS_KEY = tuple(name for name in SALE_COLUMNS if name != PRICE)
NUMERIC_COLUMNS = (AREA, LEASE_YEAR, PRICE)
TEXT_COLUMNS = (
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "flat_model",
)
STREET_KEY = ("town", "street_name")
BUILDING_KEY = (*STREET_KEY, "block")

# Metadata added at ingestion. These columns do not describe the sale itself.
INGEST_METADATA_COLUMNS = ("record_id", "received_at")

LEASE_COLUMNS = ("lease_end_year", "remaining_lease")
CLEANED_COLUMNS = (*SALE_COLUMNS, *LEASE_COLUMNS)

# Source fields without a dedicated column, stored as ``name``/``value`` pairs.
OTHER_COLUMNS = "other_columns"

SQUARE_FEET_PER_METRE = 10.764

IDENTIFIER = "resale_identifier"
HASHED_IDENTIFIER = "resale_identifier_hashed"
FAIL_REASON = "fail_reason"

SALE_SCHEMA = (
    "month date, town string, flat_type string, block string, street_name string, storey_range string, "
    f"{AREA} double, flat_model string, {LEASE_YEAR} double, {PRICE} double"
)
RECORD_SCHEMA = f"record_id long, received_at timestamp_ntz, {SALE_SCHEMA}"
