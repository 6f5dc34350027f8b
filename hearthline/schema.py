"""Column names and types for the library's tables, in schema order."""

# Schema of a scraped listing.
LISTING_TYPES = {
    "title": "string",
    "price": "double",
    "area": "double",
    "price_per_sqft": "double",
    "locality": "string",
    "city": "string",
    "property_type": "string",
    "bedroom_num": "int",
    "bathroom_num": "int",
    "balcony_num": "int",
    "furnished": "string",
    "age": "int",
    "total_floors": "int",
    "latitude": "double",
    "longitude": "double",
}
LISTING_COLUMNS = tuple(LISTING_TYPES)
COORDINATE_COLUMNS = ("latitude", "longitude")

# Source file and ingestion timestamp of each row.
LINEAGE_COLUMNS = ("_source_file", "_ingested_at")

# Natural key: rows that match on these columns are the same listing.
LISTING_KEY = ("title", "locality", "area", "price", "bedroom_num", "bathroom_num")

BRONZE_COLUMNS = (*LISTING_COLUMNS, *LINEAGE_COLUMNS)
SILVER_COLUMNS = (*BRONZE_COLUMNS, "house_id")

# Columns of the published feature table.
GOLD_COLUMNS = (
    "house_id",
    "price",
    "log_price",
    "area",
    "bedroom_num",
    "bathroom_num",
    "balcony_num",
    "total_floors",
    "age",
    "bed_bath_ratio",
    "property_type",
    "furnished_encoded",
    "locality_listing_count",
    "distance_from_center_km",
    "latitude",
    "longitude",
)

# Schema of a price prediction request.
REQUEST_TYPES = {
    "area": "double",
    "bedroom_num": "int",
    "bathroom_num": "int",
    "balcony_num": "int",
    "total_floors": "int",
    "age": "int",
    "property_type": "string",
    "furnished": "string",
    "locality": "string",
    "latitude": "double",
    "longitude": "double",
}
REQUEST_COLUMNS = tuple(REQUEST_TYPES)

# Model input features. None are derived from the price, which avoids target leakage.
NUMERIC_FEATURES = (
    "area",
    "bedroom_num",
    "bathroom_num",
    "balcony_num",
    "total_floors",
    "age",
    "bed_bath_ratio",
    "furnished_encoded",
    "locality_listing_count",
    "distance_from_center_km",
    "latitude",
    "longitude",
)
MODEL_INPUTS = (*NUMERIC_FEATURES, "property_type")
