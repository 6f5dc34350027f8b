"""Housing market constants shared by data cleaning, feature engineering and the request form."""

# Property types supported by the price models.
PROPERTY_TYPES = (
    "Apartment",
    "Villa",
    "Independent House",
    "Independent Floor",
    "Studio Apartment",
)

# Furnishing levels and their ordinal codes.
FURNISHING_CODES = {"Unfurnished": 0, "Semi-Furnished": 1, "Furnished": 2}

# Asking prices above this are overflows or data entry errors.
PRICE_CAP = 500_000_000

# The country's bounding box in degrees (inclusive).
LATITUDE_RANGE = (6.0, 38.0)
LONGITUDE_RANGE = (68.0, 98.0)

# Latitude and longitude of the city center, and the Earth radius used to compute distances to it.
CITY_CENTER = (18.9750, 72.8258)
EARTH_RADIUS_KM = 6371.0

# Valid ranges (inclusive) for the numeric fields of the single-listing form.
FORM_BOUNDS = {
    "area": (100, 20_000),
    "bedroom_num": (0, 10),
    "bathroom_num": (0, 10),
    "balcony_num": (0, 10),
    "total_floors": (1, 100),
    "age": (0, 100),
}

# Default form values. The locality defaults to the first in order, and the coordinates default to those of the
# selected locality.
FORM_DEFAULTS = {
    "area": 800.0,
    "bedroom_num": 2,
    "bathroom_num": 2,
    "balcony_num": 1,
    "total_floors": 10,
    "age": 5,
    "property_type": "Apartment",
    "furnished": "Unfurnished",
}
