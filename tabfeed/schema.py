"""Names and roles of the fields of one app-store listing.

A listing is one line of 13 tab-separated text fields. The two feeds spell the field
names differently; the jobs use the canonical snake_case names throughout.
"""

# Canonical names of the 13 listing fields, in line order.
LISTING_FIELDS = (
    "app", "category", "rating", "reviews", "size", "installs", "type",
    "price", "content_rating", "genres", "last_updated", "current_ver", "android_ver",
)

# Column names of the landed message table written by the stream landing, in line order.
STREAM_FIELDS = (
    "App", "Category", "Rating", "Reviews", "Size", "Installs", "Type",
    "Price", "ContentRating", "Genres", "LastUpdated", "CurrentVer", "AndroidVer",
)

# Header line of the listing files, field by field.
FILE_HEADER = (
    "App", "Category", "Rating", "Reviews", "Size", "Installs", "Type",
    "Price", "Content Rating", "Genres", "Last Updated", "Current Ver", "Android Ver",
)

# Fields that are numbers once cleaned.
NUMERIC_FIELDS = ("rating", "reviews", "size", "installs", "type", "price")

# Fields left as text once cleaned.
TEXT_FIELDS = tuple(f for f in LISTING_FIELDS if f not in NUMERIC_FIELDS)

# Roles in the model table.
LABEL = "rating"
MODEL_NUMERIC = ("reviews", "size", "installs", "type", "price")
MODEL_CATEGORICAL = ("category", "content_rating")
MODEL_DROPPED = ("app", "last_updated", "current_ver", "android_ver", "genres")
MODEL_COLUMNS = (LABEL,) + MODEL_NUMERIC + MODEL_CATEGORICAL

# Topic the listing messages travel on.
LISTING_TOPIC = "app_listings"
