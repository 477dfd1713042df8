"""Declared schemas of the raw exports and the column lists the star schema is built from.

Every reader in the library passes one of these schemas instead of inferring one, so that a
column that happens to be all NULL in one file, or a type that varies between exports, cannot
change the shape of a job's output.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight listing attributes that become boolean columns, in output order.
ATTRIBUTES = [
    "OutdoorSeating",
    "RestaurantsDelivery",
    "RestaurantsTableService",
    "RestaurantsTakeOut",
    "RestaurantsGoodForGroups",
    "GoodForKids",
    "RestaurantsReservations",
    "WiFi",
]

# The nine keys of the Ambience dict that become boolean columns, in output order.
AMBIENCES = [
    "touristy",
    "hipster",
    "romantic",
    "intimate",
    "trendy",
    "upscale",
    "classy",
    "casual",
    "divey",
]

# Column order of the dimension tables as the warehouse defines them.
GEOGRAPHY_COLUMNS = ["geography_id", "etat", "city"]
AMBIENCE_DIM_COLUMNS = [
    "ambience_id",
    "casual",
    "divey",
    "classy",
    "hipster",
    "intimate",
    "romantic",
    "touristy",
    "trendy",
    "upscale",
]
ATTRIBUTES_DIM_COLUMNS = [
    "attributes_id",
    "OutdoorSeating",
    "RestaurantsDelivery",
    "RestaurantsTableService",
    "RestaurantsTakeOut",
    "RestaurantsGoodForGroups",
    "RestaurantsReservations",
    "GoodForKids",
    "WiFi",
]

# Fields of the nested structs of a business listing.
ATTRIBUTE_FIELDS = ATTRIBUTES + ["Ambience", "RestaurantsPriceRange2", "NoiseLevel", "BusinessParking"]
HOURS_FIELDS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Columns of a listing that the final restaurant table leaves out; the helper columns that the
# flag steps add are dropped as well, and names that are absent are ignored.
LISTING_COLUMNS_DROPPED = [
    "attributes",
    "categories",
    "hours",
    "is_open",
    "latitude",
    "longitude",
    "name",
    "review_count",
    "stars",
]
HELPER_COLUMNS = ["attributesAsJSON", "attributesParsed", "AmbienceASStr", "AmbienceASJson", "AmbienceMap"]


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


BUSINESSES = T.StructType(
    [
        T.StructField("business_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("postal_code", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("stars", T.DoubleType(), True),
        T.StructField("review_count", T.LongType(), True),
        T.StructField("is_open", T.LongType(), True),
        T.StructField("attributes", _strings(ATTRIBUTE_FIELDS), True),
        T.StructField("categories", T.StringType(), True),
        T.StructField("hours", _strings(HOURS_FIELDS), True),
    ]
)

FACT = T.StructType(
    [
        T.StructField("business_id", T.StringType(), True),
        T.StructField("geography_id", T.LongType(), True),
        T.StructField("ambience_id", T.LongType(), True),
        T.StructField("attributes_id", T.LongType(), True),
        T.StructField("nbchekin", T.LongType(), True),
        T.StructField("nbtip", T.LongType(), True),
    ]
)

CHECKINS = _strings(["business_id", "date"])

TIPS = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("business_id", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("compliment_count", T.LongType(), True),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("review_count", T.LongType(), True),
        T.StructField("member_since", T.StringType(), True),
        T.StructField("useful", T.LongType(), True),
        T.StructField("funny", T.LongType(), True),
        T.StructField("cool", T.LongType(), True),
        T.StructField("elite", T.StringType(), True),
        T.StructField("friends", T.StringType(), True),
        T.StructField("fans", T.LongType(), True),
        T.StructField("average_stars", T.DoubleType(), True),
        T.StructField("compliment_hot", T.LongType(), True),
        T.StructField("compliment_note", T.LongType(), True),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("business_id", T.StringType(), True),
        T.StructField("stars", T.DoubleType(), True),
        T.StructField("useful", T.LongType(), True),
        T.StructField("funny", T.LongType(), True),
        T.StructField("cool", T.LongType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
    ]
)

# Declared schema of every raw export, by table name.
TABLES = {
    "businesses": BUSINESSES,
    "fact": FACT,
    "checkins": CHECKINS,
    "tips": TIPS,
    "members": MEMBERS,
    "reviews": REVIEWS,
}
