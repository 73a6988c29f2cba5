"""Table shapes used across the library.

Numbers declared without a scale in the warehouse are read as decimal(38,0);
times are zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T

NUMBER = T.DecimalType(38, 0)
TEXT = T.StringType()
TIME = T.TimestampNTZType()

# The fifteen trip columns, in table order.
TRIP_COLUMNS = [
    ("trip_id", NUMBER),
    ("starttime", TIME),
    ("stoptime", TIME),
    ("duration", NUMBER),
    ("start_station_id", TEXT),
    ("end_station_id", TEXT),
    ("trip_order", TEXT),
    ("bike_type", TEXT),
    ("bike_id", TEXT),
    ("user_name", TEXT),
    ("user_birth_date", TEXT),
    ("gender", TEXT),
    ("ride_type", TEXT),
    ("membership_type", TEXT),
    ("verification_method", TEXT),
]
TRIP_NAMES = [name for name, _ in TRIP_COLUMNS]
TRIPS = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

# The trip table as the change-tracked copy stores it: each row carries the
# commit time of the insert that added it.
TRACKED_TRIPS = T.StructType(TRIPS.fields + [T.StructField("appended_at", TIME, True)])

# The sign-up landing table: six text fields, in file order.
PEOPLE_NAMES = ["id", "first_name", "last_name", "email", "gender", "city"]
PEOPLE = T.StructType([T.StructField(n, TEXT, True) for n in PEOPLE_NAMES])

# The fact table kept by the incremental monthly refresh, and its audit log.
MONTHLY_FACT = T.StructType([
    T.StructField("month", TIME, True),
    T.StructField("number_of_rides", NUMBER, True),
    T.StructField("total_duration", NUMBER, True),
    T.StructField("avg_duration", T.DecimalType(38, 2), True),
])
FACT_LOG = T.StructType([
    T.StructField("max_loaded_month", TIME, True),
    T.StructField("inserted_date", TIME, True),
])
