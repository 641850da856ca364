"""Column names and schemas of the flight feeds, the flight table and the model.

Every column is nullable: the feeds are dirty and no field is guaranteed.
Operators take column names as parameters; the names here are their defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()

# Legacy feed: 29 columns in file order, lower-case names, every number a double.
LEGACY_SCHEMA = T.StructType(
    [
        T.StructField(name, typ, True)
        for name, typ in [
            ("month", D), ("dayofmonth", D), ("dayofweek", D), ("deptime", D),
            ("crsdeptime", D), ("arrtime", D), ("crsarrtime", D), ("uniquecarrier", S),
            ("flightnum", D), ("tailnum", S), ("actualelapsedtime", D), ("crselapsedtime", D),
            ("airtime", D), ("arrdelay", D), ("depdelay", D), ("origin", S), ("dest", S),
            ("distance", D), ("taxiin", D), ("taxiout", D), ("cancelled", D),
            ("cancellationcode", S), ("diverted", D), ("carrierdelay", D), ("weatherdelay", D),
            ("nasdelay", D), ("securitydelay", D), ("lateaircraftdelay", D), ("year", D),
        ]
    ]
)

# Yearly feed: 27 named columns plus an empty trailing 28th field, in file order.
YEARLY_SCHEMA = T.StructType(
    [
        T.StructField(name, typ, True)
        for name, typ in [
            ("FL_DATE", T.DateType()), ("OP_CARRIER", S), ("OP_CARRIER_FL_NUM", S),
            ("ORIGIN", S), ("DEST", S), ("CRS_DEP_TIME", S), ("DEP_TIME", S),
            ("DEP_DELAY", D), ("TAXI_OUT", D), ("WHEELS_OFF", S), ("WHEELS_ON", S),
            ("TAXI_IN", D), ("CRS_ARR_TIME", S), ("ARR_TIME", S), ("ARR_DELAY", D),
            ("CANCELLED", D), ("CANCELLATION_CODE", S), ("DIVERTED", D),
            ("CRS_ELAPSED_TIME", D), ("ACTUAL_ELAPSED_TIME", D), ("AIR_TIME", D),
            ("DISTANCE", D), ("CARRIER_DELAY", D), ("WEATHER_DELAY", D), ("NAS_DELAY", D),
            ("SECURITY_DELAY", D), ("LATE_AIRCRAFT_DELAY", D), ("UNNAMED_27", S),
        ]
    ]
)

# Legacy column -> canonical flight-table column (the date parts are handled separately).
LEGACY_TO_CANONICAL = {
    "deptime": "DEP_TIME",
    "crsdeptime": "CRS_DEP_TIME",
    "arrtime": "ARR_TIME",
    "crsarrtime": "CRS_ARR_TIME",
    "uniquecarrier": "OP_CARRIER",
    "flightnum": "OP_CARRIER_FL_NUM",
    "actualelapsedtime": "ACTUAL_ELAPSED_TIME",
    "crselapsedtime": "CRS_ELAPSED_TIME",
    "airtime": "AIR_TIME",
    "arrdelay": "ARR_DELAY",
    "depdelay": "DEP_DELAY",
    "origin": "ORIGIN",
    "dest": "DEST",
    "distance": "DISTANCE",
    "taxiin": "TAXI_IN",
    "taxiout": "TAXI_OUT",
    "cancelled": "CANCELLED",
    "cancellationcode": "CANCELLATION_CODE",
    "diverted": "DIVERTED",
    "carrierdelay": "CARRIER_DELAY",
    "weatherdelay": "WEATHER_DELAY",
    "nasdelay": "NAS_DELAY",
    "securitydelay": "SECURITY_DELAY",
    "lateaircraftdelay": "LATE_AIRCRAFT_DELAY",
}

# Clock readings and the flight number: text or double in the feeds, int in the flight table.
INT_COLUMNS = ("DEP_TIME", "CRS_DEP_TIME", "ARR_TIME", "CRS_ARR_TIME", "OP_CARRIER_FL_NUM")

# The flight table, in column order.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(name, typ, True)
        for name, typ in [
            ("FL_DATE", T.DateType()), ("DEP_TIME", T.IntegerType()),
            ("CRS_DEP_TIME", T.IntegerType()), ("ARR_TIME", T.IntegerType()),
            ("CRS_ARR_TIME", T.IntegerType()), ("OP_CARRIER", S),
            ("OP_CARRIER_FL_NUM", T.IntegerType()), ("ACTUAL_ELAPSED_TIME", D),
            ("CRS_ELAPSED_TIME", D), ("AIR_TIME", D), ("ARR_DELAY", D), ("DEP_DELAY", D),
            ("ORIGIN", S), ("DEST", S), ("DISTANCE", D), ("TAXI_IN", D), ("TAXI_OUT", D),
            ("CANCELLED", D), ("CANCELLATION_CODE", S), ("DIVERTED", D), ("CARRIER_DELAY", D),
            ("WEATHER_DELAY", D), ("NAS_DELAY", D), ("SECURITY_DELAY", D),
            ("LATE_AIRCRAFT_DELAY", D),
        ]
    ]
)
FLIGHT_COLUMNS = tuple(f.name for f in FLIGHT_SCHEMA.fields)

LABEL = "CANCELLED"
POSITIVE = 1.0
NEGATIVE = 0.0

# The training table: flight columns a model may use, plus the derived hour and week.
TRAINING_COLUMNS = (
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME",
    "CRS_ARR_TIME", "CANCELLED", "CRS_ELAPSED_TIME", "DISTANCE", "HOUR", "WEEK",
)

# Model inputs, in the order a request carries them: four categories, then five numbers.
CATEGORICAL_FEATURES = ("OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST")
NUMERIC_FEATURES = ("CRS_DEP_TIME", "CRS_ELAPSED_TIME", "DISTANCE", "WEEK", "HOUR")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Delay-cause columns and the short names the yearly report gives their totals.
DELAY_CAUSES = {
    "CARRIER_DELAY": "carrier_min",
    "WEATHER_DELAY": "weather_min",
    "NAS_DELAY": "nas_min",
    "SECURITY_DELAY": "security_min",
    "LATE_AIRCRAFT_DELAY": "late_aircraft_min",
}

# Monitoring tables.
SCORING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", S, True),
        T.StructField("deployment_crn", S, True),
        T.StructField("sent_ts", T.TimestampType(), True),
        T.StructField("body", S, True),
    ]
)
PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", S, True),
        T.StructField("deployment_crn", S, True),
        T.StructField("model_crn", S, True),
        T.StructField("logged_ts", T.TimestampType(), True),
        T.StructField("input_data", S, True),
        T.StructField("prediction", T.IntegerType(), True),
    ]
)
LATE_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", S, True),
        T.StructField("label_ts", T.TimestampType(), True),
        T.StructField("actual_result", T.IntegerType(), True),
    ]
)
METRIC_STORE_SCHEMA = T.StructType(
    [
        T.StructField("model_crn", S, True),
        T.StructField("deployment_crn", S, True),
        T.StructField("start_ts_ms", T.LongType(), True),
        T.StructField("end_ts_ms", T.LongType(), True),
        T.StructField("metrics", S, True),
    ]
)
# Text files held line by line.
FEED_LINES_SCHEMA = T.StructType(
    [T.StructField("file_name", S, True), T.StructField("line_no", T.LongType(), True), T.StructField("line", S, True)]
)

TABLE_SCHEMAS = {
    "feed_lines": FEED_LINES_SCHEMA,
    "legacy_feed": LEGACY_SCHEMA,
    "yearly_feed": YEARLY_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "late_labels": LATE_LABELS_SCHEMA,
    "metric_store": METRIC_STORE_SCHEMA,
}
