"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

RAW_DETECTIONS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

CLEAN_COLUMNS = [
    "event_id",
    "store_id",
    "timestamp",
    "zone_id",
    "event_type",
    "duration_s",
    "gender",
    "age_range",
    "seq",
]

JOURNEY_COLUMNS = [
    "store_id",
    "journey_id",
    "gender",
    "age_range",
    "entry_ts",
    "exit_ts",
    "duration_s_total",
    "zone_sequence",
    "num_events",
    "num_zone_visits",
    "completed",
    "close_reason",
    "stitch_confidence",
    "max_gap_s",
]

RAW_PAST_JOURNEYS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("journey_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("entry_ts", T.StringType()),
        T.StructField("exit_ts", T.StringType()),
        T.StructField("duration_s_total", T.DoubleType()),
        T.StructField("zone_sequence", T.StringType()),
        T.StructField("num_events", T.LongType()),
        T.StructField("num_zone_visits", T.LongType()),
        T.StructField("completed", T.StringType()),
        T.StructField("close_reason", T.StringType()),
        T.StructField("stitch_confidence", T.StringType()),
        T.StructField("max_gap_s", T.DoubleType()),
    ]
)

REPORTS = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("variant", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

TEMPLATES = T.StructType(
    [
        T.StructField("variant", T.StringType()),
        T.StructField("template", T.StringType()),
    ]
)

EVIDENCE = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("journeys", T.LongType()),
        T.StructField("avg_dwell_s", T.DoubleType()),
        T.StructField("weekly_avg", T.DoubleType()),
        T.StructField("share_pct", T.DoubleType()),
        T.StructField("delta_pp", T.DoubleType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

METRICS_DOCUMENT = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField(
            "period",
            T.StructType(
                [
                    T.StructField("start", T.DateType()),
                    T.StructField("end", T.DateType()),
                    T.StructField("days", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "volume",
            T.StructType(
                [
                    T.StructField("total_events", T.LongType()),
                    T.StructField("total_journeys", T.LongType()),
                    T.StructField("completed_journeys", T.LongType()),
                    T.StructField("completion_rate", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "by_day",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.DateType()),
                        T.StructField("journeys", T.LongType()),
                        T.StructField("avg_duration_s", T.DoubleType()),
                        T.StructField("peak_hour", T.IntegerType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "by_hour",
            T.ArrayType(
                T.StructType([T.StructField("hour", T.IntegerType()), T.StructField("journey_count", T.LongType())])
            ),
        ),
        T.StructField(
            "by_zone",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("zone_id", T.StringType()),
                        T.StructField("entries", T.LongType()),
                        T.StructField("avg_dwell_s", T.DoubleType()),
                        T.StructField("share_pct", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "by_demographic",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("gender", T.StringType()),
                        T.StructField("age_range", T.StringType()),
                        T.StructField("journeys", T.LongType()),
                        T.StructField("avg_duration_s", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "top_sequences",
            T.ArrayType(
                T.StructType([T.StructField("sequence", T.StringType()), T.StructField("count", T.LongType())])
            ),
        ),
    ]
)
