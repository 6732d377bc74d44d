"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# Score columns in file order: two gender shares, then five age-band shares.
GENDER = ("male", "female")
AGE = ("age1", "age2", "age3", "age4", "age5")
SCORES = GENDER + AGE

# Column family under which the keyed store keeps its eight cells.
STORE_FAMILY = "draw"
# Cell qualifiers of one store row: the id first, then the seven scores.
STORE_QUALIFIERS = ("mdn",) + SCORES

USAGE_SUMMARY_COLUMNS = ("day", "mdn", "app_id", "use_count", "total_duration")

USAGE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("mdn", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("use_count", T.LongType()),
        T.StructField("total_duration", T.LongType()),
    ]
)

USAGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# ``digest`` stands for the text of the line.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("mdn", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("app_id", T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [T.StructField("mdn", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SCORES]
)

PROFILE_COLUMNS = ("day", "mdn") + SCORES
