"""Declared schemas of the input tables and of the main derived tables."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INSTRUMENTS = _schema(
    ("figi", StringType()), ("ticker", StringType()), ("isin", StringType()),
    ("name", StringType()), ("currency", StringType()), ("kind", StringType()),
    ("lot", IntegerType()), ("min_price_increment", DoubleType()),
)

CANDLES = _schema(
    ("figi", StringType()), ("resolution", StringType()), ("time", TimestampType()),
    ("o", DoubleType()), ("h", DoubleType()), ("l", DoubleType()), ("c", DoubleType()),
    ("v", LongType()), ("load_id", LongType()), ("fetched_at", TimestampType()),
)

LOADS = _schema(
    ("load_id", LongType()), ("figi", StringType()), ("resolution", StringType()),
    ("date_from", TimestampType()), ("date_to", TimestampType()),
    ("requested_at", TimestampType()), ("source", StringType()),
    ("status", StringType()), ("error", StringType()),
)

JOB_RUNS = _schema(
    ("run_id", LongType()), ("job", StringType()), ("scheduled_for", TimestampType()),
    ("started_at", TimestampType()), ("finished_at", TimestampType()),
    ("status", StringType()),
)

INPUT_TABLES = {
    "instruments": INSTRUMENTS,
    "candles": CANDLES,
    "loads": LOADS,
    "job_runs": JOB_RUNS,
}

POINT = StructType([StructField("dttm", DateType(), True), StructField("value", DoubleType(), True)])
SERIES = ArrayType(POINT, True)

DAILY_CANDLES = _schema(
    ("figi", StringType()), ("dt", DateType()), ("time", TimestampType()),
    ("o", DoubleType()), ("h", DoubleType()), ("l", DoubleType()), ("c", DoubleType()),
    ("v", LongType()), ("load_id", LongType()), ("fetched_at", TimestampType()),
)

PRICES = _schema(
    ("name", StringType()), ("figi", StringType()), ("currency", StringType()),
    ("closed", DoubleType()), ("dt", DateType()),
)

STATS = _schema(
    ("figi", StringType()), ("name", StringType()), ("currency", StringType()),
    ("std_incr_rate", DoubleType()), ("total_incr", DoubleType()), ("count", LongType()),
)

REPORT = _schema(
    ("date_from", DateType()), ("date_to", DateType()), ("board_no", IntegerType()),
    ("caption", StringType()), ("rank", IntegerType()), ("figi", StringType()),
    ("name", StringType()), ("currency", StringType()), ("std_incr_rate", DoubleType()),
    ("total_incr", DoubleType()), ("count", LongType()),
)

TICK_REPORT = _schema(
    ("job", StringType()), ("as_of", TimestampType()), ("board_no", IntegerType()),
    ("caption", StringType()), ("rank", IntegerType()), ("figi", StringType()),
    ("name", StringType()), ("currency", StringType()), ("std_incr_rate", DoubleType()),
    ("total_incr", DoubleType()), ("count", LongType()),
)

TIMED_CLOSES = _schema(
    ("figi", StringType()), ("time", TimestampType()), ("dt", DateType()),
    ("c", DoubleType()), ("fetched_at", TimestampType()), ("load_id", LongType()),
)
CANDLES_BY_TIME = _schema(*((field.name, field.dataType) for field in TIMED_CLOSES.fields), ("month", IntegerType()))

WINDOW_STATS = _schema(
    ("kind", StringType()), ("window_start", TimestampType()), ("window_end", TimestampType()),
    *((field.name, field.dataType) for field in STATS.fields),
)
EMITTED_STATS = _schema(  # names and currencies join on reading
    ("window_start", TimestampType()), ("window_end", TimestampType()), ("figi", StringType()),
    ("std_incr_rate", DoubleType()), ("total_incr", DoubleType()), ("count", LongType()),
)

FORECAST = _schema(
    ("figi", StringType()), ("ds", DateType()), ("yhat", DoubleType()),
    ("yhat_lower", DoubleType()), ("yhat_upper", DoubleType()),
)

# Days that the running statistics keep, and their log.
RUNNING_DAYS = _schema(("figi", StringType()), ("dt", DateType()), ("closed", DoubleType()))
RUNNING_STATS = _schema(
    ("figi", StringType()), ("month", DateType()), ("std_incr_rate", DoubleType()), ("total_incr", DoubleType()),
    ("count", LongType()), ("last_dt", DateType()),
)

# Falls from a high, as the stream keeps them.
PRICE_FALLS = _schema(
    ("figi", StringType()), ("high_dt", DateType()), ("high", DoubleType()), ("dt", DateType()), ("closed", DoubleType()), ("fall", DoubleType()),
)

BOOLEAN = BooleanType()


def with_field(schema: StructType, name: str, dtype) -> StructType:
    """A copy of ``schema`` with one more nullable column (the original is left as is)."""
    from pyspark.sql.types import _parse_datatype_string
    dtype = _parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
    return StructType([*schema.fields, StructField(name, dtype, True)])
