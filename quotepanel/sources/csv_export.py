"""CSV export of the long price history.

A header row, no index column, dates as yyyy-MM-dd, a null as an empty
field.  Fields holding the delimiter, quotes or line breaks are quoted,
quotes are escaped by doubling, surrounding blanks are kept on both sides,
and an empty string is written as "" so it stays distinct from a missing
value; names therefore come back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel import schemas

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_prices_csv(prices: DataFrame, target_dir: str) -> None:
    (prices.select(*schemas.PRICES.fieldNames())
     .write.mode("overwrite").options(**_OPTIONS).option("emptyValue", '""').csv(target_dir))


def read_prices_csv(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the export back with the declared schema.

    The CSV reader returns NULL for an empty field whether or not it was
    quoted.  A price history never holds a NULL name, so a NULL name read
    back is the empty string that was written.
    """
    raw = (spark.read.schema(schemas.PRICES).options(**_OPTIONS)
           .option("multiLine", "true").option("mode", "FAILFAST").csv(target_dir))
    return raw.withColumn("name", F.coalesce(F.col("name"), F.lit("")))
