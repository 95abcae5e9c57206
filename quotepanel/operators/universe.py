"""Instrument listings: normalisation, universes and listing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MISSING_NAME = "missing name"
MISSING_CURRENCY = "missing currency"
NOT_LISTED = "not listed"


def norm_text(c) -> F.Column:
    """Case and surrounding blanks never matter for currency and kind."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def incomplete_reason(name_col="name", currency_col="currency") -> F.Column:
    """Why a listing row cannot be reported, or NULL when it is complete."""
    cur = norm_text(currency_col)
    return (F.when(F.col(name_col).isNull(), F.lit(MISSING_NAME))
            .when(cur.isNull() | (cur == ""), F.lit(MISSING_CURRENCY)))


def clean_instruments(instruments: DataFrame) -> DataFrame:
    """Complete listing rows with currency and kind normalised; name kept byte for byte."""
    return (instruments
            .where(incomplete_reason().isNull())
            .select("figi", "ticker", "name",
                    norm_text("currency").alias("currency"),
                    norm_text("kind").alias("kind")))


def quarantined_instruments(instruments: DataFrame) -> DataFrame:
    """Listing rows set aside, with the reason."""
    return (instruments.withColumn("reason", incomplete_reason())
            .where(F.col("reason").isNotNull()))


def universe(instruments: DataFrame, kind: str) -> DataFrame:
    """Instruments of one kind with a name and a currency: (figi, name, currency).

    Only the kind equality and the null tests select rows here; a blank
    currency is a value like any other.
    """
    return (instruments
            .where((norm_text("kind") == kind.strip().lower())
                   & F.col("name").isNotNull() & F.col("currency").isNotNull())
            .select("figi", "name", norm_text("currency").alias("currency")))


def universe_count(instruments: DataFrame) -> DataFrame:
    """Rows and named rows per (kind, currency), both lower-cased and trimmed."""
    return (instruments
            .groupBy(norm_text("kind").alias("kind"), norm_text("currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("instruments"), F.count("name").alias("named")))


def universe_limit(instruments: DataFrame, kind: str = "stock", n: int = 80) -> DataFrame:
    """The n smallest figis of a universe, numbered from 1.

    A global top-n (sort plus limit): each task keeps its own n smallest
    before one final task numbers them, so that task sees at most n rows per
    input task.
    """
    first = universe(instruments, kind).orderBy("figi").limit(max(int(n), 0))
    ranked = first.withColumn("pos", F.row_number().over(Window.orderBy("figi")))
    return ranked.select(F.col("pos").cast("int").alias("pos"), "figi", "name", "currency")


def incomplete_instruments(instruments: DataFrame, day_candles: DataFrame) -> DataFrame:
    """Figis with day candles that every statistic drops, and why.

    ``day_candles`` holds (figi, dt) rows of the day resolution.
    """
    from quotepanel.operators.ingest import distinct_days  # local import keeps modules light

    days = distinct_days(day_candles)
    listed = instruments.select("figi", incomplete_reason().alias("listed_reason"),
                                F.lit(True).alias("listed"))
    joined = days.join(listed, "figi", "left")
    reason = F.when(F.col("listed").isNull(), F.lit(NOT_LISTED)).otherwise(F.col("listed_reason"))
    return (joined.select("figi", reason.alias("reason"), "days")
            .where(F.col("reason").isNotNull()))
