"""Default parameters of the jobs.

The report jobs never read the clock: ``as_of`` is always a parameter, and
these defaults are the last production ticks of the sample span.
"""

import datetime as dt

UTC = dt.timezone.utc

ETF_AS_OF = dt.datetime(2024, 12, 30, 5, 0, tzinfo=UTC)      # a Monday 05:00 tick
STOCK_AS_OF = dt.datetime(2024, 12, 31, 5, 30, tzinfo=UTC)   # a daily 05:30 tick

ETF_DAYS = 60
STOCK_DAYS = 5
SCREEN_YEAR_DAYS = 365
SCREEN_TRIM_DAYS = 35
FORECAST_DAYS = 1460

# Report parameters: volatility pool and board sizes.
ETF_POOL, ETF_TOP = 20, 5
STOCK_TOP = 10
SCREEN_POOL, SCREEN_TOP = 100, 10
REPORT_CURRENCIES = ("rub", "usd")

# The scheduler's span of ticks (inclusive dates).
SPAN_FROM = dt.date(2019, 1, 1)
SPAN_TO = dt.date(2024, 12, 31)

# Backfill plan range.
BACKFILL_FROM = dt.datetime(2019, 1, 1, tzinfo=UTC)
BACKFILL_TO = dt.datetime(2025, 1, 1, tzinfo=UTC)

# Split between an earlier and a later load of the feed.
LOAD_CUTOFF = dt.datetime(2022, 7, 1, tzinfo=UTC)

# Job names as the scheduler log records them.
ETF_JOB = "etf_stats_job"
STOCK_JOB = "stocks_stats_job"
