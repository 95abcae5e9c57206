"""DuckDB statements of the jobs' results, used to cross-check the Spark plans.

Each statement is written from the rules of its job, not from the Spark
code, and runs over views named like the input tables (``instruments``,
``candles``, ``loads``, ``job_runs``) with the jobs' default parameters.
Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

import datetime as _dt

from quotepanel.plans import defaults as D


def ts(value: _dt.datetime) -> str:
    return f"TIMESTAMPTZ '{value.astimezone(D.UTC):%Y-%m-%d %H:%M:%S}+00'"


def day(value: _dt.date) -> str:
    return f"DATE '{value:%Y-%m-%d}'"


UTC_DT = "CAST(timezone('UTC', {0}) AS DATE)"
INF = "'inf'::DOUBLE"


def universe_cte(kind: str) -> str:
    return (f"uni AS (SELECT figi, name, lower(trim(currency)) AS currency FROM instruments "
            f"WHERE lower(trim(kind)) = '{kind}' AND name IS NOT NULL AND currency IS NOT NULL)")


def trusted_cte(where: str = "TRUE", name: str = "best") -> str:
    """Latest delivery per (figi, UTC day) of the day candles matching ``where``."""
    return (f"{name} AS (SELECT figi, {UTC_DT.format('time')} AS dt, time, "
            f"CASE WHEN isnan(o) THEN NULL ELSE o END AS o, CASE WHEN isnan(h) THEN NULL ELSE h END AS h, "
            f"CASE WHEN isnan(l) THEN NULL ELSE l END AS l, CASE WHEN isnan(c) THEN NULL ELSE c END AS c, "
            f"v, load_id, fetched_at FROM candles WHERE resolution = 'day' AND ({where}) "
            f"QUALIFY row_number() OVER (PARTITION BY figi, {UTC_DT.format('time')} "
            f"ORDER BY fetched_at DESC, load_id DESC, time DESC) = 1)")


def prices_ctes(kind: str, as_of: _dt.datetime, days: int, min_days: bool = True) -> str:
    date_from = as_of - _dt.timedelta(days=days)
    period = f"time >= {ts(date_from)} AND time < {ts(as_of)}"
    keep = "QUALIFY count(*) OVER (PARTITION BY figi) > 1" if min_days else ""
    return (f"{universe_cte(kind)}, {trusted_cte(period)}, "
            f"prices AS (SELECT u.name, b.figi, u.currency, b.c AS closed, b.dt FROM best b JOIN uni u USING (figi) {keep})")


RATIO = (f"CASE WHEN closed IS NULL OR prev IS NULL THEN 1.0 WHEN prev = 0 THEN "
         f"CASE WHEN closed = 0 THEN 1.0 WHEN closed > 0 THEN {INF} ELSE -{INF} END ELSE closed / prev END")


def rated_cte(source: str = "prices", keys: str = "figi", name: str = "rated") -> str:
    return (f"{name} AS (SELECT *, {RATIO} AS r FROM (SELECT *, lag(closed) OVER "
            f"(PARTITION BY {keys} ORDER BY dt) AS prev FROM {source}))")


STD = (f"CASE WHEN max(abs(r)) = {INF} THEN NULL "
       f"ELSE stddev_samp(CASE WHEN isinf(r) THEN NULL ELSE r END) END")
PROD = "CASE WHEN isnan(product(r)) THEN NULL ELSE product(r) END"


def stats_cte(source: str = "rated", keys: str = "figi", name: str = "stats") -> str:
    return (f"{name} AS (SELECT {keys}, name, currency, {STD} AS std_incr_rate, {PROD} AS total_incr, "
            f"count(*) AS count FROM {source} GROUP BY {keys}, name, currency)")


def order(metric: str, ascending: bool) -> str:
    return f"round({metric}, 9) {'ASC' if ascending else 'DESC'} NULLS LAST, figi ASC"


def board_ctes(stats: str, groups: str, pool: int, k: int) -> str:
    """min_std, max_std and max_incr boards per (groups, currency)."""
    part = f"PARTITION BY {groups + ', ' if groups else ''}currency"
    return (
        f"pool_calm AS (SELECT * FROM {stats} QUALIFY row_number() OVER ({part} ORDER BY {order('std_incr_rate', True)}) <= {pool}), "
        f"pool_wild AS (SELECT * FROM {stats} QUALIFY row_number() OVER ({part} ORDER BY {order('std_incr_rate', False)}) <= {pool}), "
        f"b_min AS (SELECT *, 'min_std' AS board, row_number() OVER ({part} ORDER BY {order('total_incr', False)}) AS rank FROM pool_calm QUALIFY rank <= {k}), "
        f"b_max AS (SELECT *, 'max_std' AS board, row_number() OVER ({part} ORDER BY {order('total_incr', False)}) AS rank FROM pool_wild QUALIFY rank <= {k}), "
        f"b_incr AS (SELECT *, 'max_incr' AS board, row_number() OVER ({part} ORDER BY {order('total_incr', False)}) AS rank FROM {stats} QUALIFY rank <= {k}), "
        f"boards AS (SELECT * FROM b_min UNION ALL SELECT * FROM b_max UNION ALL SELECT * FROM b_incr)")


STAT_COLS = "figi, name, currency, std_incr_rate, total_incr, count"
REPORT_COLS = "board_no, caption, rank, figi, name, currency, std_incr_rate, total_incr, count"


def _etf_board_no(title_pool: int) -> str:
    return (f"CASE currency WHEN 'rub' THEN 0 ELSE 3 END + CASE board WHEN 'min_std' THEN 1 WHEN 'max_std' THEN 2 ELSE 3 END",
            f"upper(currency) || ' ' || CASE board WHEN 'min_std' THEN 'Min std {title_pool}, max incr' "
            f"WHEN 'max_std' THEN 'Max std {title_pool}, max incr' ELSE 'Max incr' END")


def etf_report_sql(as_of=D.ETF_AS_OF) -> str:
    board_no, caption = _etf_board_no(D.ETF_POOL)
    return (f"WITH {prices_ctes('etf', as_of, D.ETF_DAYS)}, {rated_cte()}, {stats_cte()}, "
            f"{board_ctes('stats', '', D.ETF_POOL, D.ETF_TOP)} "
            f"SELECT {day((as_of - _dt.timedelta(days=D.ETF_DAYS)).date())} AS date_from, {day(as_of.date())} AS date_to, "
            f"CAST({board_no} AS INTEGER) AS board_no, {caption} AS caption, CAST(rank AS INTEGER) AS rank, "
            f"figi, name, currency, std_incr_rate, total_incr, count FROM boards WHERE currency IN ('rub', 'usd')")


def stock_report_sql(as_of=D.STOCK_AS_OF) -> str:
    return (f"WITH {prices_ctes('stock', as_of, D.STOCK_DAYS)}, {rated_cte()}, {stats_cte()}, "
            f"{board_ctes('stats', '', D.STOCK_TOP, D.STOCK_TOP)} "
            f"SELECT {day((as_of - _dt.timedelta(days=D.STOCK_DAYS)).date())} AS date_from, {day(as_of.date())} AS date_to, "
            f"CAST(CASE currency WHEN 'rub' THEN 1 ELSE 2 END AS INTEGER) AS board_no, upper(currency) || ' Max incr' AS caption, "
            f"CAST(rank AS INTEGER) AS rank, figi, name, currency, std_incr_rate, total_incr, count "
            f"FROM boards WHERE board = 'max_incr' AND currency IN ('rub', 'usd')")


def screen_report_sql(as_of=D.ETF_AS_OF) -> str:
    trim = as_of.date() - _dt.timedelta(days=D.SCREEN_TRIM_DAYS)
    board_no = ("CASE board WHEN 'min_std' THEN 0 WHEN 'max_std' THEN 2 ELSE 4 END + "
                "CASE currency WHEN 'rub' THEN 1 ELSE 2 END")
    caption = (f"upper(currency) || ' ' || CASE board WHEN 'min_std' THEN 'Min std {D.SCREEN_POOL}, max incr' "
               f"WHEN 'max_std' THEN 'Max std {D.SCREEN_POOL}, max incr' ELSE 'Max incr' END")
    return (f"WITH {prices_ctes('etf', as_of, D.SCREEN_YEAR_DAYS)}, "
            f"trimmed AS (SELECT * FROM prices WHERE dt >= {day(trim)}), "
            f"{rated_cte('trimmed')}, {stats_cte()}, {board_ctes('stats', '', D.SCREEN_POOL, D.SCREEN_TOP)} "
            f"SELECT {day(trim)} AS date_from, {day(as_of.date())} AS date_to, CAST({board_no} AS INTEGER) AS board_no, "
            f"{caption} AS caption, CAST(rank AS INTEGER) AS rank, figi, name, currency, std_incr_rate, total_incr, count "
            f"FROM boards WHERE currency IN ('rub', 'usd')")


def _etf(body: str) -> str:
    return f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)}, {rated_cte()}, {stats_cte()} {body}"


def _ranked(metric: str, ascending: bool, k: int) -> str:
    return _etf(f"SELECT {STAT_COLS}, CAST(row_number() OVER (PARTITION BY currency ORDER BY {order(metric, ascending)}) "
                f"AS INTEGER) AS rank FROM stats QUALIFY rank <= {k}")


def _two_stage(calm: bool) -> str:
    return _etf(f", pool AS (SELECT * FROM stats QUALIFY row_number() OVER (PARTITION BY currency ORDER BY "
                f"{order('std_incr_rate', calm)}) <= {D.ETF_POOL}) "
                f"SELECT {STAT_COLS}, CAST(row_number() OVER (PARTITION BY currency ORDER BY {order('total_incr', False)}) "
                f"AS INTEGER) AS rank FROM pool QUALIFY rank <= {D.ETF_TOP}") .replace(" , pool", ", pool")


def _windows_sql(kind: str, step: str, first: _dt.datetime, window_days: int, p: str = "") -> str:
    """CTEs computing period_stats of every tick of a calendar; CTE names carry the prefix ``p``.

    Candles are joined to every window that holds them.
    """
    stop = _dt.datetime(D.SPAN_TO.year, D.SPAN_TO.month, D.SPAN_TO.day, 23, 59, 59, tzinfo=D.UTC)
    uni = universe_cte(kind).replace("uni AS", f"{p}uni AS", 1)
    return (f"{p}ticks AS (SELECT unnest(generate_series({ts(first)}, {ts(stop)}, INTERVAL {step})) AS t), {uni}, "
            f"{p}raw AS (SELECT c.*, t.t AS window_end FROM candles c JOIN {p}ticks t ON c.time >= t.t - INTERVAL {window_days} DAY "
            f"AND c.time < t.t WHERE c.resolution = 'day' AND c.figi IN (SELECT figi FROM {p}uni)), "
            f"{p}best AS (SELECT window_end, figi, {UTC_DT.format('time')} AS dt, CASE WHEN isnan(c) THEN NULL ELSE c END AS c "
            f"FROM {p}raw QUALIFY row_number() OVER (PARTITION BY window_end, figi, {UTC_DT.format('time')} "
            f"ORDER BY fetched_at DESC, load_id DESC, time DESC) = 1), "
            f"{p}prices AS (SELECT b.window_end, u.name, b.figi, u.currency, b.c AS closed, b.dt FROM {p}best b "
            f"JOIN {p}uni u USING (figi) QUALIFY count(*) OVER (PARTITION BY window_end, figi) > 1), "
            f"{rated_cte(f'{p}prices', 'window_end, figi', f'{p}rated')}, {stats_cte(f'{p}rated', 'window_end, figi', f'{p}stats')}")


def _first_tick(weekday, hour, minute) -> _dt.datetime:
    from quotepanel.functions.calendar import first_tick
    return first_tick(D.SPAN_FROM, weekday, hour, minute)


ETF_WINDOWS = _windows_sql("etf", "7 DAY", _first_tick(0, 5, 0), D.ETF_DAYS)
STOCK_WINDOWS = _windows_sql("stock", "1 DAY", _first_tick(None, 5, 30), D.STOCK_DAYS, "s")


def _scheduled(windows: str, days: int) -> str:
    return (f"WITH {windows} SELECT timezone('UTC', window_end - INTERVAL {days} DAY) AS window_start, "
            f"timezone('UTC', window_end) AS window_end, {STAT_COLS} FROM {'s' if days == D.STOCK_DAYS else ''}stats")


def _tick_boards_sql() -> str:
    etf_no, etf_caption = _etf_board_no(D.ETF_POOL)
    etf_part = (f"{ETF_WINDOWS}, {board_ctes('stats', 'window_end', D.ETF_POOL, D.ETF_TOP)}, "
                f"etf_rows AS (SELECT 'etf_stats_job' AS job, window_end AS as_of, CAST({etf_no} AS INTEGER) AS board_no, "
                f"{etf_caption} AS caption, CAST(rank AS INTEGER) AS rank, {STAT_COLS} FROM boards "
                f"WHERE currency IN ('rub', 'usd'))")
    stock_part = (f"{STOCK_WINDOWS}, sboards AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_end, currency ORDER BY "
                  f"{order('total_incr', False)}) AS INTEGER) AS rank FROM sstats WHERE currency IN ('rub', 'usd') "
                  f"QUALIFY rank <= {D.STOCK_TOP}), "
                  f"stock_rows AS (SELECT 'stocks_stats_job' AS job, window_end AS as_of, "
                  f"CAST(CASE currency WHEN 'rub' THEN 1 ELSE 2 END AS INTEGER) AS board_no, "
                  f"upper(currency) || ' Max incr' AS caption, rank, {STAT_COLS} FROM sboards)")
    return f"{etf_part}, {stock_part}, tick_boards AS (SELECT * FROM etf_rows UNION ALL SELECT * FROM stock_rows)"


TICK_BOARDS_CTES = _tick_boards_sql()
TICK_COLS = "job, timezone('UTC', as_of) AS as_of, board_no, caption, rank, figi, name, currency, std_incr_rate, total_incr, count"


def _ticks_runs_ctes() -> str:
    stop = _dt.datetime(D.SPAN_TO.year, D.SPAN_TO.month, D.SPAN_TO.day, 23, 59, 59, tzinfo=D.UTC)
    return (f"cal AS (SELECT 'etf_stats_job' AS job, unnest(generate_series({ts(_first_tick(0, 5, 0))}, {ts(stop)}, INTERVAL 7 DAY)) AS tick "
            f"UNION ALL SELECT 'stocks_stats_job', unnest(generate_series({ts(_first_tick(None, 5, 30))}, {ts(stop)}, INTERVAL 1 DAY))), "
            f"per AS (SELECT job, scheduled_for AS tick, count(*) AS runs, max(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS ok, "
            f"count(*) FILTER (WHERE status = 'failed') AS failed_runs, "
            f"max(floor(epoch_us(started_at - scheduled_for) / 1000000)) AS delay, "
            f"arg_max(status, (started_at, run_id)) AS last_status FROM job_runs GROUP BY job, scheduled_for), "
            f"outcome AS (SELECT cal.job, cal.tick, per.runs, per.ok, per.failed_runs, per.delay, per.last_status "
            f"FROM cal LEFT JOIN per ON cal.job = per.job AND cal.tick = per.tick)")


def _gaps_sql() -> str:
    return (f"WITH {trusted_cte()}, pairs AS (SELECT figi, lag(dt) OVER (PARTITION BY figi ORDER BY dt) AS a, dt AS b FROM best), "
            f"days AS (SELECT figi, a, b, unnest(generate_series(a + 1, b - 1, INTERVAL 1 DAY)) AS d FROM pairs WHERE a IS NOT NULL AND b - a > 1), "
            f"wd AS (SELECT figi, a, CAST(d AS DATE) AS d FROM days WHERE isodow(d) <= 5) "
            f"SELECT figi, min(d) AS gap_from, max(d) AS gap_to, CAST(count(*) AS INTEGER) AS missing_weekdays FROM wd GROUP BY figi, a")


def _coverage_runs(where: str, keys: str) -> str:
    """Merged [run_start, run_end) runs of loads matching ``where``, per ``keys``."""
    return (f"ok AS (SELECT {keys}, date_from, date_to FROM loads WHERE {where} AND date_to > date_from), "
            f"flag AS (SELECT *, CASE WHEN date_from > max(date_to) OVER (PARTITION BY {keys} ORDER BY date_from, date_to "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 1 WHEN row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY date_from, date_to) = 1 THEN 1 ELSE 0 END AS new_run FROM ok), "
            f"grp AS (SELECT *, sum(new_run) OVER (PARTITION BY {keys} ORDER BY date_from, date_to ROWS UNBOUNDED PRECEDING) AS run FROM flag), "
            f"runs AS (SELECT {keys}, min(date_from) AS run_start, max(date_to) AS run_end FROM grp GROUP BY {keys}, run)")


def _chunks_values(date_from=D.BACKFILL_FROM, date_to=D.BACKFILL_TO) -> str:
    from quotepanel.plans.feed import period_chunks
    return ", ".join(f"({i}, {ts(a)}, {ts(b)})" for i, a, b in period_chunks(date_from, date_to))


def _split_share() -> str:
    return (f"WITH {prices_ctes('stock', D.STOCK_AS_OF, D.FORECAST_DAYS)} "
            f"SELECT figi, dt, closed, CASE WHEN row_number() OVER (PARTITION BY figi ORDER BY dt DESC) <= "
            f"floor(0.2 * count(*) OVER (PARTITION BY figi)) THEN 'test' ELSE 'train' END AS split FROM prices")


def _append(dedupe: bool) -> str:
    cut = ts(D.LOAD_CUTOFF)
    body = (f"WITH {universe_cte('etf')}, {trusted_cte(f'fetched_at < {cut}', 'one')}, {trusted_cte(f'fetched_at >= {cut}', 'two')}, "
            f"stacked AS (SELECT u.name, o.figi, u.currency, o.c AS closed, o.dt, 1 AS load_no FROM one o JOIN uni u USING (figi) "
            f"UNION ALL SELECT u.name, t.figi, u.currency, t.c AS closed, t.dt, 2 AS load_no FROM two t JOIN uni u USING (figi)) ")
    if dedupe:
        return body + "SELECT * FROM stacked QUALIFY row_number() OVER (PARTITION BY figi, dt ORDER BY load_no DESC) = 1"
    return body + "SELECT * FROM stacked"


def _trailing() -> str:
    return (f"WITH {universe_cte('etf')}, {trusted_cte()}, "
            f"prices AS (SELECT u.name, b.figi, u.currency, b.c AS closed, b.dt FROM best b JOIN uni u USING (figi)), "
            f"win AS (SELECT e.figi, e.dt AS d, p.name, p.currency, p.closed, p.dt FROM prices e JOIN prices p "
            f"ON p.figi = e.figi AND p.dt > e.dt - 60 AND p.dt <= e.dt), "
            f"{rated_cte('win', 'figi, d')}, "
            f"agg AS (SELECT figi, d AS dt, {STD} AS std_incr_rate, {PROD} AS total_incr, count(*) AS count FROM rated GROUP BY figi, d) "
            f"SELECT * FROM agg WHERE count > 1")


def _monthly() -> str:
    return (f"WITH {universe_cte('etf')}, {trusted_cte()}, "
            f"prices AS (SELECT u.name, b.figi, u.currency, b.c AS closed, b.dt, strftime(b.dt, '%Y-%m') AS month "
            f"FROM best b JOIN uni u USING (figi) QUALIFY count(*) OVER (PARTITION BY b.figi, strftime(b.dt, '%Y-%m')) > 1), "
            f"{rated_cte('prices', 'figi, month')}, {stats_cte('rated', 'figi, month')} "
            f"SELECT figi, month, name, currency, std_incr_rate, total_incr, count FROM stats")


def _multi_horizon() -> str:
    parts = []
    for h in (5, 35, 60, 365):
        p = (prices_ctes('etf', D.ETF_AS_OF, h).replace("uni AS", f"uni{h} AS").replace("JOIN uni ", f"JOIN uni{h} ")
             .replace("best AS", f"best{h} AS").replace("FROM best", f"FROM best{h}").replace("prices AS", f"prices{h} AS"))
        parts.append(f"{p}, {rated_cte(f'prices{h}', name=f'rated{h}')}, {stats_cte(f'rated{h}', name=f'stats{h}')}")
    union = " UNION ALL ".join(f"SELECT {h} AS horizon_days, {STAT_COLS} FROM stats{h}" for h in (5, 35, 60, 365))
    return "WITH " + ", ".join(parts) + f" SELECT CAST(horizon_days AS INTEGER) AS horizon_days, * EXCLUDE (horizon_days) FROM ({union})"


def _turnover_sql() -> str:
    return (f"WITH {TICK_BOARDS_CTES}, {_ticks_runs_ctes()}, "
            "steps AS (SELECT job, tick AS as_of, lag(tick) OVER (PARTITION BY job ORDER BY tick) AS prev_as_of FROM cal), "
            "cur AS (SELECT b.job, b.caption, b.as_of, b.figi, b.rank, s.prev_as_of FROM tick_boards b JOIN steps s USING (job, as_of)), "
            "nxt AS (SELECT b.job, b.caption, b.as_of AS prev_as_of, b.figi, b.rank, s.as_of FROM tick_boards b "
            "JOIN steps s ON s.job = b.job AND s.prev_as_of = b.as_of) "
            "SELECT job, caption, timezone('UTC', as_of) AS as_of, figi, 'entered' AS change, rank FROM cur c "
            "WHERE prev_as_of IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tick_boards p WHERE p.job = c.job "
            "AND p.caption = c.caption AND p.as_of = c.prev_as_of AND p.figi = c.figi) "
            "UNION ALL SELECT job, caption, timezone('UTC', as_of) AS as_of, figi, 'left' AS change, rank FROM nxt n "
            "WHERE NOT EXISTS (SELECT 1 FROM tick_boards q WHERE q.job = n.job AND q.caption = n.caption "
            "AND q.as_of = n.as_of AND q.figi = n.figi)")


def _catch_up_sql() -> str:
    return (f"WITH {TICK_BOARDS_CTES}, {_ticks_runs_ctes()}, "
            "missed AS (SELECT job, tick FROM outcome WHERE coalesce(ok, 0) = 0) "
            f"SELECT {TICK_COLS} FROM tick_boards b WHERE EXISTS (SELECT 1 FROM missed m WHERE m.job = b.job AND m.tick = b.as_of)")


def _steps() -> dict[str, str]:
    hist = prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)
    date_from = D.ETF_AS_OF - _dt.timedelta(days=D.ETF_DAYS)
    trim = D.ETF_AS_OF.date() - _dt.timedelta(days=D.SCREEN_TRIM_DAYS)
    nan_c = "CASE WHEN isnan(c) THEN NULL ELSE c END"
    return {
        "instruments_scan": "SELECT * FROM instruments WHERE lower(trim(kind)) = 'etf'",
        "candles_scan": (f"SELECT figi, resolution, timezone('UTC', time) AS time, o, h, l, c, v, load_id, "
                         f"timezone('UTC', fetched_at) AS fetched_at FROM candles WHERE resolution = 'day' "
                         f"AND time >= {ts(date_from)} AND time < {ts(D.ETF_AS_OF)}"),
        "asset_projection": "SELECT name, figi, lower(trim(currency)) AS currency FROM instruments",
        "drop_incomplete": ("SELECT name, figi, lower(trim(currency)) AS currency FROM instruments "
                            "WHERE name IS NOT NULL AND figi IS NOT NULL AND currency IS NOT NULL"),
        "close_projection": f"SELECT figi, {UTC_DT.format('time')} AS dt, {nan_c} AS closed FROM candles WHERE resolution = 'day'",
        "min_history_filter": f"WITH {hist} SELECT * FROM prices",
        "currency_filter": _etf(f"SELECT {STAT_COLS} FROM stats WHERE currency = 'usd'"),
        "trailing_days_filter": (f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.SCREEN_YEAR_DAYS)} "
                                 f"SELECT * FROM prices WHERE dt >= {day(trim)}"),
        "distinct_figi": f"WITH {hist} SELECT DISTINCT figi FROM prices",
        "volatility": _etf(f"SELECT figi, {STD} AS std_incr_rate FROM rated GROUP BY figi"),
        "total_growth": _etf(f"SELECT figi, {PROD} AS total_incr FROM rated GROUP BY figi"),
        "observation_count": f"WITH {hist} SELECT figi, count(dt) AS count FROM prices GROUP BY figi",
        "asset_stats": _etf(f"SELECT {STAT_COLS} FROM stats"),
        "incr_rate": _etf("SELECT figi, dt, closed, r AS incr_rate FROM rated"),
        "total_incr_per_row": _etf("SELECT figi, dt, CASE WHEN isnan(product(r) OVER (PARTITION BY figi)) THEN NULL "
                                   "ELSE product(r) OVER (PARTITION BY figi) END AS total_incr FROM rated"),
        "month_label": f"WITH {trusted_cte()} SELECT figi, dt, strftime(dt, '%Y-%m') AS month FROM best",
        "scheduled_stats": (f"WITH {ETF_WINDOWS}, {STOCK_WINDOWS} "
                            f"SELECT 'etf' AS kind, timezone('UTC', window_end - INTERVAL {D.ETF_DAYS} DAY) AS window_start, "
                            f"timezone('UTC', window_end) AS window_end, {STAT_COLS} FROM stats UNION ALL "
                            f"SELECT 'stock', timezone('UTC', window_end - INTERVAL {D.STOCK_DAYS} DAY), "
                            f"timezone('UTC', window_end), {STAT_COLS} FROM sstats"),
        "report_sink": etf_report_sql(),
        "figi_filter": (f"WITH {hist}, top AS (SELECT figi FROM prices GROUP BY figi ORDER BY count(*) DESC, figi LIMIT 1) "
                        "SELECT p.* FROM prices p JOIN top USING (figi)"),
        "forecast_input": (f"WITH {prices_ctes('stock', D.STOCK_AS_OF, D.FORECAST_DAYS)}, "
                           "top AS (SELECT figi FROM prices GROUP BY figi ORDER BY count(*) DESC, figi LIMIT 1) "
                           "SELECT dt AS ds, closed AS y FROM prices JOIN top USING (figi)"),
        "lookback_period": (f"SELECT run_id, timezone('UTC', scheduled_for) AS as_of, "
                            f"timezone('UTC', scheduled_for - INTERVAL {D.ETF_DAYS} DAY) AS date_from, "
                            f"{UTC_DT.format(f'scheduled_for - INTERVAL {D.ETF_DAYS} DAY')} AS day_from, "
                            f"{UTC_DT.format('scheduled_for')} AS day_to FROM job_runs WHERE job = 'etf_stats_job'"),
        "report_captions": (f"WITH r AS ({etf_report_sql()}), "
                            "labels AS (SELECT * FROM (VALUES (1, 'RUB Min std 20, max incr'), (2, 'RUB Max std 20, max incr'), "
                            "(3, 'RUB Max incr'), (4, 'USD Min std 20, max incr'), (5, 'USD Max std 20, max incr'), "
                            "(6, 'USD Max incr')) t(board_no, caption)) "
                            "SELECT CAST(l.board_no AS INTEGER) AS board_no, l.caption, count(r.rank) AS rows FROM labels l "
                            "LEFT JOIN r USING (board_no) GROUP BY l.board_no, l.caption"),
    }


STATEMENTS: dict[str, str] = {
    "price_history": f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)} SELECT * FROM prices",
    "explode_series": f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)} SELECT * FROM prices",
    "prices_csv_export": f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)} SELECT * FROM prices",
    "period_stats": _etf(f"SELECT {STAT_COLS} FROM stats"),
    "daily_returns": _etf("SELECT name, figi, currency, closed, dt, r AS incr_rate, "
                          "CASE WHEN isnan(product(r) OVER (PARTITION BY figi)) THEN NULL ELSE product(r) OVER (PARTITION BY figi) END "
                          "AS total_incr FROM rated"),
    "cumulative_growth": _etf("SELECT figi, dt, closed, r AS incr_rate, CASE WHEN isnan(p) THEN NULL ELSE p END AS cum_incr FROM "
                              "(SELECT *, product(r) OVER (PARTITION BY figi ORDER BY dt ROWS UNBOUNDED PRECEDING) AS p FROM rated)"),
    "series_position": (f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)} SELECT figi, dt, closed, "
                        "CAST(row_number() OVER (PARTITION BY figi ORDER BY dt) - 1 AS INTEGER) AS pos FROM prices"),
    "series_tail": (f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)} SELECT name, figi, currency, closed, dt FROM prices "
                    "QUALIFY row_number() OVER (PARTITION BY figi ORDER BY dt DESC) <= 5"),
    "history_coverage": (f"WITH {prices_ctes('stock', D.STOCK_AS_OF, D.FORECAST_DAYS)}, "
                         "c AS (SELECT name, figi, count(currency) AS currency_count, count(closed) AS closed_count, "
                         "count(*) AS dt_count FROM prices GROUP BY name, figi) "
                         "SELECT *, CAST(row_number() OVER (ORDER BY dt_count, figi) AS INTEGER) AS coverage_rank FROM c"),
    "active_instruments": f"WITH {prices_ctes('etf', D.ETF_AS_OF, D.ETF_DAYS)} SELECT figi, count(*) AS days FROM prices GROUP BY figi",
    "top_growth": _ranked("total_incr", False, D.ETF_TOP),
    "top_volatility": _ranked("std_incr_rate", True, D.ETF_TOP),
    "low_volatility_top_growth": _two_stage(True),
    "high_volatility_top_growth": _two_stage(False),
    "currency_boards": _etf(f", {board_ctes('stats', '', D.ETF_POOL, D.ETF_TOP)} SELECT currency, board, CAST(rank AS INTEGER) AS rank, "
                            "figi, name, std_incr_rate, total_incr, count FROM boards").replace(" , pool_calm", ", pool_calm"),
    "etf_weekly_report": etf_report_sql(),
    "stock_daily_report": stock_report_sql(),
    "heuristics_screen_report": screen_report_sql(),
    "multi_horizon_stats": _multi_horizon(),
    "monthly_growth": _monthly(),
    "trailing_stats_daily": _trailing(),
    "append_history": _append(False),
    "append_history_dedupe": _append(True),
    "scheduled_etf_stats": _scheduled(ETF_WINDOWS, D.ETF_DAYS),
    "scheduled_stock_stats": _scheduled(STOCK_WINDOWS, D.STOCK_DAYS),
    "tick_boards": f"WITH {TICK_BOARDS_CTES} SELECT {TICK_COLS} FROM tick_boards",
    "board_membership_history": (f"WITH {TICK_BOARDS_CTES} SELECT job, caption, figi, count(*) AS appearances, "
                                 "timezone('UTC', min(as_of)) AS first_as_of, timezone('UTC', max(as_of)) AS last_as_of, "
                                 "CAST(min(rank) AS INTEGER) AS best_rank FROM tick_boards GROUP BY job, caption, figi"),
    "board_turnover": _turnover_sql(),
    "catch_up_reports": _catch_up_sql(),
    "missed_report_ticks": (f"WITH {_ticks_runs_ctes()} SELECT job, timezone('UTC', tick) AS scheduled_for, "
                            "CAST(coalesce(runs, 0) AS BIGINT) AS runs, last_status FROM outcome WHERE coalesce(ok, 0) = 0"),
    "run_health": (f"WITH {_ticks_runs_ctes()} SELECT job, strftime(timezone('UTC', tick), '%Y-%m') AS month, count(*) AS ticks, "
                   "count(*) FILTER (WHERE ok = 1) AS succeeded, count(*) - count(*) FILTER (WHERE ok = 1) AS missed, "
                   "CAST(coalesce(sum(failed_runs), 0) AS BIGINT) AS failed_runs, count(*) FILTER (WHERE runs > 1) AS reruns, "
                   "CAST(max(delay) AS BIGINT) AS max_start_delay_s FROM outcome GROUP BY job, month"),
    "candle_ingest": f"WITH {trusted_cte()} SELECT figi, dt, timezone('UTC', time) AS time, o, h, l, c, v, load_id, timezone('UTC', fetched_at) AS fetched_at FROM best",
    "candle_upsert": f"WITH {trusted_cte()} SELECT figi, dt, timezone('UTC', time) AS time, o, h, l, c, v, load_id, timezone('UTC', fetched_at) AS fetched_at FROM best",
    "history_bounds": (f"WITH {trusted_cte()} SELECT figi, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days, "
                       "count(*) FILTER (WHERE c IS NULL) AS null_closes, count(*) FILTER (WHERE c = 0) AS zero_closes FROM best GROUP BY figi"),
    "series_gaps": _gaps_sql(),
    "instrument_snapshot_load": ("SELECT figi, ticker, name, lower(trim(currency)) AS currency, lower(trim(kind)) AS kind FROM instruments "
                                 "WHERE name IS NOT NULL AND currency IS NOT NULL AND trim(currency) <> ''"),
    "universe_count": ("SELECT lower(trim(kind)) AS kind, lower(trim(currency)) AS currency, count(*) AS instruments, "
                       "count(name) AS named FROM instruments GROUP BY ALL"),
    "universe_limit": (f"WITH {universe_cte('stock')} SELECT CAST(row_number() OVER (ORDER BY figi) AS INTEGER) AS pos, figi, name, currency "
                       "FROM uni QUALIFY pos <= 80"),
    "incomplete_instruments": ("WITH d AS (SELECT figi, count(DISTINCT " + UTC_DT.format("time") + ") AS days FROM candles "
                               "WHERE resolution = 'day' GROUP BY figi) "
                               "SELECT d.figi, CASE WHEN i.figi IS NULL THEN 'not listed' WHEN i.name IS NULL THEN 'missing name' "
                               "ELSE 'missing currency' END AS reason, d.days FROM d LEFT JOIN instruments i USING (figi) "
                               "WHERE i.figi IS NULL OR i.name IS NULL OR i.currency IS NULL OR trim(i.currency) = ''"),
    "load_outcomes": ("WITH n AS (SELECT load_id, count(*) AS rows FROM candles GROUP BY load_id) "
                      "SELECT " + UTC_DT.format("requested_at") + " AS day, source, status, count(*) AS requests, "
                      "count(DISTINCT figi) AS figis, CAST(coalesce(sum(n.rows), 0) AS BIGINT) AS candle_rows "
                      "FROM loads LEFT JOIN n USING (load_id) GROUP BY ALL"),
    "delivery_lateness": ("SELECT l.source, c.resolution, count(*) AS rows, "
                          "count(*) FILTER (WHERE epoch_us(c.fetched_at - c.time) > 86400000000) AS late_rows, "
                          "CAST(max(floor(epoch_us(c.fetched_at - c.time) / 1000000)) AS BIGINT) AS max_lateness_s, "
                          "CAST(min(floor(epoch_us(c.fetched_at - c.time) / 1000000)) AS BIGINT) AS min_lateness_s "
                          "FROM candles c LEFT JOIN loads l USING (load_id) GROUP BY ALL"),
    "redelivered_candles": ("WITH d AS (SELECT DISTINCT * FROM candles), "
                            "per AS (SELECT figi, resolution, time, count(DISTINCT load_id) AS loads, "
                            "count(DISTINCT (o, h, l, c, v)) AS tuples FROM d GROUP BY ALL), "
                            "tot AS (SELECT figi, resolution, count(*) AS deliveries FROM candles GROUP BY ALL), "
                            "dis AS (SELECT figi, resolution, count(*) AS distinct_rows FROM d GROUP BY ALL) "
                            "SELECT figi, resolution, count(*) AS candles, any_value(tot.deliveries) AS deliveries, "
                            "any_value(tot.deliveries - dis.distinct_rows) AS exact_copies, "
                            "count(*) FILTER (WHERE loads > 1) AS redelivered, count(*) FILTER (WHERE tuples > 1) AS revised "
                            "FROM per JOIN tot USING (figi, resolution) JOIN dis USING (figi, resolution) GROUP BY figi, resolution"),
    "revised_closes": ("WITH d AS (SELECT figi, time, CASE WHEN isnan(c) THEN NULL ELSE c END AS c, fetched_at, load_id "
                       "FROM candles WHERE resolution = 'day') "
                       "SELECT figi, timezone('UTC', time) AS time, arg_min_null(c, (fetched_at, load_id)) AS first_c, "
                       "arg_max_null(c, (fetched_at, load_id)) AS final_c, timezone('UTC', min(fetched_at)) AS first_fetched_at, "
                       "timezone('UTC', max(fetched_at)) AS final_fetched_at, count(DISTINCT load_id) AS deliveries "
                       "FROM d GROUP BY figi, time HAVING count(DISTINCT coalesce(CAST(c AS VARCHAR), 'null')) > 1"),
    "failed_chunks": (f"WITH {_coverage_runs(chr(39) + 'ok' + chr(39) + ' = status', 'figi, resolution')}, "
                      "att AS (SELECT figi, resolution, date_from, date_to, count(*) AS attempts FROM loads GROUP BY ALL) "
                      "SELECT l.load_id, l.figi, l.resolution, timezone('UTC', l.date_from) AS date_from, timezone('UTC', l.date_to) AS date_to, "
                      "timezone('UTC', l.requested_at) AS requested_at, l.status, l.error, a.attempts FROM loads l "
                      "JOIN att a USING (figi, resolution, date_from, date_to) WHERE l.status <> 'ok' AND l.date_to > l.date_from "
                      "AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.figi = l.figi AND r.resolution = l.resolution "
                      "AND r.run_start <= l.date_from AND r.run_end >= l.date_to)"),
    "backfill_chunk_plan": (f"WITH {_coverage_runs(chr(39) + 'ok' + chr(39) + ' = status AND resolution = ' + chr(39) + 'day' + chr(39), 'figi')}, "
                            f"chunks AS (SELECT * FROM (VALUES {_chunks_values()}) t(chunk_no, chunk_from, chunk_to)) "
                            "SELECT i.figi, CAST(c.chunk_no AS INTEGER) AS chunk_no, timezone('UTC', c.chunk_from) AS chunk_from, "
                            "timezone('UTC', c.chunk_to) AS chunk_to FROM instruments i, chunks c WHERE NOT EXISTS "
                            "(SELECT 1 FROM runs r WHERE r.figi = i.figi AND r.run_start <= c.chunk_from AND r.run_end >= c.chunk_to)"),
    "split_by_share": _split_share(),
    "split_by_date": (f"WITH {prices_ctes('stock', D.STOCK_AS_OF, D.FORECAST_DAYS)} SELECT figi, dt, closed, CASE WHEN dt <= "
                      f"{day(D.STOCK_AS_OF.date() - _dt.timedelta(days=D.FORECAST_DAYS // 5))} THEN 'train' ELSE 'test' END AS split FROM prices"),
    "trend_fit": (f"WITH s AS ({_split_share()}), tr AS (SELECT figi, dt, closed FROM s WHERE split = 'train' AND closed IS NOT NULL), "
                  "o AS (SELECT *, min(dt) OVER (PARTITION BY figi) AS origin FROM tr) "
                  "SELECT figi, origin, count(*) AS n, CASE WHEN count(*) >= 2 THEN regr_slope(closed, CAST(dt - origin AS DOUBLE)) END AS slope, "
                  "CASE WHEN count(*) >= 2 THEN regr_intercept(closed, CAST(dt - origin AS DOUBLE)) END AS intercept FROM o GROUP BY figi, origin"),
}
STATEMENTS.update(_steps())


VALUES = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in "ohlc")

STATEMENTS["candle_quarantine"] = f"""
WITH {trusted_cte()},
broken AS (
    SELECT figi, dt, load_id, 'bad volume' AS reason FROM best WHERE v IS NULL OR v < 0
    UNION ALL SELECT figi, dt, load_id, 'missing price' FROM best WHERE o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL
    UNION ALL SELECT figi, dt, load_id, 'outside range' FROM best WHERE o > h OR c > h OR o < l OR c < l OR l > h
    UNION ALL SELECT figi, dt, load_id, 'price not positive' FROM best WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0)
SELECT figi, dt, load_id, list(reason ORDER BY reason) AS reasons FROM broken GROUP BY figi, dt, load_id
"""

STATEMENTS["candle_rollup"] = f"""
WITH {trusted_cte()},
minutes AS (
    SELECT figi, time, {VALUES}, v FROM candles WHERE resolution = '1min'
    QUALIFY row_number() OVER (PARTITION BY figi, time ORDER BY fetched_at DESC, load_id DESC) = 1),
labelled AS (
    SELECT figi, 'hour' AS period, date_trunc('hour', timezone('UTC', time)) AS period_start, time, o, h, l, c, v FROM minutes
    UNION ALL SELECT figi, 'week', CAST(date_trunc('week', dt) AS TIMESTAMP), time, o, h, l, c, v FROM best
    UNION ALL SELECT figi, 'month', CAST(date_trunc('month', dt) AS TIMESTAMP), time, o, h, l, c, v FROM best)
SELECT figi, period, period_start, arg_min(o, time) FILTER (WHERE o IS NOT NULL) AS o, max(h) AS h, min(l) AS l,
    arg_max(c, time) FILTER (WHERE c IS NOT NULL) AS c, CAST(sum(v) AS BIGINT) AS v, count(*) AS candles
FROM labelled GROUP BY figi, period, period_start
"""

STATEMENTS["max_drawdown"] = f"""
WITH {universe_cte('etf')}, {trusted_cte()},
p AS (SELECT figi, name, currency, dt, c FROM best JOIN uni USING (figi) WHERE c > 0 AND c < {INF}),
d AS (SELECT *, max(c) OVER (PARTITION BY figi ORDER BY dt) AS high FROM p),
trough AS (
    SELECT figi, name, currency, dt AS trough_dt, high, 1 - c / high AS fall FROM d
    QUALIFY row_number() OVER (PARTITION BY figi ORDER BY round(1 - c / high, 9) DESC, dt) = 1)
SELECT figi, name, currency, CASE WHEN round(fall, 9) > 0 THEN fall ELSE 0 END AS max_drawdown,
    CASE WHEN round(fall, 9) > 0 THEN (SELECT max(dt) FROM p WHERE p.figi = t.figi AND p.dt < t.trough_dt AND p.c = t.high) END AS peak_dt,
    CASE WHEN round(fall, 9) > 0 THEN trough_dt END AS trough_dt,
    CASE WHEN round(fall, 9) > 0 THEN (SELECT min(dt) FROM p WHERE p.figi = t.figi AND p.dt > t.trough_dt AND p.c >= t.high) END AS recovered_dt
FROM trough t
"""

STATEMENTS["board_backtest"] = f"""
WITH {TICK_BOARDS_CTES}, {trusted_cte(name="whole")},
price AS (SELECT figi, time, c AS price FROM whole WHERE c > 0 AND c < {INF}),
listed AS (
    SELECT 'etf_stats_job' AS job, figi, currency, window_end AS as_of, window_end + INTERVAL 7 DAY AS until FROM stats
    UNION ALL SELECT 'stocks_stats_job', figi, currency, window_end, window_end + INTERVAL 1 DAY FROM sstats),
bought AS (SELECT listed.*, price.price AS paid FROM listed ASOF LEFT JOIN price ON listed.figi = price.figi AND listed.as_of > price.time),
growth AS (SELECT bought.*, price.price / paid AS growth FROM bought ASOF LEFT JOIN price ON bought.figi = price.figi AND bought.until > price.time),
market AS (SELECT job, as_of, currency, avg(growth) AS market_growth FROM growth GROUP BY ALL),
board AS (
    SELECT b.job, b.caption, b.as_of, b.currency, count(g.growth) AS members, avg(g.growth) AS board_growth
    FROM tick_boards b LEFT JOIN growth g ON b.job = g.job AND b.as_of = g.as_of AND b.figi = g.figi GROUP BY ALL)
SELECT job, caption, timezone('UTC', as_of) AS as_of, members, board_growth, market_growth,
    product(coalesce(board_growth, 1)) OVER (PARTITION BY job, caption ORDER BY as_of) AS value
FROM board LEFT JOIN market USING (job, as_of, currency)
"""

USABLE = f"c > 0 AND c < {INF}"

STATEMENTS["adjusted_history"] = f"""
WITH {universe_cte('stock')}, {trusted_cte()},
prices AS (SELECT figi, name, currency, dt, c FROM best JOIN uni USING (figi) QUALIFY count(*) OVER (PARTITION BY figi) > 1),
p AS (SELECT figi, dt, c, row_number() OVER (PARTITION BY figi ORDER BY dt) AS n FROM prices WHERE {USABLE}),
jumps AS (
    SELECT b.figi, b.dt, b.n, b.c, a.c AS old, s.s FROM p a JOIN p b ON a.figi = b.figi AND b.n = a.n + 1
    JOIN (VALUES (2), (3), (4), (5), (10), (20), (50), (100)) s(s) ON abs(greatest(b.c / a.c, a.c / b.c) / s.s - 1) <= 0.1),
splits AS (
    SELECT figi, dt, CASE WHEN c > old THEN s ELSE 1.0 / s END AS split FROM jumps j WHERE NOT EXISTS (
        SELECT 1 FROM p WHERE p.figi = j.figi AND (p.n BETWEEN j.n + 1 AND j.n + 4 AND abs(p.c / j.c - 1) > 0.2
                                                   OR p.n BETWEEN j.n - 5 AND j.n - 2 AND abs(p.c / j.old - 1) > 0.2)))
SELECT figi, name, currency, dt, c AS closed, factor, c * factor AS adjusted FROM (
    SELECT *, coalesce((SELECT product(split) FROM splits s WHERE s.figi = q.figi AND s.dt > q.dt), 1.0) AS factor FROM prices q)
"""

STATEMENTS["outlier_closes"] = f"""
WITH {trusted_cte()},
p AS (SELECT figi, dt, c, load_id, row_number() OVER (PARTITION BY figi ORDER BY dt) AS n FROM best WHERE abs(c) < {INF}),
near AS (SELECT a.figi, a.n, b.c FROM p a JOIN p b ON a.figi = b.figi AND b.n BETWEEN a.n - 5 AND a.n + 5),
middle AS (SELECT figi, n, median(c) AS m FROM near GROUP BY figi, n),
wide AS (SELECT figi, n, any_value(m) AS m, median(abs(c - m)) AS spread FROM near JOIN middle USING (figi, n) GROUP BY figi, n)
SELECT figi, dt, c AS closed, m AS median, spread, load_id FROM p JOIN wide USING (figi, n) WHERE round(abs(c - m), 9) > round(10 * spread, 9)
"""

STATEMENTS["market_index"] = f"""
WITH {trusted_cte()},
p AS (
    SELECT lower(trim(kind)) AS kind, lower(trim(currency)) AS currency, dt, c / lag(c) OVER (PARTITION BY figi ORDER BY dt) AS ratio
    FROM best JOIN instruments USING (figi) WHERE name IS NOT NULL AND currency IS NOT NULL AND {USABLE})
SELECT *, product(mean_ratio) OVER (PARTITION BY kind, currency ORDER BY dt) AS level FROM (
    SELECT kind, currency, dt, count(*) AS members, count(*) FILTER (WHERE ratio > 1) AS rising, avg(ratio) AS mean_ratio
    FROM p WHERE ratio IS NOT NULL GROUP BY kind, currency, dt)
"""

STATEMENTS["intraday_sessions"] = f"""
WITH minutes AS (
    SELECT figi, time, {VALUES}, v FROM candles WHERE resolution = '1min'
    QUALIFY row_number() OVER (PARTITION BY figi, time ORDER BY fetched_at DESC, load_id DESC) = 1),
begun AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY figi ORDER BY time) > INTERVAL 30 MINUTE, TRUE) AS fresh FROM minutes),
numbered AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY figi ORDER BY time) AS no FROM begun)
SELECT figi, timezone('UTC', min(time)) AS session_start, timezone('UTC', max(time)) AS session_end, count(*) AS candles, CAST(sum(v) AS BIGINT) AS v,
    sum(c * v) FILTER (WHERE {USABLE} AND v > 0) / sum(v) FILTER (WHERE {USABLE} AND v > 0) AS avg_price
FROM numbered GROUP BY figi, no
"""

STATEMENTS["request_bursts"] = f"""
WITH rates AS (
    SELECT *, {UTC_DT.format('requested_at')} AS dt,
        count(*) OVER (ORDER BY requested_at RANGE BETWEEN INTERVAL 59999999 MICROSECOND PRECEDING AND CURRENT ROW) AS rate FROM loads)
SELECT dt, count(*) AS requests, max(rate) AS peak, timezone('UTC', (array_agg(requested_at ORDER BY rate DESC, requested_at))[1]) AS peak_at,
    count(*) FILTER (WHERE rate > 90) AS over_limit, count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited
FROM rates GROUP BY dt
"""
