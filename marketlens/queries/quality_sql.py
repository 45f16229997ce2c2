"""DuckDB reference SQL for the profiling and validation queries."""

from marketlens.queries.inputs_sql import RETURNS_CTE, is_valid


def _stddev_sql(column: str) -> str:
    """Build a sample standard deviation expression that returns NaN where DuckDB would raise on non-finite input."""
    finite_stddev = f"stddev_samp({column}) FILTER (isfinite({column}))"
    return f"if(count({column}) > 1 AND NOT bool_and(isfinite({column})), 'NaN'::DOUBLE, {finite_stddev})"


RAW_OVERVIEW = """
    SELECT count(*) AS total_rows, count(DISTINCT ticker) AS total_tickers,
           min(trade_date) AS earliest, max(trade_date) AS latest
    FROM price_bars"""

NULL_PROFILE = "SELECT count(*) - count(COLUMNS(*)) FROM price_bars"

TICKER_STATISTICS = f"""
    SELECT ticker, source, count(*) AS trading_days,
           round(avg(volume)) AS avg_volume, round({_stddev_sql("volume")}) AS std_volume,
           round(avg(close_price), 4) AS avg_close, round({_stddev_sql("close_price")}, 4) AS std_close,
           round(min(close_price), 4) AS min_close, round(max(close_price), 4) AS max_close,
           min(trade_date) AS start_date, max(trade_date) AS end_date
    FROM price_bars GROUP BY ALL"""

HISTORY_DISTRIBUTION = """
    SELECT count(*) AS n_instruments, avg(n) AS mean_days, stddev_samp(n) AS stddev_days,
           min(n) AS min_days, max(n) AS max_days
    FROM (SELECT count(*) AS n FROM price_bars GROUP BY ticker, source)"""

CLEANING_REPORT = f"""
    WITH {RETURNS_CTE}
    SELECT (SELECT count(*) FROM price_bars) AS raw_rows,
           (SELECT count(DISTINCT ticker) FROM price_bars) AS raw_tickers,
           count(*) AS clean_rows, count(DISTINCT ticker) AS clean_tickers,
           count(DISTINCT ticker) FILTER (source = 'STOCK') AS stock_tickers,
           count(DISTINCT ticker) FILTER (source = 'ETF') AS etf_tickers,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM returns"""

RETURN_DISTRIBUTION = f"""
    WITH {RETURNS_CTE}
    SELECT count(*) AS n_returns, count(*) - count(finite) AS n_not_finite, avg(finite) AS mean_return,
           stddev_samp(finite) AS stddev_return, min(finite) AS min_return, max(finite) AS max_return
    FROM (SELECT if(isfinite(log_return), log_return, NULL) AS finite FROM returns)"""

REPEATED_BAR_KEYS = """
    SELECT ticker, trade_date, count(*) AS n_rows, count(DISTINCT source) AS n_sources,
           count(DISTINCT bar) AS n_versions,
           CASE WHEN n_sources > 1 THEN 'two_sources' WHEN n_versions > 1 THEN 'conflict' ELSE 'copy' END AS cause
    FROM price_bars bar WHERE trade_date IS NOT NULL GROUP BY ticker, trade_date HAVING n_rows > 1"""

BAR_RULE_VIOLATIONS = """
    WITH bars AS (
        SELECT ticker, source, trade_date,
               [open_price, high_price, low_price, close_price, adj_close, volume] AS numbers,
               [if(isfinite(x), x, NULL) FOR x IN numbers] AS finite,
               trade_date NOT IN (SELECT calendar_date FROM market_calendar WHERE is_open) AS is_closed
        FROM price_bars
    ),
    verdicts AS (
        SELECT ticker, source, trade_date, unnest([
            if(trade_date IS NULL OR list_count(numbers) < 6, 'missing_value', NULL),
            if(list_count(finite) < list_count(numbers), 'not_finite', NULL),
            if(trade_date IS NOT NULL AND is_closed, 'closed_day', NULL),
            if(list_min(finite[:5]) <= 0, 'price_not_positive', NULL),
            if(finite[6] < 0, 'negative_volume', NULL),
            if(list_max(finite[:4]) > finite[2] OR list_min(finite[:4]) < finite[3], 'outside_range', NULL)
        ]) AS rule_name
        FROM bars
    )
    SELECT ticker, source, rule_name, count(*) AS n_bars, min(trade_date) AS first_date,
           max(trade_date) AS last_date
    FROM verdicts WHERE rule_name IS NOT NULL GROUP BY ALL"""

TRADING_GAPS = f"""
    WITH steps AS (
        SELECT ticker, source, trade_date AS first_after,
               lag(trade_date) OVER (PARTITION BY ticker, source ORDER BY trade_date) AS last_before
        FROM (SELECT DISTINCT ticker, source, trade_date FROM price_bars WHERE {is_valid()})
    )
    SELECT ticker, source, last_before, first_after, count(*) AS missed_days
    FROM steps JOIN market_calendar ON calendar_date > last_before AND calendar_date < first_after
    WHERE is_open GROUP BY ALL HAVING missed_days >= 5"""
