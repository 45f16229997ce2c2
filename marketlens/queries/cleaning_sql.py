"""Reference DuckDB SQL for the cleaning queries."""

from marketlens.queries.inputs_sql import (
    RETURN_COLUMNS,
    RETURNS_CTE,
    is_valid,
    returns_sql,
)

_MOST_COMPLETE_FIRST = ", ".join(
    f"isnan({name}) NULLS LAST, {name} DESC"
    for name in [
        "volume",
        "close_price",
        "adj_close",
        "high_price",
        "low_price",
        "open_price",
    ]
)

CLEAN_LOG_RETURNS = f"WITH {RETURNS_CTE} SELECT {RETURN_COLUMNS} FROM returns"

ADJUSTED_LOG_RETURNS = f"""
    SELECT trade_date, ticker, source, adj_close, volume, log_return
    FROM ({returns_sql("price_bars", "adj_close")})"""

CLEANING_FUNNEL = f"""
    WITH {RETURNS_CTE},
    fates AS (
        SELECT ticker, source,
               CASE WHEN trade_date IS NULL OR trade_date < DATE '2010-01-01' THEN 'early'
                    WHEN close_price IS NULL THEN 'no_close'
                    WHEN volume IS NULL OR volume <= 0 THEN 'not_traded'
                    WHEN count_if({is_valid()}) OVER (PARTITION BY ticker, source) < 252 THEN 'short'
                    ELSE 'eligible'
               END AS fate
        FROM price_bars
    )
    SELECT ticker, source, count(*) AS n_bars, count(*) FILTER (fate = 'early') AS n_early,
           count(*) FILTER (fate = 'no_close') AS n_no_close,
           count(*) FILTER (fate = 'not_traded') AS n_not_traded,
           count(*) FILTER (fate = 'short') AS n_short_history,
           count(*) FILTER (fate = 'eligible') - coalesce(max(n_returns), 0) AS n_no_return,
           coalesce(max(n_returns), 0) AS n_kept, bool_or(fate = 'eligible') AS is_eligible
    FROM fates
    LEFT JOIN (SELECT ticker, source, count(*) AS n_returns FROM returns GROUP BY ALL) USING (ticker, source)
    GROUP BY ALL"""

CLEANING_PARAMETER_GRID = """
    WITH floors AS (SELECT make_date(year::INT, 1, 1) AS min_date FROM range(2009, 2013) years(year)),
    grid AS (SELECT min_date, unnest([126, 252, 504]) AS min_days FROM floors),
    histories AS (
        SELECT min_date AS since, ticker, source, count(*) AS n
        FROM price_bars JOIN floors ON trade_date >= min_date
        WHERE close_price IS NOT NULL AND volume > 0 GROUP BY ALL
    )
    SELECT min_date, min_days, count(n) AS n_instruments, count(*) FILTER (source = 'ETF') AS n_etfs,
           coalesce(sum(n), 0)::BIGINT AS n_bars
    FROM grid LEFT JOIN histories ON since = min_date AND n >= min_days GROUP BY ALL"""

FINAL_DAILY_BARS = f"""
    SELECT *, count(*) OVER (PARTITION BY ticker, source, trade_date) AS n_versions
    FROM price_bars WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, source, trade_date ORDER BY {_MOST_COMPLETE_FIRST}) = 1"""

SPLIT_DISTORTED_RETURNS = f"""
    SELECT ticker, source, trade_date, ln(close_price / lag(close_price) OVER history) AS close_return,
           ln(adj_close / lag(adj_close) OVER history) AS adjusted_return,
           exp(adjusted_return - close_return) AS implied_ratio
    FROM ({FINAL_DAILY_BARS})
    WHERE trade_date >= DATE '2010-01-01' AND least(close_price, adj_close, volume) > 0
      AND isfinite(close_price) AND isfinite(adj_close) AND isfinite(volume)
    WINDOW history AS (PARTITION BY ticker, source ORDER BY trade_date)
    QUALIFY abs(adjusted_return - close_return) > 0.1"""

RETURN_OUTLIERS = f"""
    WITH {RETURNS_CTE}
    SELECT ticker, source, trade_date, log_return,
           (log_return - avg(log_return) OVER history) / stddev_samp(log_return) OVER history AS z_score
    FROM returns WHERE isfinite(log_return)
    WINDOW history AS (PARTITION BY ticker, source)
    QUALIFY min(log_return) OVER history < max(log_return) OVER history AND abs(z_score) > 6"""
