"""DuckDB reference SQL for each stream's output table after the entire feed has been processed."""

from marketlens.queries.inputs_sql import (
    FEATURE_CTES,
    FILE_CTES,
    MERGE_CTES,
    is_valid,
    returns_sql,
)
from marketlens.queries.recommendations_sql import RECOMMEND_REQUESTS
from marketlens.queries.updates_sql import UPDATED_MONTHLY_STATISTICS

STREAM_PRICE_FILES = f"""
    WITH {FILE_CTES}
    SELECT ticker, source, count(*) AS n_bars, count(*) FILTER ({is_valid()}) AS n_valid,
           min(trade_date) AS start_date, max(trade_date) AS end_date, n_valid >= 252 AS is_eligible
    FROM file_bars GROUP BY ticker, source"""

STREAM_BAR_UPSERTS = (
    f"WITH {MERGE_CTES} SELECT * FROM merged WHERE update_id IS NOT NULL"
)

STREAM_LOG_RETURNS = f"""
    WITH {MERGE_CTES}
    SELECT ticker, source, trade_date, close_price, previous AS previous_close, log_return
    FROM ({returns_sql("merged", min_days=0)}) WHERE update_id IS NOT NULL"""

STREAM_MONTHLY_STATISTICS = UPDATED_MONTHLY_STATISTICS

STREAM_FEED_PROFILE = f"""
    SELECT published_at::DATE AS published_date, source, count(*) AS n_updates,
           count(DISTINCT ticker) AS n_tickers, count(*) FILTER (is_delete) AS n_deletes,
           count(*) FILTER (trade_date < published_at::DATE) AS n_late,
           count(*) FILTER (NOT is_delete AND {is_valid()} IS NOT TRUE) AS n_invalid
    FROM (SELECT DISTINCT * FROM bar_updates) GROUP BY ALL"""

STREAM_RECOMMEND_REQUESTS = f"""
    WITH lists AS (
        SELECT request_id, count(*) AS n, string_agg(etf_ticker, ',' ORDER BY etf_rank) AS etf_tickers,
               arg_min(avg_distance, etf_rank) AS best_distance
        FROM ({RECOMMEND_REQUESTS}) GROUP BY ALL
    ),
    resolved AS (
        WITH {FEATURE_CTES}
        SELECT request_id FROM (SELECT request_id, unnest(user_tickers) AS symbol FROM etf_requests)
        JOIN indexed ON ticker = upper(symbol)
    )
    SELECT DISTINCT request_id,
           CASE WHEN top_n < 1 OR distance_threshold NOT BETWEEN 0 AND 1 THEN 'rejected'
                WHEN request_id NOT IN (FROM resolved) THEN 'no_holding'
                WHEN n IS NULL THEN 'no_match'
                ELSE 'answered'
           END AS status,
           coalesce(n, 0) AS n_etfs, etf_tickers, best_distance
    FROM etf_requests LEFT JOIN lists USING (request_id)"""
