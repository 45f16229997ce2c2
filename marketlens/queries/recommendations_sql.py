"""Brute-force DuckDB reference SQL for the recommendation queries."""

from marketlens.queries.inputs_sql import (
    FEATURE_CTES,
    RECOMMENDATION_CTES,
    SIGNATURE_CTES,
    feature_ctes,
    holdings_sql,
    recommendation_ctes,
    returns_sql,
)

_ONE_PORTFOLIO = """(
    SELECT 0 AS portfolio_id, unnest(['tkazqv', 'TKEZRW', 'Tkozpx', 'TKAZQV', 'NOSUCH']) AS symbol,
           10 AS top_n, 0.6::DOUBLE AS threshold)"""

_ACCEPTED_REQUESTS = """(
    SELECT request_id AS portfolio_id, unnest(user_tickers) AS symbol, coalesce(top_n, 10) AS top_n,
           coalesce(distance_threshold, 0.6) AS threshold
    FROM etf_requests WHERE threshold BETWEEN 0 AND 1)"""

_SHARES_A_HASH = "(ticker, source, etf_ticker) IN (SELECT (ticker, source, other_ticker) FROM collisions)"

RECOMMEND_PORTFOLIOS = f"WITH {RECOMMENDATION_CTES} SELECT * FROM recommendations"

RECOMMEND_PORTFOLIOS_MINHASH = f"""
    WITH {FEATURE_CTES}, {SIGNATURE_CTES}, {recommendation_ctes(holdings_sql(), may_match=_SHARES_A_HASH)}
    SELECT * FROM recommendations"""

RECOMMEND_ONE_PORTFOLIO = f"""
    WITH {FEATURE_CTES}, {recommendation_ctes(_ONE_PORTFOLIO)}
    SELECT * EXCLUDE (portfolio_id) FROM recommendations ORDER BY etf_rank"""

RECOMMEND_REQUESTS = f"""
    WITH {FEATURE_CTES}, {recommendation_ctes(_ACCEPTED_REQUESTS)}
    SELECT * RENAME (portfolio_id AS request_id) FROM recommendations"""

RECOMMEND_BY_ALL_HOLDINGS = f"""
    WITH {FEATURE_CTES}, {recommendation_ctes(holdings_sql(threshold=2))}
    SELECT * RENAME (n_matched AS n_holdings) FROM recommendations"""

RECOMMEND_BY_RETURN_SIGN = f"""
    WITH {FEATURE_CTES},
    gains AS (
        SELECT ticker, source, string_agg((raw_value > 0)::INT, '' ORDER BY feature_index)::BIT AS bits
        FROM features WHERE statistic = 'mean' GROUP BY ALL HAVING max(raw_value) > 0
    ),
    {recommendation_ctes(holdings_sql(), "gains")}
    SELECT * FROM recommendations"""

THRESHOLD_COVERAGE = f"""
    WITH {RECOMMENDATION_CTES},
    levels AS (SELECT unnest([0.3, 0.4, 0.5, 0.6, 0.7])::DOUBLE AS level),
    served AS (
        SELECT level, portfolio_id, count(DISTINCT etf_ticker) AS n_etfs
        FROM compared JOIN levels ON distance < level GROUP BY ALL
    )
    SELECT level AS threshold, (SELECT count(DISTINCT portfolio_id) FROM holdings) AS n_portfolios,
           (SELECT count(DISTINCT portfolio_id) FROM held) AS n_resolved, count(n_etfs) AS n_served,
           count(*) FILTER (n_etfs >= 10) AS n_full
    FROM levels LEFT JOIN served USING (level) GROUP BY level"""

EXPLAIN_RECOMMENDATIONS = f"""
    WITH {RECOMMENDATION_CTES}
    SELECT portfolio_id, etf_ticker, ticker AS input_ticker, source AS input_source, distance,
           distance < threshold AS is_match,
           length(replace(left(shared_bits, length(shared_bits) // 2), '0', ''))::INT AS shared_mean_bits,
           length(replace(right(shared_bits, length(shared_bits) // 2), '0', ''))::INT AS shared_std_bits
    FROM recommendations JOIN compared USING (portfolio_id, etf_ticker)"""

ETF_RECOMMENDATION_REACH = f"""
    WITH {RECOMMENDATION_CTES}
    SELECT ticker AS etf_ticker, count(etf_rank) AS n_recommended, count(*) FILTER (etf_rank = 1) AS n_first,
           avg(etf_rank) AS mean_rank,
           (SELECT count(*) FROM symbols WHERE symbols.ticker = indexed.ticker) AS n_holders
    FROM indexed LEFT JOIN recommendations ON recommendations.etf_ticker = ticker
    WHERE source = 'ETF' GROUP BY ticker"""

RECOMMENDATION_SECTOR_AGREEMENT = f"""
    WITH {RECOMMENDATION_CTES},
    portfolios AS (
        SELECT portfolio_id, sector AS portfolio_sector
        FROM held JOIN listings USING (ticker, source) WHERE sector IS NOT NULL GROUP BY portfolio_id, sector
        QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY count(*) DESC, sector) = 1
    )
    SELECT portfolio_sector, count(DISTINCT portfolio_id) AS n_portfolios,
           count(etf_ticker) AS n_recommendations, count(sector) AS n_labelled,
           count(*) FILTER (sector = portfolio_sector) AS n_same, n_same / nullif(n_labelled, 0) AS agreement
    FROM portfolios
    LEFT JOIN recommendations USING (portfolio_id)
    LEFT JOIN listings ON ticker = etf_ticker AND source = 'ETF'
    GROUP BY portfolio_sector"""

RECOMMENDATION_BACKTEST = f"""
    WITH {feature_ctes("(FROM price_bars WHERE trade_date < DATE '2013-01-01')")},
    {recommendation_ctes(holdings_sql())},
    days AS (
        SELECT ticker, source, trade_date, sum(log_return) AS day_return
        FROM ({returns_sql("price_bars")})
        WHERE trade_date >= DATE '2013-01-01' AND isfinite(log_return) GROUP BY ALL
    ),
    portfolio_days AS (
        SELECT portfolio_id, trade_date, avg(day_return) AS portfolio_return
        FROM held JOIN days USING (ticker, source) GROUP BY ALL
    ),
    outcomes AS (
        SELECT portfolio_id, etf_ticker, count(*) AS n_common,
               if(min(day_return) < max(day_return) AND min(portfolio_return) < max(portfolio_return),
                  corr(day_return, portfolio_return), NULL) AS correlation
        FROM recommendations
        JOIN portfolio_days USING (portfolio_id)
        JOIN days ON ticker = etf_ticker AND source = 'ETF' AND days.trade_date = portfolio_days.trade_date
        GROUP BY ALL
    )
    SELECT portfolio_id, etf_ticker, etf_rank, coalesce(n_common, 0) AS n_days, correlation
    FROM recommendations LEFT JOIN outcomes USING (portfolio_id, etf_ticker)"""
