"""DuckDB reference SQL for the update queries, using full recomputation."""

from marketlens.queries.features_sql import MONTHLY_STATISTICS
from marketlens.queries.inputs_sql import (
    MERGE_CTES,
    RETURN_COLUMNS,
    feature_ctes,
    holdings_sql,
    recommendation_ctes,
    returns_sql,
)
from marketlens.queries.recommendations_sql import RECOMMEND_PORTFOLIOS

MERGE_BAR_UPDATES = f"WITH {MERGE_CTES} SELECT * FROM merged"

REFRESH_CLEANED_RETURNS = (
    f"WITH {MERGE_CTES} SELECT {RETURN_COLUMNS} FROM ({returns_sql('merged')})"
)

UPDATED_MONTHLY_STATISTICS = (
    f"WITH {MERGE_CTES}, {feature_ctes('merged')} SELECT * FROM monthly"
)

REFRESH_MONTHLY_STATISTICS = f"""
    SELECT ticker, source, year_month, later.monthly_mean_ret, later.monthly_std_ret,
           CASE WHEN earlier.monthly_mean_ret IS NULL THEN 'insert'
                WHEN later.monthly_mean_ret IS NULL THEN 'delete'
                ELSE 'update'
           END AS change_type
    FROM ({MONTHLY_STATISTICS}) earlier
    FULL JOIN ({UPDATED_MONTHLY_STATISTICS}) later USING (ticker, source, year_month)
    WHERE earlier.monthly_mean_ret IS DISTINCT FROM later.monthly_mean_ret
       OR earlier.monthly_std_ret IS DISTINCT FROM later.monthly_std_ret"""

RECOMMENDATION_CHANGES = f"""
    WITH earlier AS ({RECOMMEND_PORTFOLIOS}),
    later AS (
        WITH {MERGE_CTES}, {feature_ctes("merged")}, {recommendation_ctes(holdings_sql())}
        SELECT * FROM recommendations
    )
    SELECT portfolio_id, etf_ticker,
           CASE WHEN earlier.etf_rank IS NULL THEN 'entered'
                WHEN later.etf_rank IS NULL THEN 'left'
                ELSE 'moved'
           END AS change_type,
           earlier.etf_rank AS old_rank, later.etf_rank AS new_rank
    FROM earlier FULL JOIN later USING (portfolio_id, etf_ticker)
    WHERE earlier.etf_rank IS DISTINCT FROM later.etf_rank"""
