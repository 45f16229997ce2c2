"""DuckDB reference SQL for the returns and purchase replay jobs. The other jobs' outputs include fitted clusters."""

from marketlens.queries.inputs_sql import (
    FILE_CTES,
    RETURN_COLUMNS,
    feature_ctes,
    recommendation_ctes,
    returns_sql,
)

PREPARE_RETURNS_JOB = (
    f"WITH {FILE_CTES} SELECT {RETURN_COLUMNS} FROM ({returns_sql('file_bars')})"
)


def _purchase_replay_sql(year: int) -> str:
    cutoff = f"DATE '{year}-01-01'"
    prior_holdings = f"(SELECT *, 10 AS top_n, 0.6::DOUBLE AS threshold FROM holding_entries WHERE entry_date < {cutoff})"
    return f"""(
    WITH {feature_ctes(f"(FROM price_bars WHERE trade_date < {cutoff})")}, {recommendation_ctes(prior_holdings)},
    candidates AS (SELECT DISTINCT portfolio_id, etf_ticker FROM compared),
    holders AS (SELECT ticker AS etf_ticker, count(*) AS n_holders FROM symbols GROUP BY ALL),
    lists AS (
        SELECT portfolio_id, etf_ticker, 'similar' AS method, etf_rank FROM recommendations
        UNION ALL
        SELECT portfolio_id, etf_ticker, 'popular',
               row_number() OVER (PARTITION BY portfolio_id ORDER BY coalesce(n_holders, 0) DESC, etf_ticker)
        FROM candidates LEFT JOIN holders USING (etf_ticker)
    ),
    purchases AS (
        FROM candidates
        INTERSECT SELECT portfolio_id, upper(symbol) FROM holding_entries WHERE year(entry_date) = {year}
    ),
    settings AS (FROM unnest(['similar', 'popular']) a(method), unnest([1, 5, 10]) b(list_length)),
    judged AS (
        SELECT method, list_length, portfolio_id, count(*) AS n_purchases,
               count(*) FILTER (etf_rank <= list_length) AS n_hits,
               coalesce(1 / min(etf_rank) FILTER (etf_rank <= list_length), 0) AS reciprocal_rank
        FROM purchases JOIN settings ON true LEFT JOIN lists USING (portfolio_id, etf_ticker, method) GROUP BY ALL
    )
    SELECT {cutoff} AS cut_date, method, list_length, count(portfolio_id) AS n_judged, avg((n_hits > 0)::INT) AS hit_rate,
           avg(n_hits / n_purchases) AS mean_recall, avg(reciprocal_rank) AS mean_reciprocal_rank
    FROM settings LEFT JOIN judged USING (method, list_length) GROUP BY ALL)"""


PURCHASE_REPLAY_JOB = " UNION ALL ".join(map(_purchase_replay_sql, [2012, 2013, 2014]))
