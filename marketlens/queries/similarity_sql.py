"""Brute-force DuckDB reference SQL for the similarity queries."""

from marketlens.queries.inputs_sql import DISTANCE_CTES, FEATURE_CTES, SIGNATURE_CTES

_IS_HOLDING_NEIGHBOUR = """
    ticker IN (SELECT upper(symbol) FROM holdings) AND other_source = 'ETF' AND other_ticker <> ticker
    AND distance < 0.6"""

RESOLVE_HOLDINGS = f"""
    WITH {FEATURE_CTES}
    SELECT *, (SELECT count(*) FROM indexed WHERE ticker = symbol) AS n_instruments,
           CASE WHEN symbol IN (SELECT ticker FROM indexed) THEN 'matched'
                WHEN symbol IN (SELECT ticker FROM returns) THEN 'no_bits'
                WHEN symbol IN (SELECT ticker FROM price_bars) THEN 'cleaned_out'
                ELSE 'unknown'
           END AS status
    FROM (SELECT portfolio_id, upper(symbol) AS symbol, count(*) AS n_entries FROM holdings GROUP BY 1, 2)
    WHERE symbol IS NOT NULL"""

HOLDING_ETF_NEIGHBOURS = f"""
    WITH {DISTANCE_CTES}
    SELECT ticker AS input_ticker, source AS input_source, other_ticker AS etf_ticker, n_shared, n_either,
           distance
    FROM distances WHERE {_IS_HOLDING_NEIGHBOUR}"""

HOLDING_ETF_NEIGHBOURS_MINHASH = f"""
    WITH {DISTANCE_CTES}, {SIGNATURE_CTES}
    SELECT ticker AS input_ticker, source AS input_source, other_ticker AS etf_ticker, distance
    FROM distances NATURAL JOIN collisions WHERE {_IS_HOLDING_NEIGHBOUR}"""

MINHASH_RECALL_REPORT = f"""
    WITH {DISTANCE_CTES}, {SIGNATURE_CTES},
    pairs AS (
        SELECT distance < 0.6 AS is_true, first_table
        FROM distances NATURAL LEFT JOIN collisions WHERE source = 'STOCK' AND other_source = 'ETF'
    )
    SELECT n::INT AS n_tables, count(is_true) AS n_pairs, count(*) FILTER (is_true) AS n_true,
           count(*) FILTER (first_table < n) AS n_candidates,
           count(*) FILTER (first_table < n AND is_true) AS n_found, n_found / nullif(n_true, 0) AS recall
    FROM range(1, 11) counts(n) LEFT JOIN pairs ON true GROUP BY n"""

NEAREST_ETFS_PER_STOCK = f"""
    WITH {DISTANCE_CTES}
    SELECT ticker, other_ticker AS etf_ticker,
           row_number() OVER (PARTITION BY ticker ORDER BY distance, other_ticker)::INT AS etf_rank, distance
    FROM distances WHERE source = 'STOCK' AND other_source = 'ETF' AND other_ticker <> ticker
    QUALIFY etf_rank <= 10"""

NEAREST_ETFS_BY_COSINE = f"""
    WITH {FEATURE_CTES},
    vectors AS (
        SELECT ticker, source, list(z_score ORDER BY feature_index) AS vector
        FROM scaled GROUP BY ALL HAVING bool_or(z_score <> 0)
    ),
    pairs AS (
        SELECT a.ticker, b.ticker AS etf_ticker,
               round(list_cosine_distance(a.vector, b.vector), 6) + 0.0 AS cosine_distance
        FROM vectors a JOIN vectors b ON a.source = 'STOCK' AND b.source = 'ETF' AND a.ticker <> b.ticker
    )
    SELECT ticker, etf_ticker,
           row_number() OVER (PARTITION BY ticker ORDER BY cosine_distance, etf_ticker)::INT AS etf_rank,
           cosine_distance
    FROM pairs QUALIFY etf_rank <= 10"""

ETF_SUBSTITUTE_GROUPS = f"""
    WITH RECURSIVE {DISTANCE_CTES},
    links AS (
        SELECT ticker, other_ticker FROM distances
        WHERE source = 'ETF' AND other_source = 'ETF' AND distance < 0.25
    ),
    chains(ticker, reached) AS (
        SELECT * FROM links
        UNION
        SELECT chains.ticker, other_ticker FROM chains JOIN links ON links.ticker = reached
    )
    SELECT ticker AS etf_ticker, min(reached) AS group_ticker, count(*) AS group_size,
           (SELECT count(*) - 1 FROM links WHERE links.ticker = chains.ticker) AS n_links
    FROM chains GROUP BY ticker"""
