"""Common table expressions for the stages that most queries start from, in DuckDB's SQL.

The statements in the ``*_sql`` modules say plainly what each query returns, with no regard for
scale. They run over views named after the input tables, and the tests compare the queries with them.
"""


def is_valid(price: str = "close_price") -> str:
    return f"(trade_date >= DATE '2010-01-01' AND {price} IS NOT NULL AND volume > 0)"


def returns_sql(bars: str, price: str = "close_price", min_days: int = 252) -> str:
    """The valid bars that have a return, with ``previous`` and ``log_return``."""
    return f"""
    SELECT *, ln({price} / previous) AS log_return
    FROM (
        SELECT *,
               lag({price}) OVER (PARTITION BY ticker, source ORDER BY trade_date, {price}, volume) AS previous,
               count(*) OVER (PARTITION BY ticker, source) AS n_valid
        FROM {bars} WHERE {is_valid(price)}
    )
    WHERE n_valid >= {min_days} AND {price} > 0 AND previous > 0 AND {price} / previous > 0"""


def monthly_statistics_sql(returns: str) -> str:
    return f"""
    SELECT ticker, source, strftime(trade_date, '%Y-%m') AS year_month,
           if(bool_and(isfinite(log_return)), round(avg(log_return), 6), 0) + 0.0 AS monthly_mean_ret,
           if(bool_and(isfinite(log_return)) AND count(*) > 1,
              round(stddev_samp(log_return) FILTER (isfinite(log_return)), 6), 0) AS monthly_std_ret
    FROM {returns} GROUP BY ALL"""


def feature_ctes(bars: str) -> str:
    """Defines returns, monthly, features, scaled, bit_sets and indexed."""
    return f"""
    returns AS ({returns_sql(bars)}),
    monthly AS ({monthly_statistics_sql("returns")}),
    features AS (
        SELECT ticker, source, statistic, statistic || '_' || year_month AS feature_name,
               (dense_rank() OVER (ORDER BY statistic, year_month) - 1)::INT AS feature_index,
               coalesce(if(statistic = 'mean', monthly_mean_ret, monthly_std_ret), 0) AS raw_value,
               monthly_mean_ret IS NULL AS is_filled
        FROM (SELECT DISTINCT ticker, source FROM monthly)
        JOIN (SELECT DISTINCT year_month, unnest(['mean', 'std']) AS statistic FROM monthly) ON true
        LEFT JOIN monthly USING (ticker, source, year_month)
    ),
    scaled AS (
        SELECT *, avg(raw_value) OVER feature AS feature_mean,
               if(min(raw_value) OVER feature < max(raw_value) OVER feature,
                  stddev_samp(raw_value) OVER feature, 0) AS feature_std,
               if(feature_std > 0, (raw_value - feature_mean) / feature_std, 0) AS z_score,
               raw_value::DECIMAL(18, 6) * count(*) OVER feature
                   > sum(raw_value::DECIMAL(18, 6)) OVER feature AS is_set
        FROM features WINDOW feature AS (PARTITION BY feature_index)
    ),
    bit_sets AS (
        SELECT ticker, source, string_agg(is_set::INT, '' ORDER BY feature_index) AS bit_string,
               count_if(is_set)::INT AS n_bits
        FROM scaled GROUP BY ALL
    ),
    indexed AS (SELECT ticker, source, bit_string::BIT AS bits FROM bit_sets WHERE n_bits > 0)"""


def distances_sql(instruments: str) -> str:
    """From each instrument to each one, itself included."""
    return f"""
    SELECT a.ticker, a.source, b.ticker AS other_ticker, b.source AS other_source,
           (a.bits & b.bits)::VARCHAR AS shared_bits,
           bit_count(a.bits & b.bits)::INT AS n_shared, bit_count(a.bits | b.bits)::INT AS n_either,
           (n_either - n_shared) / n_either AS distance
    FROM {instruments} a, {instruments} b"""


def holdings_sql(threshold: float = 0.6) -> str:
    return f"(SELECT *, 10 AS top_n, {threshold}::DOUBLE AS threshold FROM holdings)"


def recommendation_ctes(
    holdings: str, instruments: str = "indexed", may_match: str = "true"
) -> str:
    """Defines symbols, held, compared and recommendations, for holdings with a top_n and a threshold."""
    return f"""
    symbols AS (
        SELECT DISTINCT portfolio_id, upper(symbol) AS ticker, top_n, threshold FROM {holdings}
    ),
    held AS (SELECT symbols.*, source FROM symbols JOIN {instruments} USING (ticker)),
    compared AS (
        SELECT held.*, other_ticker AS etf_ticker, distance, shared_bits
        FROM held JOIN ({distances_sql(instruments)}) USING (ticker, source)
        ANTI JOIN symbols own ON own.portfolio_id = held.portfolio_id AND own.ticker = other_ticker
        WHERE other_source = 'ETF'
    ),
    recommendations AS (
        SELECT portfolio_id, etf_ticker,
               row_number() OVER (PARTITION BY portfolio_id ORDER BY avg_distance, etf_ticker)::INT AS etf_rank,
               avg_distance, n_matched
        FROM (
            SELECT portfolio_id, top_n, etf_ticker, round(avg(distance) + 1e-12, 4) AS avg_distance,
                   count(*) AS n_matched
            FROM compared WHERE distance < threshold AND {may_match} GROUP BY ALL
        )
        QUALIFY etf_rank <= top_n
    )"""


def parse_date_sql(text: str) -> str:
    return f"if(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), try_cast({text} AS DATE), NULL)"


def parse_number_sql(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)"
    )


RETURN_COLUMNS = "trade_date, ticker, source, close_price, volume, log_return"
BAR_COLUMNS = "ticker, source, trade_date, open_price, high_price, low_price, close_price, adj_close, volume"

RETURNS_CTE = f"returns AS ({returns_sql('price_bars')})"
FEATURE_CTES = feature_ctes("price_bars")
DISTANCE_CTES = f"{FEATURE_CTES}, distances AS ({distances_sql('indexed')})"
RECOMMENDATION_CTES = f"{FEATURE_CTES}, {recommendation_ctes(holdings_sql())}"

# Table number, multiplier and offset of the ten hash functions that MLlib draws from seed 42.
SIGNATURE_CTES = """
    hash_functions(hash_table, a, b) AS (VALUES
        (0, 1562431131, 117392763), (1, 1467211249, 102948884), (2, 662969971, 2023087525),
        (3, 595021506, 1519796918), (4, 1429255520, 196118093), (5, 1939977183, 969067502),
        (6, 791955277, 819572292), (7, 592164477, 1482678032), (8, 995688457, 1636576170),
        (9, 1681268744, 1974241400)
    ),
    signatures AS (
        SELECT ticker, source, hash_table, min(((1 + feature_index)::BIGINT * a + b) % 2038074743) AS hash_value
        FROM scaled, hash_functions WHERE is_set GROUP BY ALL
    ),
    collisions AS (
        SELECT a.ticker, a.source, b.ticker AS other_ticker, b.source AS other_source,
               min(hash_table) AS first_table
        FROM signatures a JOIN signatures b USING (hash_table, hash_value)
        WHERE b.source = 'ETF' GROUP BY ALL
    )"""

FILE_CTES = f"""
    file_lines AS (
        SELECT file_path, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT file_path,
                   regexp_split_to_array(regexp_replace(file_text, '^\\x{{FEFF}}', ''), '\\r?\\n') AS lines
            FROM price_files WHERE regexp_full_match(file_path, '(stocks|etfs)/[^/]+\\.csv')
        )
    ),
    headers AS (
        SELECT file_path, min(line_number) AS header_number,
               arg_min(line_text, line_number) = 'Date,Open,High,Low,Close,Adj Close,Volume' AS has_header
        FROM file_lines WHERE line_text <> '' GROUP BY ALL
    ),
    data_lines AS (
        SELECT file_lines.*, string_split(line_text, ',') AS fields,
               left(split_part(file_path, '/', 2), -4) AS ticker,
               if(starts_with(file_path, 'etfs/'), 'ETF', 'STOCK') AS source
        FROM file_lines JOIN headers USING (file_path)
        WHERE has_header AND line_number > header_number AND line_text <> ''
    ),
    file_bars AS (
        SELECT file_path, ticker, source, {parse_date_sql("fields[1]")} AS trade_date,
               {parse_number_sql("fields[2]")} AS open_price, {parse_number_sql("fields[3]")} AS high_price,
               {parse_number_sql("fields[4]")} AS low_price, {parse_number_sql("fields[5]")} AS close_price,
               {parse_number_sql("fields[6]")} AS adj_close, {parse_number_sql("fields[7]")} AS volume
        FROM data_lines
    )"""

MERGE_CTES = f"""
    winners AS (
        SELECT * FROM bar_updates WHERE trade_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY ticker, source, trade_date ORDER BY published_at DESC, update_id DESC) = 1
    ),
    merged AS (
        SELECT {BAR_COLUMNS}, update_id FROM winners WHERE NOT is_delete
        UNION ALL
        SELECT {BAR_COLUMNS}, NULL FROM price_bars ANTI JOIN winners USING (ticker, source, trade_date)
    )"""
