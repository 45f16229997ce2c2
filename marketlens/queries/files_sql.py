"""DuckDB reference SQL for the raw price file queries."""

from marketlens.queries.inputs_sql import (
    BAR_COLUMNS,
    FILE_CTES,
    parse_date_sql,
    parse_number_sql,
)

_FAULTS = f"""
    faults AS (
        SELECT file_path, line_number,
               CASE WHEN len(fields) <> 7 THEN 'field_count'
                    WHEN fields[1] NOT IN ('', 'null') AND {parse_date_sql("fields[1]")} IS NULL THEN 'bad_date'
                    WHEN list_bool_or([f NOT IN ('', 'null') AND {parse_number_sql("f")} IS NULL FOR f IN fields[2:]])
                        THEN 'bad_number'
               END AS reason,
               line_text
        FROM data_lines WHERE reason IS NOT NULL
    )"""

INGEST_PRICE_FILES = f"WITH {FILE_CTES} SELECT {BAR_COLUMNS} FROM file_bars"

PRICE_LINE_QUARANTINE = f"WITH {FILE_CTES}, {_FAULTS} SELECT * FROM faults"

PRICE_FILE_AUDIT = f"""
    WITH {FILE_CTES}, {_FAULTS}
    SELECT file_path,
           CASE WHEN file_path NOT IN (SELECT file_path FROM file_lines) THEN 'ignored'
                WHEN has_header IS NULL THEN 'empty'
                WHEN NOT has_header THEN 'bad_header'
                ELSE 'loaded'
           END AS status,
           coalesce(n_bars, 0) AS n_rows, coalesce(n_faults, 0) AS n_malformed, first_date, last_date
    FROM price_files
    LEFT JOIN headers USING (file_path)
    LEFT JOIN (SELECT file_path, count(*) AS n_faults FROM faults GROUP BY ALL) USING (file_path)
    LEFT JOIN (
        SELECT file_path, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date
        FROM file_bars GROUP BY ALL
    ) USING (file_path)"""

PRICE_FILE_COLUMN_TYPES = f"""
    WITH {FILE_CTES},
    kinds AS (
        SELECT source, column_name,
               CASE WHEN coalesce(field, '') = '' THEN 'empty'
                    WHEN {parse_date_sql("field")} IS NOT NULL THEN 'date'
                    WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN 'integer'
                    WHEN {parse_number_sql("field")} IS NOT NULL THEN 'decimal'
                    ELSE 'text'
               END AS kind
        FROM (
            SELECT source, unnest(fields[:7]) AS field,
                   unnest(['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']) AS column_name
            FROM data_lines
        )
    )
    SELECT source, column_name, count(*) FILTER (kind = 'empty') AS n_empty,
           count(*) FILTER (kind = 'date') AS n_date, count(*) FILTER (kind = 'integer') AS n_integer,
           count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text,
           CASE WHEN bool_and(kind = 'date') FILTER (kind <> 'empty') THEN 'date'
                WHEN bool_and(kind = 'integer') FILTER (kind <> 'empty') THEN 'integer'
                WHEN bool_and(kind IN ('integer', 'decimal')) FILTER (kind <> 'empty') THEN 'double'
                ELSE 'string'
           END AS inferred_type
    FROM kinds GROUP BY ALL"""

RECONCILE_FILES_WITH_BARS = f"""
    WITH {FILE_CTES},
    closes AS (
        SELECT ticker, source, trade_date,
               list(DISTINCT close_price ORDER BY close_price) FILTER (file_path IS NOT NULL) AS in_file,
               list(DISTINCT close_price ORDER BY close_price) FILTER (file_path IS NULL) AS in_store
        FROM (FROM file_bars UNION ALL BY NAME FROM price_bars)
        WHERE trade_date IS NOT NULL AND NOT isnan(close_price) GROUP BY ALL
    ),
    spans AS (
        SELECT ticker, source, min(trade_date) AS first_date, max(trade_date) AS last_date
        FROM closes WHERE in_file IS NOT NULL GROUP BY ALL
    )
    SELECT ticker, source, first_date, last_date, count(*) FILTER (in_file = in_store) AS n_same,
           count(*) FILTER (in_file <> in_store) AS n_different,
           count(*) FILTER (in_store IS NULL) AS n_only_file, count(*) FILTER (in_file IS NULL) AS n_only_stored
    FROM closes JOIN spans USING (ticker, source)
    WHERE trade_date BETWEEN first_date AND last_date GROUP BY ALL"""
