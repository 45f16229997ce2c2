"""Column names and table schemas shared by all jobs.

An *instrument* is a (ticker, source) pair. A *bar* is an instrument's prices and volume for one day.
"""

STOCK = "STOCK"
ETF = "ETF"

INSTRUMENT_KEY = ["ticker", "source"]
BAR_KEY = [*INSTRUMENT_KEY, "trade_date"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "adj_close"]
BAR_VALUES = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUES]

MONTH_KEY = [*INSTRUMENT_KEY, "year_month"]
MONTHLY_VALUES = ["monthly_mean_ret", "monthly_std_ret"]

BARS_SCHEMA = (
    "ticker string, source string, trade_date date, open_price double, high_price double, "
    "low_price double, close_price double, adj_close double, volume double"
)
BAR_UPDATES_SCHEMA = (
    f"update_id bigint, published_at timestamp_ntz, is_delete boolean, {BARS_SCHEMA}"
)
RETURNS_SCHEMA = "trade_date date, ticker string, source string, close_price double, volume double, log_return double"
MONTHLY_STATISTICS_SCHEMA = "ticker string, source string, year_month string, monthly_mean_ret double, monthly_std_ret double"
PRICE_FILES_SCHEMA = "file_path string, file_text string"
HOLDINGS_SCHEMA = "portfolio_id bigint, symbol string"
HOLDING_ENTRIES_SCHEMA = f"{HOLDINGS_SCHEMA}, entry_date date"
ETF_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, user_tickers array<string>, top_n int, "
    "distance_threshold double"
)
LISTINGS_SCHEMA = "ticker string, source string, security_name string, sector string"
MARKET_CALENDAR_SCHEMA = "calendar_date date, is_open boolean"
