"""Column groups shared across the library.

Price data is a long-format table keyed by ``(ticker, trade_date)``. Scored news is a long-format
table with ``headline_id``, ``ticker``, ``published_date`` and one probability per sentiment class.
"""

BAR_KEY = ("ticker", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "adj_close", "volume")
SENTIMENT_CLASSES = ("neg", "neu", "pos")
