"""Lazy ``DataFrame -> DataFrame`` transformations that work on any number of tickers at once."""
