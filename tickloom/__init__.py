"""Market-tick analytics on Spark: ingest exchange tickers, build bars, raise alerts."""
