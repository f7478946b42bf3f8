"""The as-of date, lookback windows and weekly calendar."""
