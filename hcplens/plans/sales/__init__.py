"""Weekly sales: features, the gap-filled time series, rankings, trends and market reports."""
