"""HCP features, scores and personas, with snapshot history and reports."""
