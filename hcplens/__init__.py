"""Scores, personas and commercial analytics for healthcare professionals (HCPs), on Spark."""

__version__ = "0.1.0"
