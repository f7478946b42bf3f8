"""Canonical HCP roster, registration conflicts and identity resolution."""
