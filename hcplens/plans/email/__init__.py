"""Email log analytics: event deduplication, engagement, per-email reports and sketches."""
