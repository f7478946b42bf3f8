"""Input schemas, readers, sinks and incrementally maintained tables."""
