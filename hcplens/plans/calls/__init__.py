"""Field call analytics: planned versus actual visits."""
