"""Cross-channel analysis of calls, email opens and KOL events, and the sales response to them."""
