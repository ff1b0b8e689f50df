"""Job market and data collection analytics. No daily task depends on this package."""
