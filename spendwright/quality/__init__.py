"""Data tests, reconciliations, profiles and load monitoring."""
