"""Supplier entity resolution: evidence for writing and validating ownership rules."""
