"""Staging, star schema and mart models, implemented as lazy DataFrame transformations."""
