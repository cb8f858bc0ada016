"""Readers for the publisher's files, and table storage."""
