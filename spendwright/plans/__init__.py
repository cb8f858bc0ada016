"""Batch jobs that change stored tables: loading, building, refreshing and exporting.

Every step commits its tables atomically, so an interrupted job can safely be rerun.
"""
