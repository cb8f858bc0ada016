"""Structured Streaming jobs that incrementally update tables as archives and raw rows arrive.

The publisher corrects records years later, so no watermark could safely evict state. State is
therefore persisted in stored tables, and each micro-batch merges only its changes. The final tables
do not depend on batch boundaries, arrival order or restarts.
"""
