"""Spend, sensitivity and sourcing analyses that supplement the dashboard."""
