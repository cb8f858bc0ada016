"""The dashboard: its seven tables, its measures and the queries behind its pages."""
