"""CLI entry point for ``python -m spendwright`` and ``spark-submit``."""

from spendwright.cli import main

raise SystemExit(main())
