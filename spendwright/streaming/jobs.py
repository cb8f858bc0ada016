"""Registry of streaming job factories, each configuring its job from a warehouse."""

from collections.abc import Callable

from spendwright.streaming import archives, arrivals, transactions
from spendwright.streaming.runner import StreamingJob
from spendwright.warehouse import Warehouse

# The first job reads archive volumes; the others read raw rows.
JOBS: dict[str, Callable[[Warehouse], StreamingJob]] = {
    archives.DELIVERIES: lambda w: archives.ingest_job(w.settings.scope),
    transactions.CURRENT_TABLE: lambda w: transactions.current_job(),
    transactions.TOTALS_TABLE: lambda w: transactions.totals_job(w["ownership_spans"]),
    transactions.ALERTS_TABLE: lambda w: transactions.alerts_job(w.settings.thresholds),
    arrivals.ARRIVALS: lambda w: arrivals.arrivals_job(w.settings.thresholds),
}
