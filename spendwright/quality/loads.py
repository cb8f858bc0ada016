"""Load monitoring: load log totals, stored row counts and gaps in monthly coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money, periods
from spendwright.models.staging import IS_VALID
from spendwright.operators.joins import build_placeholder_rows, union_all
from spendwright.session import materialize
from spendwright.sources.archives import get_latest_editions


def compute_yearly_load_totals(
    load_log: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Sum rows and obligations per year from the latest log entry of each agency's latest file."""
    entries = get_latest_editions(
        load_log, "source_file", "loaded_at", first_year, last_year
    )
    placeholders = build_placeholder_rows(
        load_log.sparkSession, "fiscal_year", range(first_year, last_year + 1)
    )
    combined = union_all([entries, placeholders])
    return combined.groupBy("fiscal_year").agg(
        F.expr("count(source_file) AS files"),
        F.expr("coalesce(sum(rows_loaded), 0) AS rows_loaded"),
        money.sum_or_zero("net_obligation_loaded").alias("net_obligation"),
        F.expr("max(loaded_at) AS last_loaded_at"),
    )


def compute_daily_load_health(
    load_log: DataFrame, raw: DataFrame, latest_records: DataFrame
) -> DataFrame:
    """Return logged load metrics and counts of the rows still in the raw table, per UTC day."""

    def group_by_load_date(df: DataFrame, timestamp_column: str):
        return df.groupBy(periods.to_utc_date(timestamp_column).alias("load_date"))

    entries = load_log.distinct().selectExpr(
        "*", "loaded_at > min(loaded_at) OVER (PARTITION BY source_file) AS is_reload"
    )
    log_metrics = group_by_load_date(entries, "loaded_at").agg(
        F.expr("count(*) AS loads"),
        F.expr("count(DISTINCT source_file) AS files"),
        F.expr("count_if(is_reload) AS reloads"),
        F.expr("count_if(rows_loaded = 0) AS empty_loads"),
        F.expr("sum(rows_read) AS rows_read"),
        F.expr("sum(rows_loaded) AS rows_loaded"),
        money.total("net_obligation_loaded").alias("net_obligation_loaded"),
    )
    raw_counts = group_by_load_date(raw, "_loaded_at").agg(
        F.expr("count(*) AS stored_rows")
    )
    latest_counts = group_by_load_date(latest_records, "_loaded_at").agg(
        F.expr("count(*) AS current_copies"),
        F.expr(f"count_if(NOT {IS_VALID}) AS quarantined"),
    )
    metrics = union_all([log_metrics, raw_counts, latest_counts])
    return metrics.groupBy("load_date").agg(
        *[
            F.expr(f"CAST(coalesce(sum({name}), 0) AS {data_type}) AS {name}")
            for name, data_type in metrics.dtypes[1:]
        ]
    )


def compute_month_coverage(
    staged: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per agency and month in the date range, flagged if it has no transactions."""
    totals = materialize(
        staged.filter("agency_code IS NOT NULL")
        .groupBy("agency_code", F.expr("action_month AS first_day"))
        .agg(
            F.expr("count(*) AS actions"),
            money.total("obligation_amount").alias("net"),
            F.expr("count_if(startswith(_source_file, 'FY')) AS yearly"),
        )
    )
    agencies = totals.select("agency_code").distinct()
    month_spine = agencies.withColumn(
        "first_day", F.explode(periods.month_starts(start_date, end_date))
    )
    return month_spine.join(totals, ["agency_code", "first_day"], "left").select(
        "agency_code",
        "first_day",
        F.expr("last_day(first_day) AS last_day"),
        F.expr("coalesce(actions, 0) AS transactions"),
        money.zero_if_null("net").alias("net_obligation"),
        F.expr("coalesce(yearly, 0) AS from_yearly_files"),
        F.expr("actions IS NULL AS is_gap"),
    )
