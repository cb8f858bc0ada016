"""Dashboard measures, evaluated with arbitrary groupings and filters.

Monthly spend is additive across months. Trailing metrics are monthly *snapshots* and must never be
summed across months, so snapshot measures are null unless exactly one month is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, money, periods
from spendwright.models.dimensions import with_category_name
from spendwright.operators.joins import (
    ALL,
    expand_with_all_level,
    union_all,
    with_group_totals,
)
from spendwright.reports.tables import ReportTables
from spendwright.session import materialize
from spendwright.settings import Scope
from spendwright.warehouse import Warehouse

GROUPS = "category_group_monthly"
CODES = "category_detail_monthly"
SUPPLIERS = "supplier_monthly"
CONTRACTS = "contracts"
PRICES = "price_index"

Filters = Mapping[str, Collection | None]

_CALENDAR_COLUMNS = {
    "month_start",
    "fiscal_year",
    "fiscal_quarter",
    "fiscal_year_label",
    "month_label",
    "period",
}
_SUPPLIER_COLUMNS = {"supplier_name", "supplier_key"}


@dataclass(frozen=True)
class Measure:
    """An aggregate over one report table."""

    table: str
    value: Callable[[], Column]
    snapshot: bool = False


def _sql(expression: str) -> Callable[[], Column]:
    return partial(F.expr, expression)


def _total(amount_col: str, condition: str | None = None) -> Callable[[], Column]:
    return partial(money.total, amount_col, condition)


_IS_HIGH = "concentration_band = 'High'"
_IS_TIER_1 = "priority_rank = 1"

MEASURES = {
    "total_obligation": Measure(GROUPS, _total("month_obligation")),
    "month_count": Measure(GROUPS, _sql("1L")),
    "has_core_product": Measure(GROUPS, _sql("bool_or(is_core_product)")),
    "t12m_obligation": Measure(GROUPS, _total("t12m_obligation"), True),
    "concentrated_obligation": Measure(
        GROUPS, _total("t12m_obligation", _IS_HIGH), True
    ),
    "not_competed_obligation": Measure(
        GROUPS, _sql("sum(not_competed_share * t12m_obligation)"), True
    ),
    "cost_escalation_exposure": Measure(
        GROUPS, _sql("sum(cost_escalation_exposure)"), True
    ),
    "group_hhi": Measure(GROUPS, _sql("avg(hhi)"), True),
    "tier1_obligation": Measure(CODES, _total("t12m_obligation", _IS_TIER_1), True),
    "tier1_categories": Measure(CODES, _sql(f"count_if({_IS_TIER_1})"), True),
    "supplier_obligation": Measure(SUPPLIERS, _total("net_obligation")),
    "market_obligation": Measure(SUPPLIERS, _total("net_obligation")),
    "supplier_not_competed_obligation": Measure(
        SUPPLIERS, _total("not_competed_obligation")
    ),
    "supplier_modifications": Measure(SUPPLIERS, _sql("sum(modification_count)")),
    "suppliers": Measure(SUPPLIERS, _sql("count(DISTINCT _supplier)")),
    "active_suppliers": Measure(
        SUPPLIERS, _sql("count(DISTINCT _supplier) FILTER (WHERE net_obligation > 0)")
    ),
    "contract_value": Measure(CONTRACTS, _total("net_obligation")),
    "contract_count": Measure(CONTRACTS, _sql("count(*)")),
    "observations": Measure(PRICES, _sql("count(*)")),
    "mean_yoy_change": Measure(PRICES, _sql("avg(yoy_change)")),
}

# (numerator, denominator) measures, possibly from different tables. Null on a zero denominator.
RATIOS = {
    "concentrated_share": ("concentrated_obligation", "t12m_obligation"),
    "not_competed_share": ("not_competed_obligation", "t12m_obligation"),
    "tier1_share": ("tier1_obligation", "t12m_obligation"),
    "supplier_share": ("supplier_obligation", "market_obligation"),
    "supplier_not_competed_share": (
        "supplier_not_competed_obligation",
        "supplier_obligation",
    ),
}


def _build_filter_condition(filters: Filters, columns: Collection[str]) -> Column:
    """Combine the active filters on ``columns`` into a single predicate."""
    conditions = [
        F.col(name).isin(list(values))
        for name, values in filters.items()
        if values is not None and name in columns
    ]
    return reduce(and_, conditions, F.lit(True))


@dataclass(frozen=True)
class _GroupingSpec:
    """Group-by columns, filters, and the columns that also get an ``(all)`` subtotal row."""

    by: Sequence[str]
    filters: Filters
    with_all: Sequence[str]

    @property
    def shows_single_months(self) -> bool:
        return bool({"month_start", "month_label"} & set(self.by) - set(self.with_all))


class Dashboard:
    """Measures and drilldowns over the report tables of a warehouse or of a CSV export.

    Tables with a month column can be grouped and filtered by fiscal period, and tables with a
    category group by that group's attributes. Filters are skipped for tables they do not apply to.
    Months are selected from ``calendar`` if provided, otherwise from the months in the data.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        group_names: DataFrame,
        scope: Scope = Scope(),
        calendar: DataFrame | None = None,
    ) -> None:
        self._calendar = calendar
        self._tables = tables
        self._group_names = group_names
        self._scope = scope

    @classmethod
    def over(cls, warehouse: Warehouse) -> Dashboard:
        return cls(
            ReportTables(warehouse),
            warehouse["psc_group_names"],
            warehouse.settings.scope,
        )

    def rows(self, table: str, filters: Filters | None = None) -> DataFrame:
        """Return the detail rows of ``table`` that match all filters, for drilldowns."""
        filters = filters or {}
        df = self._with_attributes(table, filters)
        return df.filter(_build_filter_condition(filters, filters))

    def evaluate(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        filters: Filters | None = None,
        with_all: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per combination of the ``by`` columns, with a column per measure.

        ``filters`` maps a column to its allowed values, or to None for no restriction. The columns
        in ``with_all`` also get an ``(all)`` subtotal row over the filtered values. Grouping by
        ``period`` returns month, fiscal quarter, fiscal year and all-time rows in one result.
        ``market_obligation``, the denominator of ``supplier_share``, ignores any grouping or
        filter by supplier.
        """
        filters = filters or {}
        required = dict.fromkeys(
            base for name in measures for base in RATIOS.get(name, [name])
        )
        tables = {
            table: self._with_attributes(table, [*by, *filters])
            for table in dict.fromkeys(MEASURES[name].table for name in required)
        }
        known_cols = _CALENDAR_COLUMNS.union(*(df.columns for df in tables.values()))
        if unknown_cols := sorted(set(filters) - known_cols):
            raise ValueError(
                f"these measures cannot be filtered by {', '.join(unknown_cols)}"
            )

        agg_dfs = []
        for table, df in tables.items():
            names = [name for name in required if MEASURES[name].table == table]
            agg_dfs.append(
                self._aggregate(df, names, _GroupingSpec(by, filters, with_all))
            )
        result_df = agg_dfs[0]
        if len(agg_dfs) > 1:
            result_df = (
                union_all(agg_dfs)
                .groupBy(*by)
                .agg(*[F.max(name).alias(name) for name in required])
            )
        return result_df.selectExpr(*by, *map(_measure_select_expr, measures))

    def _aggregate(
        self, df: DataFrame, names: Sequence[str], spec: _GroupingSpec
    ) -> DataFrame:
        """Aggregate measures from one table, nulling snapshots for groups that span months."""
        snapshots = [name for name in names if MEASURES[name].snapshot]
        if spec.shows_single_months or not (snapshots or "month_count" in names):
            return _aggregate_measures(df, names, spec)
        if self._calendar is None:
            df = months_df = materialize(df)
        else:
            months_df = _with_calendar(
                self._calendar.select("month_start"), "period" in spec.by
            )
        calendar_keys = [name for name in spec.by if name in _CALENDAR_COLUMNS]
        months_df = months_df.filter(
            _build_filter_condition(spec.filters, _CALENDAR_COLUMNS)
        )
        months_df = months_df.select(*{"month_start", *calendar_keys}).distinct()
        agg_df = with_group_totals(
            _aggregate_measures(df, names, spec).drop("month_count"),
            calendar_keys,
            F.count("*").alias("month_count"),
            over=expand_with_all_level(
                months_df, *_CALENDAR_COLUMNS.intersection(spec.with_all)
            ),
        )
        is_single_month = F.col("month_count") == 1
        if "month_label" in calendar_keys:
            is_single_month |= F.col("month_label") != ALL
        masked_df = agg_df.withColumns(
            {name: F.when(is_single_month, F.col(name)) for name in snapshots}
        )
        return masked_df.select(*spec.by, *names)

    def _with_attributes(self, table: str, required_cols: Collection[str]) -> DataFrame:
        df = self._tables[table]
        if "psc_group" in df.columns:
            df = df.withColumns(
                {
                    "category_type": categories.category_type("psc_group"),
                    "is_core_product": categories.product_rule(
                        "psc_group", self._scope
                    ),
                }
            )
            if "category_name" in required_cols and "category_name" not in df.columns:
                df = with_category_name(df, self._group_names)
        if "month_start" in df.columns:
            df = _with_calendar(df, "period" in required_cols)
        return df


def _measure_select_expr(measure: str) -> str:
    if measure not in RATIOS:
        return measure
    return "try_divide(double({}), double({})) AS {}".format(*RATIOS[measure], measure)


def _with_calendar(df: DataFrame, explode_periods: bool) -> DataFrame:
    df = df.withColumns(
        {
            "fiscal_year": periods.fiscal_year("month_start"),
            "fiscal_quarter": periods.fiscal_quarter("month_start"),
            "fiscal_year_label": periods.fiscal_year_label("month_start"),
            "month_label": periods.month_label("month_start"),
        }
    )
    period_sql = f"""explode(array(
        date_format(month_start, 'yyyy-MM'), concat(fiscal_year_label, '-Q', fiscal_quarter),
        fiscal_year_label, '{ALL}')) AS period"""
    return df.selectExpr("*", period_sql) if explode_periods else df


def _aggregate_measures(
    df: DataFrame, names: Sequence[str], spec: _GroupingSpec
) -> DataFrame:
    """Aggregate one table, applying filters before expanding rows for ``(all)`` subtotals."""
    columns = set(df.columns)
    agg_exprs = [MEASURES[name].value().alias(name) for name in names]
    df = df.filter(_build_filter_condition(spec.filters, columns - _SUPPLIER_COLUMNS))
    supplier_filter = _build_filter_condition(spec.filters, columns & _SUPPLIER_COLUMNS)
    if "supplier_name" in columns:
        # Count suppliers on a copy of the name, since (all) rows overwrite the original column.
        df = df.withColumn("_supplier", F.col("supplier_name"))
    if "market_obligation" not in names:
        return (
            expand_with_all_level(df.filter(supplier_filter), *spec.with_all)
            .groupBy(*spec.by)
            .agg(*agg_exprs)
        )

    expanded_df = expand_with_all_level(
        df.withColumn("_chosen", supplier_filter), *spec.with_all
    )
    agg_df = materialize(expanded_df.groupBy(*spec.by, "_chosen").agg(*agg_exprs))
    detail_filters = [
        F.col(name) != ALL for name in _SUPPLIER_COLUMNS.intersection(spec.with_all)
    ]
    return with_group_totals(
        agg_df.filter("_chosen").drop("_chosen", "market_obligation"),
        [name for name in spec.by if name not in _SUPPLIER_COLUMNS],
        money.total("market_obligation").alias("market_obligation"),
        over=agg_df.filter(reduce(and_, detail_filters, F.lit(True))),
    )
