"""Parent history, ultimate parents and award transfers, based on contractors' reported parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.models.facts import ACTION_ORDER
from spendwright.operators import graphs
from spendwright.operators.joins import with_group_totals
from spendwright.operators.sequences import with_previous_value
from spendwright.session import scratch_table


def build_parent_history(staged: DataFrame) -> DataFrame:
    """Group each contractor's consecutive action dates with the same reported parent into spans.

    Rows are pre-aggregated to one per contractor and day, so window partitions are bounded by the
    number of calendar days regardless of transaction volume.
    """
    window_spec = "PARTITION BY recipient_uei ORDER BY action_date"
    daily_parents = (
        staged.filter("recipient_uei IS NOT NULL AND recipient_parent_uei IS NOT NULL")
        .groupBy("recipient_uei", "action_date")
        .agg(
            F.expr("max_by(recipient_parent_uei, transaction_key) AS parent_uei"),
            F.expr("count(*) AS transactions"),
            money.net_obligation(),
        )
        .selectExpr(
            "*",
            f"parent_uei IS DISTINCT FROM lag(parent_uei) OVER ({window_spec}) AS starts",
        )
        .selectExpr("*", f"int(count_if(starts) OVER ({window_spec})) AS spell_number")
    )
    spans = daily_parents.groupBy("recipient_uei", "spell_number", "parent_uei").agg(
        F.expr("min(action_date) AS valid_from"),
        F.expr("sum(transactions) AS transactions"),
        money.total("net_obligation").alias("net_obligation"),
    )
    return spans.selectExpr(
        "recipient_uei",
        "spell_number",
        "parent_uei",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY recipient_uei ORDER BY spell_number) AS valid_to",
        "transactions",
        "net_obligation",
    )


def resolve_ultimate_parents(staged: DataFrame) -> DataFrame:
    """Return each contractor's ultimate parent and family spend, using latest reported parents."""
    latest_parent = F.expr(
        "max_by(parent_uei, struct(action_date, transaction_key)) AS parent"
    )
    grouped = staged.filter("recipient_uei IS NOT NULL").groupBy(
        F.expr("recipient_uei AS node")
    )
    recipients = scratch_table(
        grouped.agg(latest_parent, money.net_obligation()), "parents"
    )
    family_total = money.total("net_obligation").alias("family_obligation")
    return with_group_totals(
        graphs.find_roots(recipients), ["root"], family_total
    ).selectExpr(
        "node AS recipient_uei",
        "parent AS direct_parent_uei",
        "root AS ultimate_parent_uei",
        "depth",
        "in_loop AS ends_in_loop",
        "family_obligation",
    )


TRANSFER_COLUMNS = (
    "transaction_key",
    "award_key",
    "action_date",
    "modification_number",
    "supplier_name",
    "parent_uei",
    "recipient_uei",
    "current_total_value_of_award",
)


def award_transfers(staged: DataFrame) -> DataFrame:
    """Find actions whose supplier and parent ID both differ from the award's previous action.

    These move spend between suppliers without a new purchase. If the contractor is unchanged, it
    was acquired or relabeled; otherwise the award itself was transferred.
    """
    supplier_struct = "struct(supplier_name, parent_uei, recipient_uei)"
    lagged = with_previous_value(
        staged, ["award_key"], ACTION_ORDER, supplier_struct, "old"
    )
    transfers = lagged.filter(
        "supplier_name != old.supplier_name AND parent_uei != old.parent_uei"
    )
    return transfers.selectExpr(
        "transaction_key",
        "award_key",
        "action_date",
        "old.supplier_name AS old_supplier",
        "supplier_name AS new_supplier",
        "recipient_uei = old.recipient_uei AS same_contractor",
        "current_total_value_of_award",
    )
