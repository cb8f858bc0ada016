"""Propose ownership rules from transaction data for manual review.

Three kinds of rule are inferred from contractors' reported parent history:

- *takeover*: a parent's contractors move permanently to another parent.
- *mislabel*: a parent is reported temporarily, but its contractors keep their primary parent.
- *unit*: a company is listed as a parent but reports a parent of its own.

Four more are inferred from names:

- *spelling*: a name shares its parent ID with a similar, more frequent name.
- *alias*: a name shares its parent ID with a dissimilar, more frequent name.
- *look-alike*: a name is nearly identical to a more frequent one, but they share no ID.
- *namesake*: a name has the same first word as a larger company. Rare words are stronger evidence.

Proposals do not overlap each other or any existing rule, so they can be appended directly to the
lookup. ``confidence`` ranks them by strength of evidence; it is not a probability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.identity import names
from spendwright.models import ownership
from spendwright.operators.joins import union_all, with_group_totals
from spendwright.operators.ranking import first_per_key
from spendwright.session import materialize

# A parent is current if it was reported within this many days of the contractor's last action.
RECENCY_WINDOW_DAYS = 365
# The source can keep reporting the previous parent for this many days after an acquisition.
TRANSITION_DAYS = 120
# Confidence in a company's self-reported parent, relative to all of its contractors agreeing.
SELF_REPORTED_CONFIDENCE = 0.8
# Maximum normalized edit distance between two spellings of the same name.
MAX_SPELLING_DIFFERENCE = 0.25
# Confidence when exactly two companies share a first word of at least this length. Shorter or more
# widely shared words score lower because they are more likely to be generic.
NAMESAKE_CONFIDENCE, FULL_BRAND_LENGTH = 0.2, 6

_REASONS = {
    "takeover": "its contractors moved to this parent for good",
    "mislabel": "reported for a while for contractors that stayed with this parent",
    "unit": "given as a parent, but itself reports this one",
    "spelling": "similar name under the same parent id",
    "alias": "another name under the same parent id",
    "look-alike": "nearly the same name under another parent id",
    "namesake": "opens with the same word",
}

# Sentinel dates for open-ended validity ranges in the lookup.
_EVER_SINCE = "DATE '1900-01-01'"
_EVER_AFTER = "DATE '2999-12-31'"
_PROPOSAL_COLUMNS = ("name", "supplier_name", "kind", "confidence")


def _period_aggregates() -> list[Column]:
    return [
        F.expr("sum(actions) AS actions"),
        F.expr("min(first_day) AS first_day"),
        F.expr("max(last_day) AS last_day"),
    ]


def _aggregate_parent_observations(staged: DataFrame) -> DataFrame:
    """Aggregate by IDs and name, with the date range in which the parent was actually reported."""
    reported_filter = "FILTER (WHERE recipient_parent_uei IS NOT NULL)"
    return staged.groupBy("recipient_uei", "parent_uei", "reported_name").agg(
        F.expr("count(*) AS actions"),
        F.expr(f"min(action_date) {reported_filter} AS first_day"),
        F.expr(f"max(action_date) {reported_filter} AS last_day"),
        money.net_obligation(),
    )


def _get_primary_parent_ids(observations: DataFrame) -> DataFrame:
    """Return each name's most frequent parent ID and that ID's share of actions (``loyalty``)."""
    totals = F.expr("sum(actions) AS actions"), F.expr(
        "sum(net_obligation) AS net_obligation"
    )
    pair_totals = observations.groupBy(
        F.expr("reported_name AS name"), "parent_uei"
    ).agg(*totals)
    return pair_totals.groupBy("name").agg(
        F.expr("min_by(parent_uei, struct(-actions, parent_uei)) AS parent_uei"),
        F.expr("max(actions) / sum(actions) AS loyalty"),
        *totals,
    )


def _build_contractor_parent_links(observations: DataFrame) -> DataFrame:
    """Link each contractor to every parent it has had, and to itself as a candidate parent."""
    contractors = observations.filter("recipient_uei IS NOT NULL")
    self_links = contractors.selectExpr(
        "recipient_uei", "recipient_uei AS parent_uei", "0L AS actions"
    )
    links = (
        union_all([contractors, self_links])
        .groupBy("recipient_uei", "parent_uei")
        .agg(*_period_aggregates())
    )
    parent_actions = F.expr("sum(actions) AS parent_actions")
    last_seen = F.expr("max(last_day) AS last_seen")
    with_parent_totals = with_group_totals(
        links, ["parent_uei"], parent_actions, over=observations
    )
    return with_group_totals(
        with_parent_totals, ["recipient_uei"], last_seen, over=observations
    )


def _compute_ownership_votes(links: DataFrame) -> DataFrame:
    """Classify each contractor's non-primary parent links as takeover, unit or mislabel votes.

    A contractor's primary parent is its current parent with the most actions overall.
    """
    current_links = links.filter(
        f"datediff(last_seen, last_day) <= {RECENCY_WINDOW_DAYS}"
    )
    link_struct = "struct(parent_uei, parent_actions, actions, first_day, last_day)"
    primary_parent = F.expr(
        f"min_by({link_struct}, struct(-parent_actions, parent_uei)) AS main"
    )
    kind = f"""
        CASE WHEN first_day < main.first_day AND last_day <= main.first_day + {TRANSITION_DAYS}
                 THEN 'takeover'
             WHEN first_day IS NOT NULL AND parent_actions >= main.parent_actions THEN NULL
             WHEN parent_uei = recipient_uei THEN 'unit'
             WHEN last_day < main.last_day THEN 'mislabel'
        END AS kind"""
    return (
        with_group_totals(links, ["recipient_uei"], primary_parent, over=current_links)
        .filter("parent_uei != main.parent_uei")
        .selectExpr("*", "main.parent_uei AS owner_uei", kind)
        .filter("kind IS NOT NULL")
    )


def _propose_ownership_changes(
    votes: DataFrame, primary_ids: DataFrame, companies: DataFrame
) -> DataFrame:
    """Propose dated rules where a parent's own report or most of its actions name another owner."""
    evidence = votes.groupBy("parent_uei", "parent_actions", "owner_uei", "kind").agg(
        *_period_aggregates(),
        F.expr(
            f"max(if(parent_uei = recipient_uei, {SELF_REPORTED_CONFIDENCE}D, 0)) AS own_word"
        ),
        F.expr("min(main.first_day) AS owned_from"),
        F.expr("sum(main.actions) AS confirmations"),
    )
    candidates = evidence.selectExpr(
        "parent_uei",
        "owner_uei",
        "kind",
        "if(kind = 'mislabel', first_day, owned_from) AS valid_from",
        f"if(kind = 'mislabel', last_day + 1, {_EVER_AFTER}) AS valid_to",
        "greatest(actions / parent_actions, own_word) AS support",
        "confirmations / (confirmations + 1) AS confirmed",
    )
    owners = companies.selectExpr("parent_uei AS owner_uei", "name AS supplier_name")
    proposals = primary_ids.join(candidates.filter("support > 0.5"), "parent_uei").join(
        owners, "owner_uei"
    )
    scored = proposals.selectExpr("*", "support * confirmed * loyalty AS confidence")
    return scored.select(*_PROPOSAL_COLUMNS, "valid_from", "valid_to")


def _propose_same_id_rules(primary_ids: DataFrame, companies: DataFrame) -> DataFrame:
    variant = names.normalize_name("name")
    canonical = names.normalize_name("supplier_name")
    distance_ratio = F.levenshtein(variant, canonical) / F.greatest(
        F.length(variant), F.length(canonical), F.lit(1)
    )
    kind = f"if(difference <= {MAX_SPELLING_DIFFERENCE}, 'spelling', 'alias') AS kind"
    return (
        primary_ids.join(
            companies.selectExpr("parent_uei", "name AS supplier_name"), "parent_uei"
        )
        .withColumn("difference", distance_ratio)
        .selectExpr("*", kind, "loyalty * (1 - difference) AS confidence")
    )


def _propose_similar_name_rules(companies: DataFrame) -> DataFrame:
    return names.find_canonical_name_matches(
        companies.select("name", "actions")
    ).selectExpr(
        "name",
        "commoner_name AS supplier_name",
        "'look-alike' AS kind",
        "0.5D / (1 + distance) AS confidence",
    )


def _propose_shared_name_rules(companies: DataFrame) -> DataFrame:
    with_brand = companies.withColumn(
        "brand", F.substring_index(names.normalize_name("name"), " ", 1)
    )
    brand_groups = with_group_totals(
        with_brand.filter("brand != ''"),
        ["brand"],
        F.expr("count(*) AS bearers"),
        F.expr("min_by(name, struct(-actions, name)) AS supplier_name"),
    )
    length_weight = f"pow(least(length(brand) / {FULL_BRAND_LENGTH}, 1), 2)"
    confidence = f"{NAMESAKE_CONFIDENCE}D * {length_weight} / greatest(bearers - 1, 1) AS confidence"
    return brand_groups.selectExpr("*", "'namesake' AS kind", confidence)


def _select_best_new_rule(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Select each name's highest-confidence candidate that does not overlap an existing rule."""
    overlaps = """
        name = reported_name AND new.valid_from < old.valid_to AND old.valid_from < new.valid_to"""
    valid_candidates = candidates.filter(
        "name != supplier_name AND valid_from < valid_to"
    ).alias("new")
    non_overlapping = valid_candidates.join(
        ownership.filter_valid_rules(rules).alias("old"), F.expr(overlaps), "left_anti"
    )
    return first_per_key(
        non_overlapping, ["name"], [F.desc("confidence"), "supplier_name", "kind"]
    )


def _with_affected_spend(proposals: DataFrame, staged: DataFrame) -> DataFrame:
    by_day = staged.groupBy("reported_name", "action_date")
    daily_totals = by_day.agg(F.expr("count(*) AS actions"), money.net_obligation())
    join_condition = (
        "name = reported_name AND valid_from <= action_date AND action_date < valid_to"
    )
    reasons = F.create_map(
        *[F.lit(text) for entry in _REASONS.items() for text in entry]
    )
    return (
        proposals.join(daily_totals, F.expr(join_condition), "left")
        .groupBy(
            F.expr("name AS reported_parent_name"),
            "valid_from",
            "valid_to",
            "supplier_name",
            reasons[F.col("kind")].alias("reason"),
            "kind",
            "confidence",
        )
        .agg(
            F.expr("coalesce(sum(actions), 0) AS transactions"),
            money.sum_or_zero("net_obligation").alias("net_obligation"),
        )
    )


def propose_rules(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Propose new rules in the lookup's schema, with their kind, confidence and affected spend.

    Each name gets at most one ownership change and at most one rename for the preceding period.
    """
    observations = materialize(_aggregate_parent_observations(staged))
    primary_ids = materialize(_get_primary_parent_ids(observations))
    # Prefer a name that existing rules already use as an owner as the company's canonical name.
    existing_owners = ownership.filter_valid_rules(rules).selectExpr(
        "supplier_name AS name", "true AS kept"
    )
    priority_order = [F.desc("kept"), F.desc("actions"), "name"]
    flagged = primary_ids.join(existing_owners.distinct(), "name", "left")
    companies = materialize(first_per_key(flagged, ["parent_uei"], priority_order))

    ownership_changes = materialize(
        _propose_ownership_changes(
            _compute_ownership_votes(
                materialize(_build_contractor_parent_links(observations))
            ),
            primary_ids,
            companies,
        )
    )
    name_matches = (
        _propose_same_id_rules(primary_ids, companies),
        _propose_similar_name_rules(companies),
        _propose_shared_name_rules(companies),
    )
    unbounded_range = f"{_EVER_SINCE} AS valid_from", f"{_EVER_AFTER} AS valid_to"
    reversed_pairs = ownership_changes.selectExpr(
        "supplier_name AS name", "name AS supplier_name"
    )
    renames = (
        union_all(
            df.selectExpr(*_PROPOSAL_COLUMNS, *unbounded_range) for df in name_matches
        )
        .join(existing_owners, "name", "left_anti")
        .join(reversed_pairs, reversed_pairs.columns, "left_anti")
    )

    selected = union_all(
        _select_best_new_rule(candidates, rules)
        for candidates in (renames, ownership_changes)
    )
    capped_valid_to = (
        "least(valid_to, lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from))"
    )
    non_overlapping = selected.withColumn("valid_to", F.expr(capped_valid_to)).filter(
        "valid_from < valid_to"
    )
    return _with_affected_spend(non_overlapping, staged)
