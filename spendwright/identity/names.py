"""Fuzzy matching of supplier names that differ only in punctuation, legal suffix or one edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.operators.joins import with_group_totals
from spendwright.session import materialize

# Legal entity suffixes, which do not help identify a company.
LEGAL_SUFFIXES = (
    "CORPORATION",
    "CORP",
    "INC",
    "LLC",
    "COMPANY",
    "CO",
    "LIMITED",
    "LTD",
)

# Shorter normalized names produce too many false positives at edit distance 1.
MIN_NORMALIZED_LENGTH = 8


def normalize_name(name: str) -> Column:
    """Remove commas, periods, extra spaces and a trailing legal suffix from a name."""
    cleaned = f"trim(regexp_replace(translate({name}, ',.', ''), ' +', ' '))"
    return F.expr(
        rf"regexp_replace({cleaned}, r'(?:^| )(?:{'|'.join(LEGAL_SUFFIXES)})\z', '')"
    )


def _with_normalized_names(names: DataFrame) -> DataFrame:
    """Add the normalized name (``core``) and its hash (``id``); drop names too short to compare."""
    normalized = names.withColumn("core", normalize_name("name")).filter(
        F.length("core") >= MIN_NORMALIZED_LENGTH
    )
    return materialize(normalized.withColumn("id", F.xxhash64("core")))


def _generate_wildcard_patterns(normalized: DataFrame) -> DataFrame:
    """Generate (``id``, ``pattern``) blocking keys with a wildcard at each character and each gap.

    Two distinct normalized names share a pattern if and only if they are one edit apart, so there
    are no missed pairs or false candidates, and a block holds at most one name per character.
    Only hashes are shuffled, regardless of name length.
    """
    pattern = "xxhash64(left(core, kept), substr(core, kept + replaced + 1)) AS pattern"
    return (
        normalized.selectExpr(
            "id", "core", "explode(sequence(0, 2 * length(core))) AS slot"
        )
        .selectExpr("id", "core", "int(slot DIV 2) AS kept", "slot & 1 AS replaced")
        .selectExpr("id", pattern)
    )


def _find_single_edit_pairs(normalized: DataFrame) -> DataFrame:
    """Return the ID pairs (``id_a < id_b``) of normalized names at edit distance 1."""
    patterns = _generate_wildcard_patterns(normalized)
    pairs = patterns.toDF("id_a", "pattern").join(
        patterns.toDF("id_b", "pattern"), "pattern"
    )
    return pairs.filter("id_a < id_b").select("id_a", "id_b").distinct()


def find_canonical_name_matches(names: DataFrame) -> DataFrame:
    """Match each ``name`` to its most frequent exact and within-one-edit normalized matches.

    ``names`` has one row per ``name`` with its ``actions`` count; ties are broken alphabetically.
    Returns ``name``, ``commoner_name`` and ``distance``. Each normalized name and pattern is
    reduced to its top-ranked name, which avoids a pairwise join however many names are similar.
    """
    sort_key = F.expr("struct(-actions AS rarity, name, core)")
    normalized = _with_normalized_names(names).withColumn("standing", sort_key)
    canonical = normalized.groupBy("id", "core").agg(F.min("standing").alias("leader"))
    patterns = _generate_wildcard_patterns(canonical)
    shared_patterns = patterns.groupBy("pattern").count().filter("count > 1")
    blocks = materialize(
        patterns.join(shared_patterns, "pattern", "left_semi").join(canonical, "id")
    )
    fuzzy_matches = with_group_totals(
        blocks, ["pattern"], F.min("leader").alias("rival")
    )
    fuzzy_matches = fuzzy_matches.groupBy("id").agg(F.min("rival").alias("rival"))
    matches = normalized.join(canonical, ["id", "core"]).join(
        fuzzy_matches, "id", "left"
    )
    matches = matches.withColumn(
        "other", F.expr("explode(array_distinct(array(leader, rival)))")
    )
    with_distance = matches.filter("other < standing").selectExpr(
        "name",
        "other.name AS commoner_name",
        "levenshtein(core, other.core, 1) AS distance",
    )
    return with_distance.filter("distance IN (0, 1)")


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return all name pairs within edit distance 1 after normalization, with their combined spend.

    ``names`` has one row per ``name``, with its ``net_obligation``.
    """
    normalized = _with_normalized_names(names)
    distinct_names = normalized.select("id", "core").distinct()
    exact_pairs = (
        normalized.groupBy("id")
        .count()
        .filter("count > 1")
        .selectExpr("id AS id_a", "id AS id_b")
    )
    pairs = (
        exact_pairs.unionByName(_find_single_edit_pairs(distinct_names))
        .join(normalized.selectExpr("id AS id_a", "struct(*) AS a"), "id_a")
        .join(normalized.selectExpr("id AS id_b", "struct(*) AS b"), "id_b")
        .filter("id_a != id_b OR a.name < b.name")
    )
    with_distance = pairs.select(
        F.expr("least(a.name, b.name) AS name_a"),
        F.expr("greatest(a.name, b.name) AS name_b"),
        F.expr("levenshtein(a.core, b.core, 1) AS distance"),
        money.zero_if_null("a.net_obligation + b.net_obligation").alias(
            "combined_obligation"
        ),
    )
    # Drop false positives, which can only come from hash collisions.
    return with_distance.filter("distance IN (0, 1)")


def find_similar_suppliers(staged: DataFrame) -> DataFrame:
    """Find pairs of consolidated suppliers that are likely the same company."""
    suppliers = staged.groupBy(F.expr("supplier_name AS name"))
    return find_similar_names(suppliers.agg(money.net_obligation()))
