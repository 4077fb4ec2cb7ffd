"""The Charlson comorbidity index and the hospital frailty risk score (HFRS).

Score mappings remain DataFrames regardless of size, and are matched in the same pass over the diagnoses as the
disease flags. Each row stores only the set of rules it matched, so unmatched rules add no overhead, and
a patient's totals are computed within their row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, when

from wardline.operators.code_bits import RuleTable
from wardline.operators.diagnoses import STEM_LENGTH

# Each age threshold reached adds one point to the Charlson index.
AGE_POINT_THRESHOLDS = (50, 60, 70, 80)
# Inclusive range of frailty scores classified as intermediate risk (Gilbert 2018).
INTERMEDIATE_FRAILTY_RANGE = (5, 15)


def age_points(age: Column) -> Column:
    """Return the age points of the Charlson index, or null if the age is null."""
    return sum((age >= threshold).cast("int") for threshold in AGE_POINT_THRESHOLDS)


def frailty_risk(score: Column) -> Column:
    """Classify a frailty score as 'low', 'intermediate' or 'high' risk."""
    lower, upper = INTERMEDIATE_FRAILTY_RANGE
    return (
        when(score < lower, "low")
        .when(score <= upper, "intermediate")
        .when(score > upper, "high")
    )


def score_rules(
    charlson_map: DataFrame | None = None, frailty_map: DataFrame | None = None
) -> RuleTable | None:
    """Build the rules for either or both scores. Each frailty stem is a category, weighted in tenths for exact sums."""
    is_whole_stem = f"length(code_stem) = {STEM_LENGTH}"
    weight_tenths = "int(weight * 10)"
    projections = [
        (
            charlson_map,
            [
                "code_prefix",
                "true",
                "false",
                "category",
                "weight",
                "alt_weight",
                "cancels",
            ],
        ),
        (
            frailty_map,
            [
                "code_stem",
                is_whole_stem,
                "true",
                "code_stem",
                weight_tenths,
                "0",
                "string(null)",
            ],
        ),
    ]
    names = (
        "pattern",
        "is_prefix",
        "is_frailty",
        "category",
        "weight",
        "alt_weight",
        "cancels",
    )
    tables = [
        table.selectExpr(*columns).toDF(*names)
        for table, columns in projections
        if table is not None
    ]
    if not tables:
        return None
    rules = reduce(DataFrame.union, tables).filter(
        f"NOT is_frailty OR length(pattern) <= {STEM_LENGTH}"
    )
    return RuleTable(
        rules.select("pattern", "is_prefix", struct(*names[2:]).alias("rule"))
    )


def _effective_weights(is_frailty: bool, weight_field: str) -> Column:
    """Return each uncancelled category's maximum weight. Per category, a cancellation sorts last, else the maximum."""
    weight_entry = f"named_struct('category', rule.category, 'cancelled', false, 'weight', rule.{weight_field})"
    cancel_entry = (
        "named_struct('category', rule.cancels, 'cancelled', true, 'weight', 0)"
    )
    rule_entries = f"if(rule.cancels IS NULL, array({weight_entry}), array({weight_entry}, {cancel_entry}))"
    entries = f"transform(coalesce(rules, array()), rule -> if(rule.is_frailty = {is_frailty}, {rule_entries}, array()))"
    is_effective = "(claim, place) -> NOT claim.cancelled AND NOT claim.category <=> get(claims, place + 1).category"
    return expr(
        f"transform(array(sort_array(flatten({entries}))), claims -> filter(claims, {is_effective}))[0].weight"
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Replace the `rules` array of matched `score_rules` with score columns.

    Each category counts once, at its maximum matching weight, unless a matching rule cancels it.
    """

    def sum_sql(column: str) -> str:
        return f"aggregate({column}, 0, (points, weight) -> points + nvl(weight, 0))"

    weights = {
        "_charlson": _effective_weights(False, "weight"),
        "_alternative": _effective_weights(False, "alt_weight"),
        "_frailty": _effective_weights(True, "weight"),
    }
    scored = df.withColumns(weights).selectExpr(
        "*",
        "size(_charlson) AS categories",
        f"{sum_sql('_charlson')} AS charlson_score",
        f"{sum_sql('_alternative')} AS charlson_alt_score",
        "size(_frailty) AS stems",
        f"{sum_sql('_frailty')} / 10D AS hfrs_score",
    )
    return scored.drop("rules", *weights)
