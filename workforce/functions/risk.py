"""Rule-based flight-risk points, risk bands and persona names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from workforce.functions.flags import indicator, is_yes

# Risk categories of the rule-based score, highest first, with their minimum points.
RULE_CATEGORIES = (("High Risk", 4), ("Medium Risk", 2))
RULE_DEFAULT_CATEGORY = "Low Risk"

# Model risk bands: right-closed intervals over the probability of leaving.
RISK_BAND_EDGES = (0.0, 0.3, 0.6, 1.0)
RISK_BAND_LABELS = ("Low", "Medium", "High")

# Persona names of the four employee segments.
PERSONAS = ("Stable Core", "High Performer / Flight Risk", "Disengaged", "Early-Career Builder")


def risk_points() -> Column:
    """One point each for overtime, worst work-life balance, job satisfaction <= 2,
    four or more years since promotion and a commute over 25 km.  NULL gives no point."""
    return (
        indicator(is_yes("OverTime"))
        + indicator(F.col("WorkLifeBalance") == 1)
        + indicator(F.col("JobSatisfaction") <= 2)
        + indicator(F.col("YearsSinceLastPromotion") >= 4)
        + indicator(F.col("DistanceFromHomeKM") > 25)
    )


def rule_category(points: Column) -> Column:
    out = F.lit(RULE_DEFAULT_CATEGORY)
    for label, minimum in reversed(RULE_CATEGORIES):
        out = F.when(points >= minimum, F.lit(label)).otherwise(out)
    return out


def rule_category_rank(category: Column) -> Column:
    """1 for the lowest category of :func:`rule_category`, rising with the risk."""
    rising = (RULE_DEFAULT_CATEGORY, *(label for label, _ in reversed(RULE_CATEGORIES)))
    return F.array_position(F.array(*map(F.lit, rising)), category)


def risk_band(score: Column, edges=RISK_BAND_EDGES, labels=RISK_BAND_LABELS) -> Column:
    """Label of the right-closed interval (edges[i], edges[i+1]] holding the score.

    A score on the lowest edge or outside all intervals gets NULL, so a score
    of exactly 0 has no band.
    """
    out = F.lit(None).cast("string")
    for i in reversed(range(len(labels))):
        out = F.when((score > F.lit(edges[i])) & (score <= F.lit(edges[i + 1])), F.lit(labels[i])).otherwise(out)
    return out
