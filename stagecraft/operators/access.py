"""Access levels of users on datasets, and the sharing rules behind them.

Levels rank ADMIN > OWNER > WRITE > READ.  Only METADATA rules count for
catalog access; a WRITE rule from any of the user's groups beats READ rules.
Rules are pre-aggregated per dataset (or per request) before they are joined,
so a dataset with very many rules costs one partial aggregate, not a fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_RANK = {"ADMIN": 4, "OWNER": 3, "WRITE": 2, "READ": 1}
METADATA = "METADATA"
DATA = "DATA"
WRITE = "WRITE"
READ = "READ"


def rule_summary(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: whether any matching rule is WRITE, and whether any matches."""
    return rules.groupBy(*keys).agg(
        F.max(F.coalesce(F.col("rule_value") == WRITE, F.lit(False))).alias("_has_write"),
        F.lit(True).alias("_has_rule"),
    )


def level_expr(admin: Column, is_owner: Column, has_write: Column, has_rule: Column) -> Column:
    """Access level from the four facts, strongest first; null for none."""
    return (F.when(admin, F.lit("ADMIN"))
            .when(is_owner, F.lit("OWNER"))
            .when(F.coalesce(has_write, F.lit(False)), F.lit(WRITE))
            .when(F.coalesce(has_rule, F.lit(False)), F.lit(READ)))


def rank_expr(level: Column) -> Column:
    expr = None
    for name, rank in LEVEL_RANK.items():
        expr = F.when(level == name, F.lit(rank)) if expr is None else expr.when(level == name, F.lit(rank))
    return expr


def access_levels(datasets: DataFrame, rules: DataFrame, username: str | None,
                  groups: list[str], admin: bool) -> DataFrame:
    """Every dataset with the access level of one user (null when none)."""
    matching = rules.where((F.col("rule_type") == METADATA) & F.col("group_or_role").isin(list(groups)))
    if not groups:
        matching = matching.limit(0)
    summary = rule_summary(matching.select("dataset_id", "rule_value"), ["dataset_id"])
    joined = datasets.join(summary, "dataset_id", "left")
    is_owner = F.coalesce(F.col("owner") == F.lit(username), F.lit(False))
    return joined.withColumn(
        "access_level",
        level_expr(F.lit(bool(admin)), is_owner, F.col("_has_write"), F.col("_has_rule")),
    ).drop("_has_write", "_has_rule")
