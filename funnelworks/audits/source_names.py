"""Audit the source rules against the tracker names and UTM tags found in the data.

Rows are aggregated by name first, so each rule is evaluated once per distinct name.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sum_where
from funnelworks.functions.rules import (
    CLICK_RULES,
    INSTALL_RULES,
    WEB_ORDER_RULES,
    WEB_VISIT_RULES,
    RuleBook,
    SourceRule,
)
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.schemas import (
    INSTALLS,
    SOURCE_RULES,
    TRACKER_CLICKS,
    WEB_SESSIONS,
)
from funnelworks.terms import SPONSORED_POST_SOURCES


def count_names(df: DataFrame, column: str) -> DataFrame:
    non_null_rows = df.filter(F.col(column).isNotNull())
    return non_null_rows.groupBy(F.col(column).alias("name")).agg(
        F.count("*").alias("row_count")
    )


def names_by_rule_set(funnel: Funnel) -> dict[str, DataFrame]:
    """Map each rule set to the distinct names it classifies, with their row counts."""
    sessions = funnel.usable(WEB_SESSIONS)
    return {
        INSTALL_RULES: count_names(funnel.usable(INSTALLS), "tracker_name"),
        CLICK_RULES: count_names(funnel.usable(TRACKER_CLICKS), "tracker_name"),
        WEB_ORDER_RULES: count_names(
            sessions.filter(F.col("id").isNotNull()), "utm_source"
        ),
        WEB_VISIT_RULES: count_names(sessions, "utm_source"),
    }


def classified_names(funnel: Funnel) -> DataFrame:
    """Return every tracker name and UTM tag with its row count and the sources assigned by the
    conversion rules and the click rules. A source is null if no rule matches."""
    trackers = count_names(
        union_by_name(funnel.usable(INSTALLS), funnel.usable(TRACKER_CLICKS)),
        "tracker_name",
    )
    tags = count_names(funnel.usable(WEB_SESSIONS), "utm_source")
    kinds = (
        ("tracker", trackers, INSTALL_RULES, CLICK_RULES),
        ("utm", tags, WEB_ORDER_RULES, WEB_VISIT_RULES),
    )
    return union_by_name(
        *(
            funnel.rules.classify(
                names.withColumn("kind", F.lit(kind)),
                "name",
                None,
                conversion_source=conversion_rules,
                click_source=click_rules,
            )
            for kind, names, conversion_rules, click_rules in kinds
        )
    )


def source_name_audit(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find names that match no rule, or whose clicks and conversions map to different sources."""
    is_unmapped = F.isnull("conversion_source") & F.isnull("click_source")
    conversion_source = F.coalesce("conversion_source", "name")
    click_source = F.coalesce("click_source", "name")
    finding = F.when(is_unmapped, "unmapped").when(
        conversion_source != click_source, "split"
    )
    return classified_names(Funnel.open(spark, data_dir, calendar)).select(
        "kind",
        "name",
        conversion_source.alias("conversion_source"),
        click_source.alias("click_source"),
        # Explode instead of filtering: predicate pushdown would evaluate the rules on every raw row.
        F.explode(F.array_compact(F.array(finding))).alias("finding"),
        "row_count",
    )


def source_rule_coverage(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the rows each rule matches and matches first, and flag rules fully shadowed by earlier ones."""
    funnel = Funnel.open(spark, data_dir, calendar)
    names_by_set = names_by_rule_set(funnel)
    matches = union_by_name(
        *(
            _matches(names, funnel.rules.of(rule_set))
            for rule_set, names in names_by_set.items()
        )
    )
    totals = matches.groupBy("rule_id").agg(
        F.sum("row_count").alias("matched_rows"),
        sum_where(F.col("place") == 0, "row_count").alias("won_rows"),
    )
    return (
        funnel.tables[SOURCE_RULES]
        .select("rule_id", "rule_set", "source")
        .join(totals, "rule_id", "left")
        .fillna(0, ["matched_rows", "won_rows"])
        .withColumn("is_hidden", (F.col("matched_rows") > 0) & (F.col("won_rows") == 0))
    )


def compare_rules(funnel: Funnel, proposed_rules: RuleBook) -> DataFrame:
    """Return the names whose source would change, with row counts. A source is null if no rule matches."""
    classified = []
    for rule_set, names in names_by_rule_set(funnel).items():
        names = funnel.rules.classify(
            names.withColumn("rule_set", F.lit(rule_set)),
            "name",
            None,
            old_source=rule_set,
        )
        classified.append(
            proposed_rules.classify(names, "name", None, new_source=rule_set)
        )
    return (
        union_by_name(*classified)
        .filter("old_source IS DISTINCT FROM new_source")
        .select("rule_set", "name", "old_source", "new_source", "row_count")
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    promoted_sources: Collection[str] = SPONSORED_POST_SOURCES,
) -> DataFrame:
    """Preview a backfill by listing the names reclassified when the promoted sources' rules take priority."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return compare_rules(funnel, funnel.rules.promote(promoted_sources))


def _matches(names: DataFrame, rules: list[SourceRule]) -> DataFrame:
    """Return one row per name and matching rule; `place` is the rule's zero-based rank among the name's matches."""
    name = F.col("name")
    rule_ids = F.array(
        *(F.when(rule.matches(name, F.lower(name)), rule.rule_id) for rule in rules)
    )
    matched_rule_ids = F.array_compact(rule_ids.cast("array<bigint>"))
    return names.select(
        "row_count", F.posexplode(matched_rule_ids).alias("place", "rule_id")
    )
