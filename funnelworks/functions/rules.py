"""Ordered rules that map free-text tracker names and UTM tags to source codes."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSTALL_RULES = "install"
CLICK_RULES = "click"
WEB_ORDER_RULES = "web_order"
WEB_VISIT_RULES = "web_visit"

OTHER_CHANNEL = "other"


@dataclass(frozen=True)
class SourceRule:
    """Assigns `source` to names that match `pattern` and `also_pattern`, but not `unless_pattern`.

    Patterns use SQL LIKE syntax and must match the whole name. Only `%` and `_` are special; backslashes are literal.
    """

    rule_id: int
    rule_set: str
    pattern: str
    source: str
    also_pattern: str | None = None
    unless_pattern: str | None = None
    match_case: bool = False

    def matches(self, name: Column, lower_name: Column) -> Column:
        """Return a boolean column indicating whether the rule matches; null for a null name."""

        def matches_pattern(pattern: str) -> Column:
            escaped = pattern.replace("\\", "\\\\")
            return (
                name.like(escaped)
                if self.match_case
                else lower_name.like(escaped.lower())
            )

        condition = matches_pattern(self.pattern)
        if self.also_pattern is not None:
            condition &= matches_pattern(self.also_pattern)
        if self.unless_pattern is not None:
            condition &= ~matches_pattern(self.unless_pattern)
        return condition


class RuleBook:
    """Source rules in priority order. Within a rule set, the first match wins."""

    def __init__(self, rules: Iterable[SourceRule]) -> None:
        self.rules = tuple(rules)

    @classmethod
    def from_table(cls, source_rules: DataFrame) -> RuleBook:
        """Load the rules in rule_id order. The table is hand-maintained and stays small, so it is safe to collect."""
        rows = source_rules.collect()
        return cls(
            sorted(
                (SourceRule(**row.asDict()) for row in rows),
                key=lambda rule: rule.rule_id,
            )
        )

    def of(self, rule_set: str) -> list[SourceRule]:
        return [rule for rule in self.rules if rule.rule_set == rule_set]

    def sources(self, rule_set: str) -> list[str]:
        """Return the distinct source codes in a rule set, sorted by code point."""
        return sorted({rule.source for rule in self.of(rule_set)})

    def channel(self, rule_set: str, source: Column) -> Column:
        """Map sources outside the rule set to `OTHER_CHANNEL`, so that channels have low cardinality."""
        return F.when(source.isin(self.sources(rule_set)), source).otherwise(
            OTHER_CHANNEL
        )

    def promote(self, sources: Collection[str]) -> RuleBook:
        """Return a copy with the rules for `sources` first, so that broader rules cannot shadow them."""
        return RuleBook(sorted(self.rules, key=lambda rule: rule.source not in sources))

    def first_match(self, rule_set: str, name: Column, lower_name: Column) -> Column:
        """Return the source of the first rule that matches the name, or null if none does."""
        case_expr = None
        for rule in self.of(rule_set):
            when = F.when if case_expr is None else case_expr.when
            case_expr = when(rule.matches(name, lower_name), rule.source)
        return F.lit(None).cast("string") if case_expr is None else case_expr

    def classify(
        self, df: DataFrame, name: str, fallback: Column | None, **rule_sets: str
    ) -> DataFrame:
        """Add one column per keyword argument, holding the source that its rule set assigns to column `name`.

        Unmatched rows get `fallback`. The rules compile to a single CASE expression, so no join or
        shuffle is needed. The name is lowercased in a separate projection so that this happens once
        per row instead of once per pattern.
        """
        source_cols = {
            column: self.first_match(rule_set, F.col(name), F.col("_lower_name"))
            for column, rule_set in rule_sets.items()
        }
        if fallback is not None:
            source_cols = {
                column: F.coalesce(source, fallback)
                for column, source in source_cols.items()
            }
        return (
            df.withColumn("_lower_name", F.lower(name))
            .withColumns(source_cols)
            .drop("_lower_name")
        )
