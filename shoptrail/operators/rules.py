"""Declarative data quality rules. To add a check, add a rule to the list passed to ``check_rules``."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import rejection_conditions, total
from shoptrail.functions.times import parse_instant


@dataclass(frozen=True)
class RowRule:
    """Row-level check: of the rows matching ``applies`` (all by default), those matching ``fails`` fail."""

    name: str
    fails: Column
    applies: Column | None = None

    def outcome(self) -> Column:
        applies = F.lit(True) if self.applies is None else self.applies
        return _build_rule_result(
            self.name, F.count_if(applies), F.count_if(applies & self.fails)
        )


@dataclass(frozen=True)
class UniqueRule:
    """Fails every row whose non-null value in ``column`` occurs more than once."""

    name: str
    column: str

    def check(self, df: DataFrame) -> DataFrame:
        return _evaluate_value_rule(
            self.name, _value_counts(df, self.column), F.col("count") > 1
        )


@dataclass(frozen=True)
class KnownValueRule:
    """Referential integrity check: fails every row whose non-null ``column`` value has no match in ``known``."""

    name: str
    column: str
    known: DataFrame

    def check(self, df: DataFrame) -> DataFrame:
        known_values = self.known.select(
            self.column, F.lit(True).alias("_known")
        ).distinct()
        value_counts = _value_counts(df, self.column).join(
            known_values, self.column, "left"
        )
        return _evaluate_value_rule(self.name, value_counts, F.col("_known").isNull())


Rule = RowRule | UniqueRule | KnownValueRule


def _build_rule_result(
    name: str, checked_count: Column, failed_count: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("rule_name"),
        checked_count.alias("checked_rows"),
        failed_count.alias("failed_rows"),
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).groupBy(column).count()


def _evaluate_value_rule(
    name: str, value_counts: DataFrame, failure_condition: Column
) -> DataFrame:
    result = _build_rule_result(
        name, total("count"), total(F.when(failure_condition, F.col("count")))
    )
    return value_counts.agg(result.alias("outcome")).select("outcome.*")


def raw_event_rules(catalog: DataFrame) -> list[Rule]:
    """Return the standard rules for raw events, which must have a ``landed_at`` column."""
    event_time = parse_instant("event_timestamp")
    conditions = rejection_conditions(event_time)
    return [
        RowRule("user_present", fails=conditions["missing_user"]),
        RowRule("time_valid", fails=conditions["bad_timestamp"]),
        RowRule("type_known", fails=conditions["bad_event_type"]),
        UniqueRule("event_id_unique", "event_id"),
        RowRule(
            "price_positive",
            fails=F.col("price") <= 0,
            applies=F.col("price").isNotNull(),
        ),
        RowRule(
            "not_after_landing",
            fails=event_time > F.col("landed_at"),
            applies=event_time.isNotNull(),
        ),
        KnownValueRule("product_known", "product_id", catalog),
    ]


def check_rules(
    df: DataFrame, rules: Sequence[Rule], tolerance: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return one result row per rule. ``passed`` is true if at most ``tolerance`` of the checked rows fail.

    All row-level rules are evaluated in a single pass; every other rule reads only its own column.
    """
    if not rules:
        raise ValueError("There must be at least one rule to check.")
    results = [rule.check(df) for rule in rules if not isinstance(rule, RowRule)]
    if row_rule_exprs := [
        rule.outcome() for rule in rules if isinstance(rule, RowRule)
    ]:
        results.append(
            df.agg(F.array(*row_rule_exprs).alias("outcomes")).select(
                F.inline("outcomes")
            )
        )
    within_tolerance = (
        F.col("failed_rows") * tolerance.denominator
        <= F.col("checked_rows") * tolerance.numerator
    )
    return reduce(DataFrame.unionByName, results).withColumn("passed", within_tolerance)
