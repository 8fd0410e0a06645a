"""Declarative alert rules, evaluated per row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.numbers import round_for_comparison

CRITICAL, WARNING = "CRITICAL", "WARNING"


@dataclass(frozen=True)
class AlertRule:
    """A named alert condition and the observed value to report when it triggers."""

    name: str
    severity: str
    broken: Column
    observed: Column | None = None

    @classmethod
    def above(
        cls, name: str, severity: str, observed: Column, threshold: float
    ) -> AlertRule:
        return cls(name, severity, round_for_comparison(observed) > threshold, observed)

    @classmethod
    def below(
        cls, name: str, severity: str, observed: Column, threshold: float
    ) -> AlertRule:
        return cls(name, severity, round_for_comparison(observed) < threshold, observed)

    @classmethod
    def equal(
        cls, name: str, severity: str, observed: Column, value: float
    ) -> AlertRule:
        return cls(name, severity, round_for_comparison(observed) == value, observed)


def evaluate_rules(rules: Sequence[AlertRule]) -> Column:
    """Return an array of (alert_no, alert_type, severity, observed) structs, one per rule the row violates."""
    alerts = (
        F.when(
            rule.broken,
            F.struct(
                F.lit(alert_no).alias("alert_no"),
                F.lit(rule.name).alias("alert_type"),
                F.lit(rule.severity).alias("severity"),
                F.lit(rule.observed).cast("double").alias("observed"),
            ),
        )
        for alert_no, rule in enumerate(rules, start=1)
    )
    return F.array_compact(F.array(*alerts))
