"""Vehicle scoring: six component scores from 0 to 100 (best) and their weighted sum.

Scoring is a projection of the daily features. It needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roadtally.functions.numeric import round_exact, round_scaled
from roadtally.plans.scoring.features import MISSING_DEFAULTS
from roadtally.sources.schemas import SCORES

# Fill values for metrics that are NaN, or null in a stored row. Invalid temperatures default to
# their target value, whereas temperatures with no readings were already filled with 0 upstream.
INVALID_VALUE_DEFAULTS = {
    **MISSING_DEFAULTS,
    "engine_coolant_temp_avg": 85,
    "transmission_oil_temp_avg": 85,
}


@dataclass(frozen=True)
class LimitRule:
    """A rule that deducts `penalty` from 100 points per unit the metric exceeds `level`."""

    metric: str
    level: float
    penalty: float
    weight: float = 1

    def excess_sql(self) -> str:
        return f"greatest({self.metric} - {self.level}D, 0D)"

    def points_sql(self) -> str:
        return f"greatest(100D - {self.excess_sql()} * {self.penalty}D, 0D)"


@dataclass(frozen=True)
class TargetRule(LimitRule):
    """A rule that deducts `penalty` from 100 points per unit of absolute deviation from `level`."""

    def excess_sql(self) -> str:
        return f"abs({self.metric} - {self.level}D)"


@dataclass(frozen=True)
class Component:
    """A vehicle subsystem, scored as the weighted mean of its rules' points."""

    name: str
    weight: float
    rules: tuple[LimitRule, ...]

    @property
    def rule_weight(self) -> float:
        return round(sum(rule.weight for rule in self.rules), 9)

    def unrounded(self) -> Column:
        weighted_sum = " + ".join(
            f"{rule.points_sql()} * {rule.weight}D" for rule in self.rules
        )
        return expr(
            weighted_sum
            if self.rule_weight == 1
            else f"({weighted_sum}) / {self.rule_weight}D"
        )


# Number of sudden accelerations allowed per day without a penalty.
ACCELERATION_ALLOWANCE = 3

# The scoring rules: each component's weight in the final score, and its metrics' limits or targets,
# penalties per unit and weights within the component.
COMPONENTS = (
    Component(
        "engine_powertrain_score",
        weight=0.25,
        rules=(
            LimitRule("engine_rpm_avg", level=3000, penalty=0.05, weight=0.3),
            TargetRule("engine_coolant_temp_avg", level=85, penalty=2, weight=0.5),
            LimitRule("dtc_count", level=0, penalty=25, weight=0.2),
        ),
    ),
    Component(
        "transmission_drivetrain_score",
        weight=0.15,
        rules=(
            TargetRule("transmission_oil_temp_avg", level=85, penalty=2, weight=0.6),
            LimitRule("gear_change_count", level=150, penalty=0.2, weight=0.4),
        ),
    ),
    Component(
        "brake_suspension_score",
        weight=0.15,
        rules=(
            LimitRule("abs_activation_count", level=5, penalty=5),
            LimitRule("suspension_shock_count", level=50, penalty=0.4),
            TargetRule("brake_pressure", level=30, penalty=2),
        ),
    ),
    Component(
        "adas_safety_score",
        weight=0.15,
        rules=(
            LimitRule("adas_sensor_fault_count", level=1, penalty=10),
            LimitRule("aeb_activation_count", level=1, penalty=10),
        ),
    ),
    Component(
        "electrical_battery_score",
        weight=0.10,
        rules=(
            TargetRule("battery_voltage_avg", level=13.5, penalty=10, weight=0.8),
            LimitRule("engine_start_count", level=5, penalty=10, weight=0.2),
        ),
    ),
    Component(
        "other_score",
        weight=0.20,
        rules=(
            LimitRule(
                "suddenacc_count", level=ACCELERATION_ALLOWANCE, penalty=5, weight=0.7
            ),
            TargetRule("temperature_ambient_avg", level=20, penalty=1, weight=0.3),
        ),
    ),
)

COMPONENT_NAMES = tuple(component.name for component in COMPONENTS)


def with_scores(features_df: DataFrame) -> DataFrame:
    """Add or replace the seven score columns, overwriting null and NaN metrics with defaults.

    Round-number penalties make rounding ties common, so rounding is part of the score definition:
    components round like Python's `round`, and their weighted sum like NumPy's.
    """
    weighted_sum = " + ".join(
        f"{component.name} * {component.weight}D" for component in COMPONENTS
    )
    return (
        features_df.fillna(INVALID_VALUE_DEFAULTS)
        .withColumns(
            {component.name: component.unrounded() for component in COMPONENTS}
        )
        .withColumns({name: round_exact(name) for name in COMPONENT_NAMES})
        .withColumn("final_score", round_scaled(expr(weighted_sum)))
    )


def score_features(features_df: DataFrame) -> DataFrame:
    """Score the feature rows and select the columns of the score table."""
    return with_scores(features_df).selectExpr(*SCORES.schema.names)
