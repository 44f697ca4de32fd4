"""Rules that map indicator readings to scores, risk levels and regimes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from ebbmark.functions.identifiers import (
    CPI,
    LEADING_INDEX,
    RECESSION_PROB,
    SPREAD,
    UNEMPLOYMENT,
)


@dataclass(frozen=True)
class Factor:
    """One indicator in the composite score. The first matching (threshold, score) pair determines its score."""

    name: str
    code: str
    otherwise: int
    below: tuple[tuple[float, int], ...] = ()
    above: tuple[tuple[float, int], ...] = ()

    def score_sql(self, reading: str) -> str:
        """Build the SQL CASE expression that scores a reading. A null reading gets a null score."""
        when_clauses = [
            f"WHEN {reading} < {threshold}D THEN {score}"
            for threshold, score in self.below
        ]
        when_clauses += [
            f"WHEN {reading} > {threshold}D THEN {score}"
            for threshold, score in self.above
        ]
        return f"CASE {' '.join(when_clauses)} WHEN {reading} IS NOT NULL THEN {self.otherwise} END"


# Thresholds and scores for the composite. CPI is scored on its year-over-year change, the others on their levels.
FACTORS = (
    Factor("yield_curve", SPREAD, below=((0, -2), (0.5, -1)), otherwise=1),
    Factor("unemployment", UNEMPLOYMENT, below=((4, 2), (5.5, 0)), otherwise=-2),
    Factor("cpi_trend", CPI, below=((2.5, 2), (4, 0)), otherwise=-2),
    Factor("leading_index", LEADING_INDEX, above=((0, 1),), otherwise=-1),
    Factor("recession_prob", RECESSION_PROB, below=((10, 1), (30, 0)), otherwise=-2),
)
FACTOR_CODES = tuple(factor.code for factor in FACTORS)


@dataclass(frozen=True)
class Scoring:
    """Scoring configuration: the factors and the minimum composite scores for the expansion and neutral regimes."""

    factors: tuple[Factor, ...] = FACTORS
    expansion_from: int = 3
    neutral_from: int = -1


SCORING = Scoring()


def factor_and_score(scoring: Scoring = SCORING) -> Column:
    """Return struct(factor, score) for each row's ``reading``, using the factor that matches its ``code``."""
    when_clauses = (
        f"WHEN '{factor.code}' THEN struct('{factor.name}' AS factor, {factor.score_sql('reading')} AS score)"
        for factor in scoring.factors
    )
    return expr(f"CASE code {' '.join(when_clauses)} END")


def classify_regime(scoring: Scoring = SCORING) -> Column:
    """Map ``composite_score`` to a regime, or to null if the score is null."""
    return expr(
        f"""CASE WHEN composite_score >= {scoring.expansion_from} THEN 'EXPANSION'
                 WHEN composite_score >= {scoring.neutral_from} THEN 'NEUTRAL'
                 WHEN composite_score IS NOT NULL THEN 'CONTRACTION' END"""
    )


def classify_risk_level(score: str = "signal_score") -> Column:
    return expr(
        f"CASE WHEN {score} >= 2 THEN 'ELEVATED' WHEN {score} = 1 THEN 'WATCH' ELSE 'NORMAL' END"
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
