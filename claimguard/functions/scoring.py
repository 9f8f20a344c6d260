"""Provider risk score and level expressions.

The score weighs denied, open ("stale") and undocumented claims against all of a
provider's claims; the level bands the score. Weights and bands are parameters
whose defaults are the published rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default score weights: points per denied, open and undocumented claim.
DEFAULT_WEIGHTS = (35, 25, 20)
# Default level bands: lower bounds of critical, high and medium.
DEFAULT_BANDS = (80.0, 55.0, 30.0)
# The constant window label carried on every score row, in minutes.
SCORE_WINDOW_MINUTES = 60


@dataclass(frozen=True)
class ScoreRule:
    w_denied: float = DEFAULT_WEIGHTS[0]
    w_stale: float = DEFAULT_WEIGHTS[1]
    w_missing: float = DEFAULT_WEIGHTS[2]
    critical: float = DEFAULT_BANDS[0]
    high: float = DEFAULT_BANDS[1]
    medium: float = DEFAULT_BANDS[2]

    def score(self, denied: Column, stale: Column, missing: Column, total: Column) -> Column:
        """(w_denied*denied + w_stale*stale + w_missing*missing) / total as a double.

        With whole-number weights the numerator is summed exactly as an integer
        and divided once in double precision. NULL when ``total`` is zero.
        """
        weights = (self.w_denied, self.w_stale, self.w_missing)
        if all(float(w).is_integer() for w in weights):
            num = (
                F.lit(int(self.w_denied)) * denied
                + F.lit(int(self.w_stale)) * stale
                + F.lit(int(self.w_missing)) * missing
            ).cast("double")
        else:
            num = (
                F.lit(float(self.w_denied)) * denied.cast("double")
                + F.lit(float(self.w_stale)) * stale.cast("double")
                + F.lit(float(self.w_missing)) * missing.cast("double")
            )
        return F.try_divide(num, total.cast("double"))

    def level(self, score: Column) -> Column:
        return (
            F.when(score >= F.lit(float(self.critical)), F.lit("critical"))
            .when(score >= F.lit(float(self.high)), F.lit("high"))
            .when(score >= F.lit(float(self.medium)), F.lit("medium"))
            .otherwise(F.lit("low"))
        )


DEFAULT_RULE = ScoreRule()
