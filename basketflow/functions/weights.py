"""The support-damped weight rule of the ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketflow.config import SUPPORT_THRESHOLD


def damped_weight(score: Column, support: Column, threshold: float | Column = SUPPORT_THRESHOLD) -> Column:
    """``score * support / threshold`` when ``support <= threshold``, else ``score``.

    Thinly supported model edges are damped in proportion to their support. A NULL
    support takes the full score and a NULL score gives NULL. Arithmetic is in double
    precision, multiplying before dividing, without rounding.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    score_d = score.cast("double")
    damped = score_d * support.cast("double") / t.cast("double")
    return F.when(support <= t, damped).otherwise(score_d)
