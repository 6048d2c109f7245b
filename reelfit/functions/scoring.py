"""Prediction post-processing and error measures as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale's bounds, and the two snap bands applied after clamping:
# values strictly inside (4.75, 4.95) become 4.75, strictly inside (0.55, 0.75) become 0.75.
SCALE_MIN, SCALE_MAX = 0.5, 5.0
UPPER_BAND = (4.75, 4.95, 4.75)
LOWER_BAND = (0.55, 0.75, 0.75)


def clamp(pred: Column, lo: float = SCALE_MIN, hi: float = SCALE_MAX) -> Column:
    """Limit a prediction to [lo, hi]; a null prediction stays null."""
    return F.when(pred > hi, F.lit(hi)).when(pred < lo, F.lit(lo)).otherwise(pred)


def snap_band(pred: Column, lo: float, hi: float, to: float) -> Column:
    """Map values strictly between lo and hi to ``to``; bounds are open."""
    return F.when((pred > lo) & (pred < hi), F.lit(to)).otherwise(pred)


def finalize_prediction(raw: Column) -> Column:
    """Clamp to the rating scale, then snap the upper and lower bands."""
    p = clamp(raw)
    p = snap_band(p, *UPPER_BAND)
    return snap_band(p, *LOWER_BAND)


def finalize_prediction_sql(raw: str) -> str:
    """The same clamp and snap as :func:`finalize_prediction`, as SQL text over ``raw``."""
    lo, hi = SCALE_MIN, SCALE_MAX
    clamped = f"CASE WHEN {raw} > {hi}D THEN {hi}D WHEN {raw} < {lo}D THEN {lo}D ELSE {raw} END"
    up_lo, up_hi, up_to = UPPER_BAND
    dn_lo, dn_hi, dn_to = LOWER_BAND
    return (
        f"CASE WHEN ({clamped}) > {up_lo}D AND ({clamped}) < {up_hi}D THEN {up_to}D "
        f"WHEN ({clamped}) > {dn_lo}D AND ({clamped}) < {dn_hi}D THEN {dn_to}D "
        f"ELSE ({clamped}) END"
    )


def nearest_star(raw: Column) -> Column:
    """The value of the rating scale nearest to a prediction; of two equally near ones the greater."""
    half_stars = F.floor(2 * raw + 0.5 + 1e-9)
    return F.greatest(F.lit(SCALE_MIN), F.least(F.lit(SCALE_MAX), half_stars / 2))


def squared_error(label: Column, pred: Column) -> Column:
    return F.pow(label - pred, F.lit(2.0))


def rmse(label: Column, pred: Column) -> Column:
    """Root mean squared error aggregate; null when any prediction is null."""
    err = squared_error(label, pred)
    return F.when(F.count(err) == F.count(F.lit(1)), F.sqrt(F.avg(err)))
