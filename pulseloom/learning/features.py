"""Extract waveform shape features from a frame's samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.numbers import is_finite
from pulseloom.operators.columns import with_columns_once


def _quantile_sql(sorted_values: str, quantile: float) -> str:
    return f"get({sorted_values}, int((size({sorted_values}) - 1) * {quantile}))"


def _differences_sql(values: str) -> str:
    return f"transform(slice({values}, 2, size({values})), (x, i) -> x - {values}[i])"


# SQL expressions over the finite samples: `n` (count), `ranked` (sorted values), `span` (range),
# and `steps` and `bends` (sorted absolute first and second differences).
SHAPE_FEATURES = {
    "rate": "sampling_rate",
    "length": "n",
    "lowest": "ranked[0]",
    "median": _quantile_sql("ranked", 0.5),
    "highest": "ranked[n - 1]",
    "span": "span",
    "share_at_lowest": "1 - size(array_remove(ranked, ranked[0])) / n",
    "share_at_highest": "1 - size(array_remove(ranked, ranked[n - 1])) / n",
    "share_at_limits": "1 - size(array_remove(array_remove(ranked, ranked[0]), ranked[n - 1])) / n",
    "share_unchanged": "1 - size(array_remove(steps, 0D)) / (n - 1)",
    "resolution": "get(array_remove(steps, 0D), 0)",
    "usual_step": _quantile_sql("steps", 0.5),
    "usual_bend": _quantile_sql("bends", 0.5),
    "relative_step": f"try_divide({_quantile_sql('steps', 0.5)}, span)",
    "relative_leap": f"try_divide({_quantile_sql('steps', 1.0)}, span)",
    "relative_bend": f"try_divide({_quantile_sql('bends', 0.5)}, span)",
    "jaggedness": f"try_divide({_quantile_sql('bends', 0.8)}, {_quantile_sql('steps', 0.8)})",
}


def with_shape_features(frames_df: DataFrame) -> DataFrame:
    """Filter to frames with at least two finite samples and add the ``shape`` feature array.

    All features are finite: null and NaN values are replaced with 0, and extremes are clamped.
    """
    finite_df = with_columns_once(frames_df, {"finite": F.filter("samples", is_finite)})
    features_sql = ", ".join(f"double({sql})" for sql in SHAPE_FEATURES.values())
    fill_and_clamp_sql = "x -> greatest(least(nanvl(nvl(x, 0D), 0D), 1e30), -1e30)"
    return (
        finite_df.where("size(finite) > 1")
        .selectExpr(
            "*",
            "size(finite) AS n",
            "sort_array(finite) AS ranked",
            f"{_differences_sql('finite')} AS rises",
        )
        .selectExpr(
            "*",
            "ranked[n - 1] - ranked[0] AS span",
            "sort_array(transform(rises, x -> abs(x))) AS steps",
            f"sort_array(transform({_differences_sql('rises')}, x -> abs(x))) AS bends",
        )
        .selectExpr(
            *frames_df.columns,
            f"transform(array({features_sql}), {fill_and_clamp_sql}) AS shape",
        )
    )
