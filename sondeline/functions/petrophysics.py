"""Quick-look porosity and water saturation estimates stored with every sample.

Both are screening indicators derived from the resistivity curves. They are neither clamped nor
physically calibrated; see ``operators.evaluation.compute_archie_evaluation`` for a physical model.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from sondeline.functions.readings import sql_double
from sondeline.schema import NULL_SENTINEL

# Density of quartz in g/cm3.
MATRIX_DENSITY = 2.65


def is_usable(*cols: str) -> Column:
    """Check that all columns are valid formula inputs: not null, zero or the null sentinel."""
    return expr(
        " AND ".join(f"{c} <> 0 AND {c} <> {sql_double(NULL_SENTINEL)}" for c in cols)
    )


def porosity(curve_col: str = "r15p", matrix: float = MATRIX_DENSITY) -> Column:
    """Return ``1 - curve_col / matrix``, or null if the input is unusable."""
    return when(is_usable(curve_col), expr(f"1 - {curve_col} / {sql_double(matrix)}"))


def water_saturation(shallow_col: str = "r09p", deep_col: str = "r39p") -> Column:
    """Return ``1 / (1 + shallow_col / deep_col)``, or null for unusable input or a zero divisor."""
    saturation = expr(f"try_divide(1D, 1 + try_divide({shallow_col}, {deep_col}))")
    return when(is_usable(shallow_col, deep_col), saturation)
