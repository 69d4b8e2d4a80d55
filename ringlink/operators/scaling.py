"""Scale columns using table-wide statistics. Only one row of aggregates is collected to the driver."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ringlink.sources.scratch import collect_aggregates

_FLOAT_TOLERANCE = 1e-9


def sample_deviations(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the sample standard deviation of each column, or None if there are fewer than two rows.

    The results are compared with counts, so near-integers (especially 0) are rounded to remove floating-point error.
    """
    stddevs = collect_aggregates(
        df, **{column: f"stddev_samp({column})" for column in columns}
    )
    for column, stddev in stddevs.items():
        if stddev and abs(stddev - round(stddev)) < _FLOAT_TOLERANCE:
            stddevs[column] = float(round(stddev))
    return stddevs


def scale_min_max(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    if_constant: float | None,
    absolute_tolerance: float = 0.0,
) -> DataFrame:
    """Add a column for each SQL expression in ``column_exprs``, min-max scaled to [0, 1]. Reads ``df`` twice.

    If the minimum and maximum are equal within floating-point tolerance, scaling is undefined and every row gets
    ``if_constant``.
    """
    bounds = df.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in column_exprs.values())
    ).first()
    scaled_columns = {}
    for (name, expr), (low, high) in zip(column_exprs.items(), bounds):
        if low is None or math.isclose(
            low, high, rel_tol=_FLOAT_TOLERANCE, abs_tol=absolute_tolerance
        ):
            scaled_columns[name] = lit(if_constant).cast("double")
        else:
            scaled_columns[name] = (F.expr(expr) - low) / (high - low)
    return df.withColumns(scaled_columns)
