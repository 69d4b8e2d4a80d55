"""Compute standard deviations of integers from exact sums.

Several scores treat a standard deviation of exactly zero as a special case. Spark's floating-point ``stddev`` can
have a rounding error of 1e-12 for constant input, depending on partitioning. Decimal sums are exact and additive
across groups, so the standard deviation over a Cartesian product can be computed without materialising it.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of one measure, stored in three columns prefixed with ``name``."""

    name: str

    @property
    def columns(self) -> tuple[str, str, str]:
        return f"{self.name}_count", f"{self.name}_sum", f"{self.name}_squares"

    def of(self, value: str, weight: str = "1") -> list[Column]:
        """Return aggregates for the moments of ``value``, ignoring nulls and weighting each row by ``weight``."""
        weight = f"cast({weight} AS decimal(38, 0))"
        terms = (
            f"if({value} IS NULL, NULL, {weight})",
            f"{weight} * ({value})",
            f"{weight} * ({value}) * ({value})",
        )
        return [
            expr(f"sum({term}) AS {column}")
            for term, column in zip(terms, self.columns)
        ]

    def merged(self, weight: str = "1") -> list[Column]:
        """Return aggregates that merge precomputed moments, weighting each row by ``weight``."""
        return [
            expr(f"sum({column} * {weight}) AS {column}") for column in self.columns
        ]

    @property
    def mean(self) -> str:
        count, total, _ = self.columns
        return f"(double({total}) / double({count}))"

    def deviation(self, sample: bool = False) -> str:
        """Return SQL for the population or sample standard deviation; null where it is undefined."""
        count, total, sum_squares = self.columns
        shift = f"bigint(rint({self.mean}))"
        offset = f"({total} - {shift} * {count})"
        sum_sq_dev = f"double({sum_squares} - {shift} * ({total} + {offset})) - pow({offset}, 2) / double({count})"
        return f"sqrt(try_divide({sum_sq_dev}, double({count}) - {int(sample)}))"
