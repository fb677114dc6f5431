"""Row-level data quality tests for the warehouse models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from tripgap.operators.trips import DROPOFF_CELL, PICKUP_CELL
from tripgap.settings import STATUSES


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls. This is the only test that fails on null values."""

    column: str
    name = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only the accepted values."""

    column: str
    values: tuple
    name = "accepted_values"

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange:
    """Check that a column's values are within inclusive bounds. NaN is always out of range."""

    column: str
    low: float
    high: float = float("inf")
    name = "in_range"

    def broken(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


DataTest = NotNull | AcceptedValues | InRange

MODEL_TESTS: dict[str, tuple[DataTest, ...]] = {
    "staged_trips": (
        NotNull(PICKUP_CELL),
        NotNull(DROPOFF_CELL),
        NotNull("day_of_week"),
        NotNull("hour_of_day"),
        AcceptedValues("day_of_week", (0, 1, 2, 3, 4, 5, 6)),
    ),
    "gap_cells": (
        NotNull("unmet_demand_rate"),
        NotNull("supply_demand_ratio"),
        AcceptedValues("zone_status", STATUSES),
        InRange("unmet_demand_rate", 0.0, 1.0),
        InRange("supply_demand_ratio", 0.0),
    ),
}


def failing_rows(df: DataFrame, *tests: DataTest) -> DataFrame:
    """Return the rows that fail any test, with all their columns and the failures listed in ``failed_tests``."""
    failed_tests = concat_ws(
        ",", *[when(test.broken(), f"{test.column} {test.name}") for test in tests]
    )
    return df.withColumn("failed_tests", failed_tests).filter("failed_tests != ''")


def run_tests(model: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Run all tests in a single pass and return one row per test. Counts are weighted by ``trip_count`` if present."""
    weight = col("trip_count") if "trip_count" in df.columns else lit(1)
    result_structs = [
        struct(
            lit(model).alias("model"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            coalesce(F.sum(weight), lit(0)).alias("checked_rows"),
            coalesce(F.sum(when(test.broken(), weight)), lit(0)).alias("failing_rows"),
        )
        for test in tests
    ]
    results = df.agg(array(*result_structs).alias("results")).select(inline("results"))
    return results.withColumn("passed", col("failing_rows") == 0)
