"""Arithmetic and lookup helpers that behave the same with and without ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null, since both indicate a missing value in telemetry."""
    return when(F.abs(value) < math.inf, as_column(value))


def exceeds(value: Column | str, threshold: float) -> Column:
    """Check that ``value`` is finite and above ``threshold``. Spark treats NaN as greater than any number."""
    column = as_column(value)
    return (column > threshold) & (column < math.inf)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that rounds towards negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` for two counts, rounded half up to two decimals in exact arithmetic."""
    total = as_column(denominator)
    return floor_div(as_column(numerator) * 20_000 + total, total * 2) / 100.0


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column of counts, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def map_values(
    value: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in a small mapping using CASE WHEN. Unmapped values and nulls return ``default``."""
    key_col = as_column(value)
    (first_key, first_result), *remaining_items = mapping.items()
    case_expr = when(key_col == first_key, first_result)
    for key, result in remaining_items:
        case_expr = case_expr.when(key_col == key, result)
    return case_expr.otherwise(default)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Record values may be literals or columns."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
