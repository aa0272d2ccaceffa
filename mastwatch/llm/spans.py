"""Remove byte spans from texts using built-in Spark functions, in time linear in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from mastwatch.llm.corpus import DOC_KEY


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (start, end) rows into a sorted ``spans`` array per ``DOC_KEY``."""
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_run_ids = flagged.withColumn("run", count_if("opens").over(window))
    merged = with_run_ids.groupBy(*DOC_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def slice_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted byte spans. Boundaries may split characters."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(text)))

    def slice_bytes(content: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return bind_once(text.cast("binary"), slice_bytes)
