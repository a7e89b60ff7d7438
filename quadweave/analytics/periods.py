"""Validity periods of vertex properties, derived from their meta-properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.functions import values
from quadweave.graphs.base import PropertyGraph
from quadweave.plans.joins import join
from quadweave.vocabulary import Role


def get_validity_periods(
    graph: PropertyGraph, key: str, start_key: str, end_key: str
) -> DataFrame:
    """(vertex, value, start, end) for the properties of `key` with a valid period.

    A period runs from its start up to but excluding its end, both ints. A missing end leaves it
    open, whereas a missing start or a bound that is no valid int makes it void.
    """
    is_start, is_end = (
        graph.is_named(Role.META_PROPERTY, F.col("key"), name)
        for name in (start_key, end_key)
    )
    bound = values.read_as("value", "int")
    bounds = (
        graph.meta_properties_of(key)
        .where(is_start | is_end)
        .groupBy("property")
        .agg(
            F.min(F.when(is_start, bound)).alias("start"),
            F.max(F.when(is_end, bound)).alias("end"),
            F.bool_and(bound.isNotNull()).alias("is_valid"),
        )
        .where("is_valid AND start IS NOT NULL")
    )
    value_text = values.value_text("value").alias("value")
    return join(graph.properties(key), bounds, "property").select(
        "vertex", value_text, "start", "end"
    )


def count_vertices_over_time(
    valid_periods: DataFrame, min_time: int, max_time: int
) -> DataFrame:
    """Return (moment, value, holders): the distinct vertex count per time step and value."""
    start = F.greatest("start", F.lit(min_time))
    end = F.least("end", F.lit(max_time + 1))
    time_step = F.explode(F.sequence(start, end - 1))
    exploded = valid_periods.where(start < end).withColumn("moment", time_step)
    return exploded.groupBy("moment", "value").agg(
        F.count_distinct("vertex").alias("holders")
    )
