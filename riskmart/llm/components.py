"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) for every id that ``links`` (a, b) names.

    Each pass points every node at its smallest neighbour, follows the pointers to their ends, and goes on
    with the links between different ends. That at least halves the trees left, so passes stay few even for
    long chains. Nothing but counts reaches the driver. Links of a node to itself, nulls left out, name it.
    """
    links = stored(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).distinct(), "links")
    result = None
    while True:
        both = links.union(links.select("b", "a")).toDF("id", "other")
        ends = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("end")), "pointers")
        while True:
            further = ends.select(F.col("id").alias("at"), F.col("end").alias("further"))
            followed = stored(ends.join(further, F.col("end") == F.col("at")).select("id", "end", "further"), "pointers")
            ends = followed.select("id", F.col("further").alias("end"))
            if followed.where("further != end").isEmpty():
                break
        if result is None:
            result = ends.select("id", F.col("end").alias("component"))
        else:
            step = ends.select(F.col("id").alias("at"), "end")
            result = result.join(step, F.col("component") == F.col("at"), "left").select("id", F.coalesce("end", "component").alias("component"))
        a, b = (ends.select(F.col("id").alias(x), F.col("end").alias(f"{x}_end")) for x in "ab")
        links = links.join(a, "a").join(b, "b").where("a_end != b_end").select(F.col("a_end").alias("a"), F.col("b_end").alias("b"))
        links = stored(links.distinct(), "links")
        if links.isEmpty():
            return result
