"""Connected components of a table of links, by repeated large-star and small-star steps.

Each step joins the links with one smallest neighbour per node, so the work of a step is
linear in the links, a node with very many links is split like any skewed join, and nothing
is gathered on the driver but two totals that tell when the links have stopped changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.session import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id of ``links (a, b)``; the component is its smallest id.

    Links in either direction, repeated links and self-links are accepted; links with a null end
    are ignored. Ids without a link are not returned.
    """
    links = links.toDF("a", "b").where("a is not null and b is not null and a <> b")
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        links = checkpointed(_small_star(_large_star(links)))
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
