"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.workspace import Workspace


def _only_stars(links: DataFrame) -> bool:
    """Whether every id has either one smaller neighbour or larger ones alone."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    per_id = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not per_id.agg(F.max((F.col("up") > 0) & (F.col("up") + F.col("down") > 1))).first()[0]


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Return ``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Alternates two steps until only stars are left: each id hands its larger
    neighbours to its smallest one, then its smaller ones.  Every step is an
    aggregate and a join on ids, so no component is ever gathered in one place,
    and the number of passes grows with the logarithm of the longest path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = work.save(links, "component-links")
    while not _only_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = work.save(down.union(least).distinct(), "component-links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def unite_components(components: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """Unite the ``components(id, component)`` that ``links(a, b)`` tie together.

    Both ends of a link are names of components; an id without a row is a
    component of its own.  Only the names that links touch are searched anew.
    """
    united = connected_components(links, work)
    new_names = united.select(F.col("id").alias("component"), F.col("component").alias("new_name"))
    renamed = components.join(new_names, "component", "left").select("id", F.coalesce("new_name", "component").alias("component"))
    return work.save(renamed.union(united).distinct(), "components")
