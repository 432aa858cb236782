"""Join many rows with a table of one row per key, where a few keys may hold most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 1000


def look_up(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``values`` to ``rows`` by ``key``; null keys match each other.

    ``values`` has one row per key, and in ``n`` the number of ``rows`` that have
    it.  Keys that hold at least one row in ``HEAVY_KEYS`` are joined by
    broadcast: there are never more than ``HEAVY_KEYS`` of them, and no task has
    to gather their rows.  All others are shuffled.  ``rows`` is read twice, so
    it should be a stored table.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    values = values.withColumnRenamed(key, "_key")
    is_heavy = F.col("n") * HEAVY_KEYS >= F.lit(total)
    heavy, light = F.broadcast(values.where(is_heavy)), values.where(~is_heavy)
    often = rows.join(heavy, rows[key].eqNullSafe(heavy["_key"]))
    seldom = rows.join(heavy.select("_key"), rows[key].eqNullSafe(heavy["_key"]), "left_anti")
    seldom = seldom.join(light, seldom[key].eqNullSafe(light["_key"]), "left")
    return often.unionByName(seldom).drop("_key", "n")
