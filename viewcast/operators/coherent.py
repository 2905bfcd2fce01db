"""Forecasts that add up: parts to their group, and groups to the total.

Forecasts made apart for parts, groups and the total disagree. The closest ones that agree minimise the squared changes, each
divided by the forecast it changes, so that large series take up more of the difference. For a tree this has a closed form: what
the parts of a group and its own forecast say together is a weighted mean, and so is the total; changes are then passed down
in proportion. It takes sums and joins only, whatever the number of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(parts: DataFrame, groups: DataFrame, total: DataFrame) -> DataFrame:
    """Adjusts forecasts of three levels until they add up.

    ``parts`` has ``name, group, day, base, actual``, ``groups`` has ``group, day, base`` and ``total`` has ``day, base``. All ``base`` values are
    above 0, and so are the results. Returns ``level`` (``part``, ``group`` or ``total``), ``name, day, base, forecast, actual``; the actual values of groups and
    the total are those of their parts, and the total's name is ``all``.
    """
    sums = parts.groupBy("group", "day").agg(F.sum("base").alias("part_sum"), F.sum("actual").alias("actual"))
    mean = 2 / (1 / F.col("part_sum") + 1 / F.col("base"))
    groups = groups.join(sums, ["group", "day"]).withColumn("mean", mean)
    totals = groups.groupBy("day").agg(F.sum("mean").alias("group_sum"), F.sum("actual").alias("actual")).join(total, "day")
    totals = totals.withColumn("forecast", 3 / (2 / F.col("group_sum") + 1 / F.col("base")))

    scale = totals.select("day", (F.col("forecast") / F.col("group_sum")).alias("scale"))
    groups = groups.join(scale, "day").withColumn("forecast", F.col("mean") * F.col("scale"))
    share = groups.select("group", "day", (F.col("forecast") / F.col("part_sum")).alias("scale"))
    parts = parts.join(share, ["group", "day"]).withColumn("forecast", F.col("base") * F.col("scale"))

    def level(rows: DataFrame, name: str, label) -> DataFrame:
        return rows.select(F.lit(name).alias("level"), label.alias("name"), "day", "base", "forecast", F.col("actual").cast("double").alias("actual"))

    return level(parts, "part", F.col("name")).union(level(groups, "group", F.col("group"))).union(level(totals, "total", F.lit("all")))
