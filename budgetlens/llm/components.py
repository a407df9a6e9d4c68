"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Give every id in the links (a, b) the smallest id that it is connected to: columns node, class.

    Each pass takes the smallest class among a node's neighbours and then the
    class of that class, so long chains halve; it ends when nothing changes.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("class")), "classes")
    while True:
        near = both.join(classes, both["b"] == classes["node"]).groupBy("a").agg(F.min("class").alias("_near"))
        lower = classes.join(near, classes["node"] == near["a"]).select("node", "class", F.least("class", "_near").alias("_next"))
        jump = classes.select(F.col("node").alias("_next"), F.col("class").alias("_jump"))
        lower = written(lower.join(jump, "_next").select("node", F.col("class").alias("_old"), F.least("_next", "_jump").alias("class")), "classes")
        classes = lower.select("node", "class")
        if lower.where("_old != class").isEmpty():
            return classes
