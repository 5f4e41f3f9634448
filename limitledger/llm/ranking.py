"""Number the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(rows: DataFrame, groups: list[str], order: str, into: str = "rank") -> DataFrame:
    """Add a gapless number from 0 to each row of its group; ``order`` is unique within a group.

    Every group is dealt over as many parts as the session has shuffle partitions, by a hash
    of ``order``.  Rows are numbered within their part, and the sizes of the parts before it
    are added, so no task holds a whole group.  The numbering depends on the rows and on that
    setting only.  Group columns must not be null.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    keys = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys).count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return (
        dealt.withColumn("_local", local)
        .join(sizes.drop("count"), keys)
        .withColumn(into, F.col("_before") + F.col("_local") - 1)
        .drop("_part", "_before", "_local")
    )
