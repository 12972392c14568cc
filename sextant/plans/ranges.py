"""Ordered steps over groups of any size: neighbours in a group, without one task per group.

A window over a key sorts all rows of that key in one task, so a key with a third of all rows
decides how long a job takes. Here such long groups are cut into ranges of the order column, at
its quantiles, and each range is a window of its own. What a row needs from beyond its range is
carried there: the last row of the range before and the first row of the range after.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A long group is cut into at most this many ranges.
MAX_PARTS = 1024
#: Keys are counted in this many bins to find long groups.
KEY_BINS = 16 * MAX_PARTS


def cut_long_groups(rows: DataFrame, keys: Sequence[str], order: str,
                    parts: int | None = None) -> DataFrame:
    """``rows`` with an integer ``part``: 0, or in long groups the range of ``order``, from 1.

    A group is long when it holds more than one ``parts``-th of all rows, so there are fewer than
    ``parts`` of them and their keys can be sent to every task. ``parts`` is the number of
    shuffle partitions if not given. ``order`` holds integers; rows equal in it share a part.
    ``rows`` are read three times, so they should be stored.
    """
    spark = rows.sparkSession
    parts = min(parts or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_PARTS)
    # A long group makes its bin of keys long, and counting the few bins is quick. Only groups in long bins are counted.
    key_bin = F.pmod(F.xxhash64(*keys), F.lit(KEY_BINS))
    bins = rows.groupBy(key_bin.alias("bin")).agg(F.count("*").alias("rows")).collect()
    least = sum(b["rows"] for b in bins) / parts
    long_bins = [b["bin"] for b in bins if b["rows"] > least]
    if not long_bins or parts < 2:
        return rows.withColumn("part", F.lit(0))
    sizes = rows.where(key_bin.isin(long_bins)).groupBy(*keys).agg(F.count("*").alias("__rows"))
    found = sizes.where(F.col("__rows") > least).drop("__rows").collect()
    if not found:
        return rows.withColumn("part", F.lit(0))
    long_keys = F.broadcast(spark.createDataFrame(found, sizes.drop("__rows").schema).select(
        *[F.col(key).alias(f"__{key}") for key in keys], F.lit(True).alias("__long")))
    same = [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys]
    marked = rows.join(long_keys, same, "left").drop(*[f"__{key}" for key in keys])
    fractions = [i / parts for i in range(1, parts)]
    cuts = marked.where("__long").agg(
        F.percentile_approx(order, fractions, max(10_000, 10 * parts))).first()[0]
    part = F.expr(_range_number(sorted(set(cuts or [])), order, 1))
    return marked.withColumn("part", F.when(F.col("__long").isNull(), 0)
                             .when(F.col(order).isNull(), 1).otherwise(part)).drop("__long")


def _range_number(cuts: list[int], order: str, first: int) -> str:
    """SQL for the number of ``cuts`` below ``order``, plus ``first``: a binary search."""
    if not cuts:
        return str(first)
    middle = len(cuts) // 2
    return (f"if(`{order}` <= {int(cuts[middle])}L, {_range_number(cuts[:middle], order, first)}, "
            f"{_range_number(cuts[middle + 1:], order, first + middle + 1)})")


def with_neighbours(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """``rows`` with ``previous`` and ``next``, the rows beside each in its group, or null.

    Both are structs of the columns ``order`` and ``values``. Groups are ordered by the columns
    ``order``, which should tell all rows of a group apart; the first holds integers and decides
    where long groups are cut (see :func:`cut_long_groups`).
    """
    cut = cut_long_groups(rows, keys, order[0], parts)
    row = F.struct(*order, *values)
    by_part = Window.partitionBy(*keys).orderBy("part")
    ends = (cut.where("part > 0").groupBy(*keys, "part")
               .agg(F.min(row).alias("head"), F.max(row).alias("tail"))
               .withColumn("before", F.lag("tail").over(by_part))
               .withColumn("after", F.lead("head").over(by_part)))
    carried = ends.select(*keys, "part", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("before").alias("row")),
        F.struct(F.lit(2).alias("side"), F.col("after").alias("row")))).alias("c"))
    carried = carried.where("c.row IS NOT NULL").select(*keys, "part", "c.side", "c.row.*")
    by_row = Window.partitionBy(*keys, "part").orderBy("side", *order)
    both = cut.withColumn("side", F.lit(1)).unionByName(carried, allowMissingColumns=True)
    return (both.withColumn("previous", F.lag(row).over(by_row))
                .withColumn("next", F.lead(row).over(by_row))
                .where("side = 1").drop("side", "part"))


def with_running(cut: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                 aggregate: Callable[[str], Column], value: str,
                 join: Callable[[Column, Column], Column]) -> DataFrame:
    """``cut`` with ``name``: the running ``aggregate`` of ``value`` up to and with each row.

    ``cut`` comes from :func:`cut_long_groups`, cut by the first column of ``order``. ``join``
    puts the aggregates of two parts together: ``+`` for sums. Keys are not null.
    """
    own = Window.partitionBy(*keys, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.where("part > 0").groupBy(*keys, "part").agg(aggregate(value).alias("__total"))
                 .select(*keys, "part", aggregate("__total").over(earlier).alias("__before"))
                 .where("__before is not null"))
    both = cut.withColumn(name, aggregate(value).over(own)).join(
        F.broadcast(before), [*keys, "part"], "left")
    return both.withColumn(name, F.when(F.col("__before").isNull(), F.col(name)).otherwise(
        join(F.col(name), F.col("__before")))).drop("__before")
