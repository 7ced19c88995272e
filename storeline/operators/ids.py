"""Dense, ordered surrogate ids without a single-task window.

``row_number()`` over an unpartitioned window -- or over one huge group --
pulls all of its rows into one task. Instead rows are range-partitioned on the
ordering columns (a hot group is split over many partitions), sorted within
each partition, numbered locally, and shifted by the row counts of the
partitions before them. The shift table has one row per (partition, group) and
is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_dense_ids(df: DataFrame, order: list[str | Column], start: int | Column = 0,
                     id_col: str = "id", group_by: list[str] | None = None, parts: int = 0) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order``, restarting per
    ``group_by`` group when given (the group columns must lead ``order``).

    Ids are reproducible when ``order`` is a total order over the rows; rows
    tied on ``order`` get distinct ids in an unspecified order. ``parts`` sets the
    number of partitions that sort the rows; with 0 Spark sets it.
    """
    group_by = list(group_by or [])
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(*([parts] if parts else []), *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_mid", _POS_BITS))
                .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)))
    # The numbered rows are used twice (counts and the final join); a reliable
    # checkpoint pins one numbering so a recomputed partition -- after a lost
    # executor, or a plan that does not reuse the exchange -- cannot disagree.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    # a group's rows lie together in a partition, so its first position is all that numbering needs
    offsets = (tagged.groupBy("_part", *group_by).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return (tagged.join(F.broadcast(offsets.select("_part", *group_by, "_off")),
                        ["_part", *group_by])
            .withColumn(id_col, (start_col + F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_mid", "_part", "_pos", "_off"))
