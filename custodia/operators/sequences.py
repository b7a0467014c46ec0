"""The next row within a group, without sending a whole group to one task.

A window ``lead`` partitioned by group puts every row of a group in one
task, so one group holding a large share of the rows becomes a straggler.
Here the rows are range-partitioned on (group, order) instead, so a large
group is spread over several partitions; ``lead`` is taken inside each
partition, and the last row of a group in a partition takes its successor
from the first row of the next non-empty partition when that row belongs to
the same group.  The partitioned rows are checkpointed once so that both
steps see the same placement.  The boundary table has one row per
partition, a size bound fixed by the partition count, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import ensure_checkpoint_dir


def lead_in_group(df: DataFrame, group: str, order: Sequence[str], columns: Sequence[str],
                  num_partitions: int | None = None, prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><col>`` for each of ``columns``: its value on the next
    row of the same ``group`` by ``order`` (NULL on a group's last row).
    ``order`` must make rows unique within a group."""
    order = list(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, group, *order)
              .withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part", group).orderBy(*order)
    # Range bounds come from a sample, and rows reach a shuffle in no fixed
    # order, so two evaluations may place a boundary row differently.  The
    # partitioned rows are therefore checkpointed once (to the shared
    # checkpoint folder) and both the local leads and the boundary table are
    # read from that one copy.
    with_lead = ranged.select("*", *[F.lead(c).over(local).alias(f"{prefix}{c}") for c in columns],
                              F.lead(F.lit(True)).over(local).alias("_has_next")).checkpoint(eager=True)

    # First row of every partition, and for each partition the first row of
    # the next non-empty one.
    extra = [c for c in columns if c not in order and c != group]
    firsts = (with_lead.groupBy("_part")
              .agg(F.min(F.struct(group, *order, *extra)).alias("_first")))
    following = (firsts.select(F.col("_part"),
                               F.lead("_first").over(Window.orderBy("_part")).alias("_next_first"))
                 .where(F.col("_next_first").isNotNull()))
    joined = with_lead.join(F.broadcast(following), on="_part", how="left")
    cross = (F.col("_has_next").isNull()
             & (F.col("_next_first").getField(group) == F.col(group)))
    filled = {f"{prefix}{c}": F.when(cross, F.col("_next_first").getField(c))
              .otherwise(F.col(f"{prefix}{c}")) for c in columns}
    return joined.withColumns(filled).drop("_part", "_has_next", "_next_first")
