"""Running totals in a seeded random order, for groups of any size.

Rows are ordered by a 64-bit hash, whose leading bits split each group into equal-width ranges without
sampling the data. A window function sums within each range, and a small table supplies the total of the
preceding ranges. The rows are shuffled once, and the result does not depend on the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.frames import broadcast_if_small, unique_column_name

_RANGES_PER_PARTITION = 8


class HashOrder:
    """Computes running totals of ``size`` within each ``group_key``, ordered by ``sort_hash``."""

    def __init__(
        self, df: DataFrame, group_key: Column, sort_hash: Column, size: Column
    ) -> None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._size = size
        self._draw, self._cell, self._base = (
            unique_column_name(df, base_name) for base_name in ("draw", "cell", "base")
        )
        range_id = F.shiftright(
            self._draw, 64 - (num_partitions * _RANGES_PER_PARTITION).bit_length()
        )
        # Wrapping the group key in a struct makes the join null-safe.
        range_key = F.struct(group_key.alias("group"), range_id.alias("part"))
        self._rows = df.withColumn(self._draw, sort_hash).withColumn(
            self._cell, range_key
        )
        preceding_ranges = (
            Window.partitionBy("cell.group")
            .orderBy("cell.part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        self._ranges = broadcast_if_small(
            self._rows.groupBy(F.col(self._cell).alias("cell"))
            .agg(F.sum(size).alias("size"))
            .withColumn("base", F.zeroifnull(F.sum("size").over(preceding_ranges)))
        )

    def totals(self) -> DataFrame:
        """Return the total ``size`` of each ``group``."""
        return self._ranges.groupBy("cell.group").agg(F.sum("size").alias("size"))

    def with_offsets(self, output_col: str) -> DataFrame:
        """Add ``output_col`` with the total size of the preceding rows in the same group."""
        range_window = Window.partitionBy(self._cell).orderBy(self._draw)
        local_offset = F.zeroifnull(
            F.sum(self._size).over(
                range_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        base_offsets = self._ranges.select(
            F.col("cell").alias(self._cell), F.col("base").alias(self._base)
        )
        result = self._rows.join(base_offsets, self._cell).withColumn(
            output_col, F.col(self._base) + local_offset
        )
        return result.drop(self._draw, self._cell, self._base)
