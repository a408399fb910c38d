"""What each delivery of a feed changes against the one before it.

Deliveries are compared as bags of lines. Every row counts once for its own delivery and once, negatively, for the
next one of its feed; what is left after adding up is the difference. That takes one aggregation, which starts
before the shuffle, whatever the number and size of the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_if_small


def delivery_chain(requests: DataFrame) -> DataFrame:
    """``refid`` with the ``previous_refid`` and ``next_refid`` of its feed, in the order of the request ids."""
    order = Window.partitionBy(F.upper(F.trim("dataset_id")), F.upper(F.trim("table_name"))).orderBy("unique_id")
    return requests.select(F.col("unique_id").alias("refid"), F.lag("unique_id").over(order).alias("previous_refid"),
                           F.lead("unique_id").over(order).alias("next_refid"))


def delivery_changes(chain: DataFrame, rows: DataFrame) -> DataFrame:
    """``refid``, ``previous_refid``, ``line`` and ``change``: how many more times (or, negative, fewer times) a delivery holds
    a line than the one before it. Unchanged lines give no row; the first delivery adds all it holds.

    ``rows(refid, line)`` are data rows. One carriage return at the end of a line doesn't count.
    """
    sides = broadcast_if_small(chain)
    line = F.regexp_replace("line", r"\r\z", "")
    signed = rows.join(sides, "refid").select(line.alias("line"), F.explode(F.array(
        F.struct(F.col("refid"), F.lit(1).alias("change")), F.struct(F.col("next_refid").alias("refid"), F.lit(-1).alias("change")))).alias("at"))
    changed = signed.where("at.refid is not null").groupBy("at.refid", "line").agg(F.sum("at.change").alias("change")).where("change <> 0")
    return changed.join(sides, "refid").select("refid", "previous_refid", "line", "change")
