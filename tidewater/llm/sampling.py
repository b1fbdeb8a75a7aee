"""Bounded samples to fit models on."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_id(rows: DataFrame, n: int, by: str) -> DataFrame:
    """At most ``n`` rows of ``rows`` for each value of the column ``by`` (which has few), chosen by the hash of the column ``id`` alone.
    Rows without an id or a value are left out. About 1.5 ``n`` rows of each value are shuffled, whatever the
    size of the input."""
    rows = rows.where(F.col("id").isNotNull() & F.col(by).isNotNull())
    counts = rows.groupBy(by).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*chain.from_iterable((F.lit(r[0]), F.lit(min(1.0, (1.5 * n + 50) / r[1]))) for r in counts))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    order = Window.partitionBy(by).orderBy(F.xxhash64("id"), "id")
    return (rows.where(place < share[F.col(by)] * (1 << 30)).withColumn("sample_number", F.row_number().over(order))
            .where(F.col("sample_number") <= n).drop("sample_number"))
