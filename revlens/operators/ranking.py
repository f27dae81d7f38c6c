"""Exact global ranking without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here the sort key space is cut into bands instead: a bounded sample of the
keys is collected and every ``rows_per_band``-th sampled key becomes a cut
point, each row gets the number of cut points below its key as its band,
rows are numbered inside their band by a partitioned window, and the band's
offset (the running total of the smaller bands' counts, a table with one row
per band) is added.  Cut points only affect balance; ranks are exact because
bands are contiguous ranges of the total order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_ROWS_PER_BAND = 2_000_000
SAMPLE_PER_BAND = 64


def _band_expr(cuts: list[tuple], order_cols: Sequence[str], schema: StructType):
    """The number of cut points below each row's key, by a binary search of their array.

    The array is one constant and the search one small expression, however many
    bands there are.
    """
    if not cuts:
        return F.lit(0)
    key = F.struct(*[F.col(c) for c in order_cols])
    table = F.array(*[F.struct(*[F.lit(v).cast(schema[c].dataType).alias(c) for v, c in zip(cut, order_cols)]) for cut in cuts])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])

    def ahead(at, step):
        below = (at + step <= len(cuts)) & (F.get(table, at + step - 1) < key)
        return F.when(below, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), ahead)


def exact_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    rank_col: str = "rank",
    n: int | None = None,
    rows_per_band: int = DEFAULT_ROWS_PER_BAND,
    seed: int = 17,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position in ascending ``order_cols`` order.

    ``order_cols`` must identify a row (end them with a key), so the rank is
    a permutation of 1..n whatever the partitioning.  ``n`` is the row count
    if already known.  Inputs that feed this more than once should be
    checkpointed first, as the count, the sample and the ranking each read
    them.
    """
    order_cols = list(order_cols)
    if n is None:
        n = df.count()
    bands = max(1, math.ceil(n / rows_per_band))
    cuts: list[tuple] = []
    if bands > 1:
        fraction = min(1.0, bands * SAMPLE_PER_BAND / max(n, 1))
        sample = df.select(*order_cols).sample(fraction=fraction, seed=seed).orderBy(*order_cols).collect()
        step = len(sample) / bands
        picked = {tuple(sample[int(i * step)]) for i in range(1, bands) if int(i * step) < len(sample)}
        cuts = sorted(picked)
    banded = df.withColumn("_band", _band_expr(cuts, order_cols, df.schema))
    sizes = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_band",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_band").orderBy(*[F.col(c).asc() for c in order_cols])
    numbered = banded.withColumn("_rn", F.row_number().over(within))
    # One offset row per band: the band count is bounded by n / rows_per_band.
    return (
        numbered.join(F.broadcast(offsets), "_band")
        .withColumn(rank_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_band", "_rn", "_offset")
    )


def rank_quintile_score(rank: str, n: int) -> F.Column:
    """1 plus the number of k in 1..4 with rank > 1 + (n-1)k/5, in exact integers.

    rank > 1 + (n-1)k/5 is 5(rank-1) > (n-1)k; for n = 1 the score is 1.
    """
    r = F.col(rank)
    terms = [F.when(F.lit(5) * (r - F.lit(1)) > F.lit((n - 1) * k), F.lit(1)).otherwise(F.lit(0)) for k in range(1, 5)]
    return (F.lit(1) + terms[0] + terms[1] + terms[2] + terms[3]).cast("int")
