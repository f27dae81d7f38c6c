"""Sales funnel and KPI operators over cleaned sales records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import guarded_percentage, nan_to_null, round_half_even
from revlens.functions.text import DUCKDB_WHITESPACE, strip_unicode
from revlens.sources.responses import SALES_RECORDS_UNWRAP_SQL, SALES_RECORDS_WITH_FLAG_SQL

# The default funnel stages, in order.
DEFAULT_STAGES: tuple[str, ...] = (
    "Lead Created",
    "Demo Scheduled",
    "Proposal Sent",
    "Contract Signed",
    "Closed Won",
)
# The stage that marks a won deal.
WON_STAGE = "Closed Won"

SALES_RECORD_COLUMNS = ("customer_id", "stage_name", "event_date", "deal_value")


def clean_sales_records(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trim the text fields and keep each distinct record once per ``by`` group.

    Records are compared on customer_id, stage_name, event_date and
    deal_value (nulls equal).  If the input carries ``_deal_value_sent`` the
    flag is kept, true when any of the merged copies sent the field.
    """
    keys = [*by, *SALES_RECORD_COLUMNS]
    trimmed = records.select(
        *by,
        "customer_id",
        strip_unicode(F.col("stage_name")).alias("stage_name"),
        strip_unicode(F.col("event_date")).alias("event_date"),
        "deal_value",
        *(["_deal_value_sent"] if "_deal_value_sent" in records.columns else []),
    )
    if "_deal_value_sent" in trimmed.columns:
        return trimmed.groupBy(*keys).agg(F.bool_or("_deal_value_sent").alias("_deal_value_sent"))
    return trimmed.dropDuplicates(keys)


def _stage_array(stages: Sequence[str]) -> Column:
    return F.array(
        *[F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order")) for i, s in enumerate(stages)]
    )


def stage_distinct_users(
    records: DataFrame,
    by: Sequence[str] = ("request_date",),
    stages: Sequence[str] | None = None,
    stage_col: str = "stage_name",
    customer_col: str = "customer_id",
    out_stage_col: str = "stage_name",
    approximate_rsd: float | None = None,
) -> DataFrame:
    """Distinct non-null customers per ``by`` group and trimmed stage.

    Stages are compared case-sensitively after trimming; records with no
    stage or customer are left out.  ``stages`` keeps only those stages.
    The distinct count is planned as a two-level aggregate, (group, stage,
    customer) then (group, stage), so a very large stage is spread over all
    tasks before it is counted.  ``approximate_rsd`` switches to a
    HyperLogLog count with that relative standard deviation.
    """
    trimmed = records.select(*by, strip_unicode(F.col(stage_col)).alias(out_stage_col), F.col(customer_col))
    kept = trimmed.filter(F.col(out_stage_col).isNotNull() & F.col(customer_col).isNotNull())
    if stages is not None:
        kept = kept.filter(F.col(out_stage_col).isin(list(stages)))
    if approximate_rsd is not None:
        agg = F.approx_count_distinct(customer_col, approximate_rsd).alias("users")
    else:
        agg = F.count_distinct(customer_col).alias("users")
    return kept.groupBy(*by, out_stage_col).agg(agg)


def funnel_conversion(
    records: DataFrame,
    stages: Sequence[str] = DEFAULT_STAGES,
    by: Sequence[str] = (),
    stage_col: str = "stage_name",
    customer_col: str = "customer_id",
) -> DataFrame:
    """Stage-by-stage funnel of distinct customers, optionally per ``by`` group.

    One row per listed stage (per group with at least one record): users,
    the previous stage's users, conversion_pct (users / previous * 100),
    drop_off_pct (100 minus the rounded conversion) and pct_of_total (users
    over the first stage's users * 100), all rounded half-even to one place.
    The first stage and 0/0 give conversion 100 and drop-off 0; x/0 gives
    null.  Stages are counted independently, so conversion may exceed 100.

    Distinct counts ignore repeated records, so this can take raw records
    without the deduplication shuffle.  The distinct count is planned as
    (group, stage, customer) then (group, stage), so a very large stage is
    spread over all tasks; after that each group holds one row per listed
    stage, a size fixed by the stage list.
    """
    stages = list(stages)
    if not stages:
        raise ValueError("the stage list must not be empty")
    # Records of unlisted stages keep their group under a null stage with no
    # customer, so every group with a record survives the aggregate.
    trimmed = records.select(*by, strip_unicode(F.col(stage_col)).alias("stage"), F.col(customer_col))
    listed = F.col("stage").isin(stages)
    keyed = trimmed.select(
        *by,
        F.when(listed, F.col("stage")).alias("stage"),
        F.when(listed, F.col(customer_col)).alias(customer_col),
    )
    per_stage = keyed.groupBy(*by, "stage").agg(F.count_distinct(customer_col).alias("users"))
    # Each group's counts (at most one per listed stage) become one map, and
    # the stage list is expanded from it: one chain, no join, one read.
    per_group = per_stage.groupBy(*by).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("stage").isNotNull(), F.struct(F.col("stage"), F.col("users"))))
        ).alias("_users")
    )
    spine = per_group.select(*by, "_users", F.inline(_stage_array(stages)))
    joined = spine.select(
        *by,
        "stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        F.coalesce(F.try_element_at(F.col("_users"), F.col("stage")), F.lit(0)).cast("bigint").alias("users"),
    )
    return add_conversion_columns(joined, by)


def add_conversion_columns(stage_users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add prev_users, conversion_pct, drop_off_pct and pct_of_total."""
    w = Window.partitionBy(*by).orderBy("stage_order") if by else Window.orderBy("stage_order")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_prev = stage_users.withColumns({"prev_users": F.lag("users").over(w), "_first": first})
    users = F.col("users").cast("double")
    prev = F.col("prev_users")
    conversion = (
        F.when(prev.isNull(), F.lit(100.0))
        .when((prev == 0) & (F.col("users") == 0), F.lit(100.0))
        .when(prev == 0, F.lit(None).cast("double"))
        .otherwise(round_half_even(users / prev.cast("double") * 100.0, 1))
    )
    out = with_prev.withColumn("conversion_pct", conversion).withColumns(
        {
            "drop_off_pct": round_half_even(F.lit(100.0) - F.col("conversion_pct"), 1),
            "pct_of_total": F.when(F.col("_first") == 0, F.lit(None).cast("double")).otherwise(
                round_half_even(users / F.col("_first").cast("double") * 100.0, 1)
            ),
        }
    )
    return out.select(
        *by,
        "stage",
        "stage_order",
        "users",
        F.col("prev_users").cast("bigint").alias("prev_users"),
        "conversion_pct",
        "drop_off_pct",
        "pct_of_total",
    )


def sales_kpis(clean_records: DataFrame, by: Sequence[str] = (), won_stage: str = WON_STAGE) -> DataFrame:
    """The five headline KPIs per ``by`` group (one row when ``by`` is empty).

    total_leads: distinct customers in any stage; closed_won: distinct
    customers in the won stage; overall_conversion: won / max(leads, 1) *
    100 to 2 places; avg_deal_value and pipeline_value: mean and sum of
    deal_value over rows, to 2 places half-even, computed on exact
    decimals.  When no record sent a deal value at all (no ``deal_value``
    column, or ``_deal_value_sent`` false throughout) both deal KPIs are 0.
    """
    cols = clean_records.columns
    has_deal = "deal_value" in cols
    aggs = [
        F.count_distinct("customer_id").alias("total_leads"),
        F.count_distinct(F.when(F.col("stage_name") == F.lit(won_stage), F.col("customer_id"))).alias("closed_won"),
    ]
    if has_deal:
        # Money is summed as an exact decimal, so the totals and the half-even
        # rounding of the mean do not depend on how rows are partitioned.
        money = nan_to_null(F.col("deal_value")).cast("decimal(38,10)")
        aggs += [F.count(money).alias("_n"), F.sum(money).alias("_sum")]
        sent = F.coalesce(F.bool_or("_deal_value_sent"), F.lit(False)) if "_deal_value_sent" in cols else F.lit(True)
        aggs.append(sent.alias("_sent"))
    grouped = clean_records.groupBy(*by).agg(*aggs)
    if has_deal:
        avg = (
            F.when(~F.col("_sent"), F.lit(0.0))
            .when(F.col("_n") == 0, F.lit(None).cast("double"))
            .otherwise(F.bround(F.try_divide(F.col("_sum"), F.col("_n")), 2).cast("double"))
        )
        pipeline = F.when(~F.col("_sent"), F.lit(0.0)).otherwise(
            F.bround(F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(38,10)")), 2).cast("double")
        )
    else:
        avg = F.lit(0.0)
        pipeline = F.lit(0.0)
    return grouped.select(
        *by,
        F.col("total_leads").cast("bigint").alias("total_leads"),
        F.col("closed_won").cast("bigint").alias("closed_won"),
        round_half_even(guarded_percentage(F.col("closed_won"), F.col("total_leads")), 2).alias(
            "overall_conversion"
        ),
        avg.alias("avg_deal_value"),
        pipeline.alias("pipeline_value"),
    )


def latest_account_segment(accounts: DataFrame) -> DataFrame:
    """customer_id and the trimmed segment of its latest account version."""
    return accounts.groupBy("customer_id").agg(
        F.max_by(strip_unicode(F.col("segment")), F.col("updated_at")).alias("segment")
    )


def funnel_by_segment(
    records: DataFrame, accounts: DataFrame, stages: Sequence[str] = DEFAULT_STAGES
) -> DataFrame:
    """The funnel split by each customer's account segment.

    Customers outside the CRM, or with no segment, form the null group.
    Records are first reduced to distinct (customer, trimmed stage) pairs,
    which is all a distinct-customer funnel needs; a customer with a huge
    number of records then sends at most one row per stage to the join with
    the one-row-per-account segment lookup.
    """
    pairs = records.select("customer_id", strip_unicode(F.col("stage_name")).alias("stage_name")).distinct()
    tagged = pairs.join(latest_account_segment(accounts), "customer_id", "left")
    return funnel_conversion(tagged, stages=stages, by=["segment"])


# DuckDB statements that state the funnel and KPI results directly, over the
# landed tables registered under their own names, for run date 2025-05-20 and
# the default stages.  Rounding is round_even(x * 10^p, 0) / 10^p on doubles,
# which is the same half-even rule as round_half_even.
_W = DUCKDB_WHITESPACE
_STAGES_SQL = "(VALUES " + ", ".join(f"('{s}', {i + 1})" for i, s in enumerate(DEFAULT_STAGES)) + ") s(stage, stage_order)"
_DAY = "DATE '2025-05-20'"


def duckdb_funnel_sql(records_sql: str, group: str | None) -> str:
    """Funnel rows per ``group`` (a column of the records, or None for one funnel)."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    on_group = f"sp.{group} IS NOT DISTINCT FROM c.{group} AND " if group else ""
    groups = f"(SELECT DISTINCT {group} FROM recs)" if group else "(SELECT 1 AS one)"
    return f"""
WITH recs AS ({records_sql}),
counts AS (
    SELECT {g}trim(stage_name, {_W}) AS stage, COUNT(DISTINCT customer_id) AS users
    FROM recs WHERE customer_id IS NOT NULL GROUP BY ALL
),
sp AS (SELECT {"g." + group + ", " if group else ""}s.stage, s.stage_order FROM {groups} g, {_STAGES_SQL}),
f AS (
    SELECT {"sp." + group + ", " if group else ""}sp.stage, sp.stage_order, COALESCE(c.users, 0) AS users
    FROM sp LEFT JOIN counts c ON {on_group}sp.stage = c.stage
),
w AS (
    SELECT f.*, LAG(users) OVER ({part}ORDER BY stage_order) AS prev_users,
           FIRST_VALUE(users) OVER ({part}ORDER BY stage_order) AS first_users
    FROM f
),
c AS (
    SELECT w.*,
           CASE WHEN prev_users IS NULL THEN 100.0::DOUBLE
                WHEN prev_users = 0 AND users = 0 THEN 100.0::DOUBLE
                WHEN prev_users = 0 THEN NULL
                ELSE round_even(CAST(users AS DOUBLE) / CAST(prev_users AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END
             AS conversion_pct
    FROM w
)
SELECT {g}stage, CAST(stage_order AS INTEGER) AS stage_order, CAST(users AS BIGINT) AS users,
       CAST(prev_users AS BIGINT) AS prev_users, conversion_pct,
       round_even((100.0::DOUBLE - conversion_pct) * 10.0, 0) / 10.0 AS drop_off_pct,
       CASE WHEN first_users = 0 THEN NULL
            ELSE round_even(CAST(users AS DOUBLE) / CAST(first_users AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END
         AS pct_of_total
FROM c
"""


def _duckdb_kpis(records_sql: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    return f"""
WITH recs AS ({records_sql}),
clean AS (
    SELECT {g}customer_id, trim(stage_name, {_W}) AS stage_name, trim(event_date, {_W}) AS event_date, deal_value,
           bool_or(deal_value_sent) AS sent
    FROM recs GROUP BY ALL
),
k AS (
    SELECT {g}COUNT(DISTINCT customer_id) AS total_leads,
           COUNT(DISTINCT CASE WHEN stage_name = '{WON_STAGE}' THEN customer_id END) AS closed_won,
           COUNT(deal_value) AS n, SUM(CAST(deal_value AS DECIMAL(38, 10))) AS total,
           COALESCE(bool_or(sent), false) AS sent
    FROM clean {by}
),
m AS (
    -- the mean in cents, rounded half to even with exact integer arithmetic
    SELECT k.*, CAST(total * 10000000000 AS HUGEINT) AS t10, CAST(n AS HUGEINT) * 100000000 AS d FROM k
),
r AS (
    SELECT m.*, abs(t10) // d AS q, abs(t10) % d AS rem FROM m WHERE n > 0
    UNION ALL
    SELECT m.*, NULL, NULL FROM m WHERE n = 0
)
SELECT {g}total_leads, closed_won,
       round_even(CAST(closed_won AS DOUBLE) / GREATEST(CAST(total_leads AS DOUBLE), 1.0) * 100.0 * 100.0, 0) / 100.0
         AS overall_conversion,
       CASE WHEN NOT sent THEN 0.0::DOUBLE WHEN n = 0 THEN NULL
            ELSE sign(t10) * CAST(q + CASE WHEN 2 * rem > d THEN 1 WHEN 2 * rem = d THEN q % 2 ELSE 0 END AS DOUBLE) / 100.0
       END AS avg_deal_value,
       CASE WHEN NOT sent THEN 0.0::DOUBLE ELSE CAST(round_even(COALESCE(total, 0), 2) AS DOUBLE) END
         AS pipeline_value
FROM r
"""


_DAY_RECORDS = f"SELECT * FROM ({SALES_RECORDS_WITH_FLAG_SQL}) r WHERE request_date = {_DAY}"

FUNNEL_CONVERSION_SQL = duckdb_funnel_sql(_DAY_RECORDS, None)

SALES_KPIS_SQL = _duckdb_kpis(_DAY_RECORDS, None)

SALES_KPIS_DAILY_SQL = _duckdb_kpis(SALES_RECORDS_WITH_FLAG_SQL, "request_date")

CLEAN_SALES_RECORDS_SQL = f"""
SELECT DISTINCT customer_id, trim(stage_name, {_W}) AS stage_name, trim(event_date, {_W}) AS event_date, deal_value
FROM ({_DAY_RECORDS}) r
"""

STAGE_DISTINCT_USERS_SQL = f"""
SELECT request_date, trim(stage_name, {_W}) AS stage_name, COUNT(DISTINCT customer_id) AS users
FROM ({SALES_RECORDS_UNWRAP_SQL}) r
WHERE stage_name IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
"""

STAGE_USERS_DEFAULT_SQL = f"""
SELECT request_date, stage_name AS stage, users FROM ({STAGE_DISTINCT_USERS_SQL}) s
WHERE stage_name IN ({", ".join(f"'{s}'" for s in DEFAULT_STAGES)})
"""

FUNNEL_BY_SEGMENT_SQL = duckdb_funnel_sql(
    f"""
    SELECT r.*, a.segment FROM ({_DAY_RECORDS}) r
    LEFT JOIN (
        SELECT customer_id, trim(segment, {_W}) AS segment FROM accounts
        QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
    ) a USING (customer_id)
    """,
    "segment",
)

VALIDATE_FUNNEL_SQL = f"""
SELECT check_name, passed FROM (
    SELECT COUNT(*) > 0 AS not_empty, true AS has_stage_col,
           COALESCE(bool_and(users IS NOT NULL AND users >= 0), true) AS no_negative_users
    FROM ({FUNNEL_CONVERSION_SQL}) f
) UNPIVOT (passed FOR check_name IN (not_empty, has_stage_col, no_negative_users))
"""
