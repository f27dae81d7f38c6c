from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from revlens.operators.funnel import DEFAULT_STAGES, add_conversion_columns, funnel_conversion, sales_kpis
from revlens.operators.quality import CheckFailed, raise_on_failed_checks, validate_funnel


def _funnel_records(spark):
    # 227 customers, each in exactly one stage: 100, 60, 35, 20, 12.
    sizes = [100, 60, 35, 20, 12]
    rows, cid = [], 0
    for stage, n in zip(DEFAULT_STAGES, sizes):
        for _ in range(n):
            rows.append((cid, stage))
            cid += 1
    return spark.createDataFrame(rows, "customer_id BIGINT, stage_name STRING")


def test_funnel_fixture(spark):
    out = funnel_conversion(_funnel_records(spark)).orderBy("stage_order").collect()
    got = [tuple(r) for r in out]
    assert got == [
        ("Lead Created", 1, 100, None, 100.0, 0.0, 100.0),
        ("Demo Scheduled", 2, 60, 100, 60.0, 40.0, 60.0),
        ("Proposal Sent", 3, 35, 60, 58.3, 41.7, 35.0),
        ("Contract Signed", 4, 20, 35, 57.1, 42.9, 20.0),
        ("Closed Won", 5, 12, 20, 60.0, 40.0, 12.0),
    ]


def test_kpis_fixture_without_deal_values(spark):
    row = sales_kpis(_funnel_records(spark)).collect()[0]
    assert tuple(row) == (227, 12, 5.29, 0.0, 0.0)


def _stage_users(spark, users):
    rows = [(f"s{i}", i + 1, u) for i, u in enumerate(users)]
    return spark.createDataFrame(rows, "stage STRING, stage_order INT, users BIGINT")


@pytest.mark.parametrize(
    "users, conversion, drop_off, share",
    [
        ([4, 0, 0, 2], [100.0, 0.0, 100.0, None], [0.0, 100.0, 0.0, None], [100.0, 0.0, 0.0, 50.0]),
        ([2, 3], [100.0, 150.0], [0.0, -50.0], [100.0, 150.0]),
        ([16, 1], [100.0, 6.2], [0.0, 93.8], [100.0, 6.2]),
        ([0, 3], [100.0, None], [0.0, None], [None, None]),
    ],
)
def test_conversion_rules(spark, users, conversion, drop_off, share):
    out = add_conversion_columns(_stage_users(spark, users)).orderBy("stage_order").collect()
    assert [r.conversion_pct for r in out] == conversion
    assert [r.drop_off_pct for r in out] == drop_off
    assert [r.pct_of_total for r in out] == share
    assert out[0].prev_users is None


def test_stage_matching_trims_but_keeps_case(spark):
    rows = [(1, " Lead Created\xa0"), (2, "lead created"), (3, None), (None, "Lead Created"), (1, "Lead Created"), (4, "Nurture")]
    df = spark.createDataFrame(rows, "customer_id BIGINT, stage_name STRING")
    out = {r.stage: r.users for r in funnel_conversion(df).collect()}
    assert out == {"Lead Created": 1, "Demo Scheduled": 0, "Proposal Sent": 0, "Contract Signed": 0, "Closed Won": 0}


def test_empty_input_gives_zero_stages_and_empty_list_is_rejected(spark):
    df = spark.createDataFrame([], "customer_id BIGINT, stage_name STRING")
    out = funnel_conversion(df).orderBy("stage_order").collect()
    assert [r.users for r in out] == [0, 0, 0, 0, 0]
    assert out[0].pct_of_total is None
    with pytest.raises(ValueError):
        funnel_conversion(df, stages=[])


def test_funnel_per_group(spark):
    rows = [("a", 1, "Lead Created"), ("a", 2, "Lead Created"), ("a", 1, "Closed Won"), (None, 9, "Demo Scheduled")]
    df = spark.createDataFrame(rows, "seg STRING, customer_id BIGINT, stage_name STRING")
    out = funnel_conversion(df, by=["seg"]).collect()
    assert len(out) == 10
    got = {(r.seg, r.stage): r.users for r in out if r.users}
    assert got == {("a", "Lead Created"): 2, ("a", "Closed Won"): 1, (None, "Demo Scheduled"): 1}


def test_kpis_with_deal_values_count_rows(spark):
    rows = [(1, "Lead Created", 10.0), (1, "Closed Won", 10.0), (2, "Lead Created", None), (3, "closed won", 5.005)]
    df = spark.createDataFrame(rows, "customer_id BIGINT, stage_name STRING, deal_value DOUBLE")
    row = sales_kpis(df).collect()[0]
    assert (row.total_leads, row.closed_won, row.overall_conversion) == (3, 1, 33.33)
    # The exact mean is 25.005 / 3 = 8.335, a tie that rounds half to even.
    exact = (Decimal("10") + Decimal("10") + Decimal("5.005")) / 3
    assert row.avg_deal_value == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) == 8.34
    assert row.pipeline_value == 25.0


def test_kpis_deal_field_never_sent_gives_zero(spark):
    rows = [(1, "Lead Created", None, False), (2, "Closed Won", None, False)]
    df = spark.createDataFrame(rows, "customer_id BIGINT, stage_name STRING, deal_value DOUBLE, _deal_value_sent BOOLEAN")
    row = sales_kpis(df).collect()[0]
    assert (row.avg_deal_value, row.pipeline_value) == (0.0, 0.0)
    sent = spark.createDataFrame([(1, "Lead Created", None, True)], df.schema)
    row = sales_kpis(sent).collect()[0]
    assert (row.avg_deal_value, row.pipeline_value) == (None, 0.0)


def test_validate_funnel_checks(spark):
    good = funnel_conversion(_funnel_records(spark))
    assert {r.check_name: r.passed for r in validate_funnel(good).collect()} == {
        "not_empty": True,
        "has_stage_col": True,
        "no_negative_users": True,
    }
    bad = spark.createDataFrame([("x", -1), ("y", None)], "name STRING, users BIGINT")
    with pytest.raises(CheckFailed, match="has_stage_col, no_negative_users"):
        raise_on_failed_checks(validate_funnel(bad))
    empty = spark.createDataFrame([], "stage STRING")
    result = {r.check_name: r.passed for r in validate_funnel(empty).collect()}
    assert result == {"not_empty": False, "has_stage_col": True, "no_negative_users": True}


def test_funnel_per_group_against_brute_force(spark):
    import random

    import numpy as np

    rng = random.Random(3)
    pool = [*DEFAULT_STAGES, "Nurture", " Closed Won", None]
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(12)]), rng.choice(pool)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g STRING, customer_id BIGINT, stage_name STRING").repartition(4)
    got = {(r.g, r.stage): r for r in funnel_conversion(df, by=["g"]).collect()}
    for g in {r[0] for r in rows}:
        users = [len({c for gg, c, s in rows if gg == g and c is not None and s is not None and s.strip() == st}) for st in DEFAULT_STAGES]
        for i, st in enumerate(DEFAULT_STAGES):
            row = got[(g, st)]
            assert row.users == users[i]
            prev = users[i - 1] if i else None
            if prev is None or (prev == 0 and users[i] == 0):
                conv = 100.0
            elif prev == 0:
                conv = None
            else:
                conv = float(np.round(users[i] / prev * 100.0, 1))
            assert row.conversion_pct == conv
            assert row.pct_of_total == (None if users[0] == 0 else float(np.round(users[i] / users[0] * 100.0, 1)))
    assert len(got) == 5 * len({r[0] for r in rows})
