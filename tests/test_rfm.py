import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from revlens.operators.ranking import exact_rank
from revlens.operators.rfm import recency_quintile_edges, rfm_base_metrics, rfm_segments

AS_OF = dt.date(2026, 1, 1)
BASE = "customer_id BIGINT, recency_days INT, frequency BIGINT, monetary DOUBLE"


@pytest.mark.parametrize("rows_per_band", [1_000_000, 7, 2])
def test_exact_rank_is_a_sorted_permutation(spark, rows_per_band):
    rng = random.Random(5)
    rows = [(k, rng.choice([1, 1, 1, 2, 3, 50])) for k in rng.sample(range(10_000), 60)]
    df = spark.createDataFrame(rows, "customer_id BIGINT, frequency BIGINT").repartition(5)
    got = {r.customer_id: r.rank for r in exact_rank(df, ["frequency", "customer_id"], rows_per_band=rows_per_band).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_equal_frequency_scores(spark):
    rows = [(k, 10, 1, float(k)) for k in range(1, 8)]
    out = rfm_segments(spark.createDataFrame(rows, BASE)).orderBy("customer_id").collect()
    assert [r.f_score for r in out] == [1, 1, 2, 3, 4, 5, 5]
    assert all(r.r_score == 5 for r in out)


def test_single_customer(spark):
    out = rfm_segments(spark.createDataFrame([(1, 3, 2, 9.5)], BASE)).collect()[0]
    assert (out.r_score, out.f_score, out.m_score, out.rfm_total, out.rfm_segment) == (5, 1, 1, 7, "At Risk")


def test_segments_against_brute_force(spark):
    rng = random.Random(11)
    rows = [(k, rng.randint(0, 400), rng.randint(1, 9), round(rng.uniform(-50, 900), 2)) for k in range(1, 38)]
    got = {r.customer_id: r for r in rfm_segments(spark.createDataFrame(rows, BASE), rows_per_band=9).collect()}
    n = len(rows)
    rec = np.array([r[1] for r in rows], dtype=float)
    edges = np.quantile(rec, [0.2, 0.4, 0.6, 0.8])
    f_rank = {k: i + 1 for i, (k, *_) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    m_rank = {k: i + 1 for i, (k, *_) in enumerate(sorted(rows, key=lambda r: (r[3], r[0])))}

    def q(rank):
        return 1 + sum(5 * (rank - 1) > (n - 1) * k for k in range(1, 5))

    for k, r, f, m in rows:
        row = got[k]
        assert row.r_score == 5 - int(sum(e < r for e in edges))
        assert row.f_score == q(f_rank[k])
        assert row.m_score == q(m_rank[k])
        total = row.r_score + row.f_score + row.m_score
        assert row.rfm_total == total
        assert row.rfm_segment == ("Lost" if total <= 6 else "At Risk" if total <= 9 else "Loyal" if total <= 12 else "Champion")


def test_base_metrics_and_edges(spark):
    rows = [
        (1, 1, dt.date(2025, 12, 31), Decimal("5.00")),
        (1, 1, dt.date(2025, 12, 31), Decimal("5.00")),
        (2, 2, dt.date(2025, 1, 1), None),
        (3, None, dt.date(2025, 1, 1), Decimal("1.00")),
        (4, 3, dt.date(2026, 1, 3), Decimal("-2.50")),
    ]
    tx = spark.createDataFrame(rows, "transaction_id BIGINT, customer_id BIGINT, transaction_date DATE, amount DECIMAL(18,2)")
    base = rfm_base_metrics(tx, AS_OF)
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary) for r in base.collect()}
    assert got == {1: (1, 2, 10.0), 2: (365, 1, 0.0), 3: (-2, 1, -2.5)}
    edges = [r.edge for r in recency_quintile_edges(base).orderBy("p").collect()]
    assert edges == pytest.approx(list(np.quantile([1, 365, -2], [0.2, 0.4, 0.6, 0.8])))
    approx = [r.edge for r in recency_quintile_edges(base, approximate=True).orderBy("p").collect()]
    assert set(approx) <= {1.0, 365.0, -2.0}
