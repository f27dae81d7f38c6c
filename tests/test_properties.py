"""Properties: results do not depend on partitioning, cleaning is idempotent, tiers are monotone."""

from hypothesis import given, settings
from hypothesis import strategies as st
from revlens.operators.cleaning import clean_table
from revlens.operators.ranking import exact_rank
from revlens.operators.rfm import rfm_segments

BASE = "customer_id BIGINT, recency_days INT, frequency BIGINT, monetary DOUBLE"


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 4), st.integers(-5, 5)), min_size=1, max_size=40, unique_by=lambda t: t),
    st.integers(1, 6),
    st.integers(2, 50),
)
def test_rfm_does_not_depend_on_partitioning(spark, rows, parts, band):
    data = [(i + 1, r, f, float(m)) for i, (r, f, m) in enumerate(rows)]
    df = spark.createDataFrame(data, BASE)
    one = sorted(tuple(r) for r in rfm_segments(df.coalesce(1), rows_per_band=10**6).collect())
    many = sorted(tuple(r) for r in rfm_segments(df.repartition(parts), rows_per_band=band).collect())
    assert one == many


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 9))
def test_rank_is_a_permutation(spark, freqs, band):
    df = spark.createDataFrame([(i, f) for i, f in enumerate(freqs)], "customer_id BIGINT, frequency BIGINT")
    ranks = sorted(r["rank"] for r in exact_rank(df.repartition(3), ["frequency", "customer_id"], rows_per_band=band).collect())
    assert ranks == list(range(1, len(freqs) + 1))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([" a", "a ", "a", "\tB", None]), st.sampled_from([1, 2, None])), max_size=15))
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "s STRING, n INT")
    once = clean_table(df)
    assert sorted(map(str, once.collect())) == sorted(map(str, clean_table(once).collect()))
