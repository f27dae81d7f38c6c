import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.sinks.tables import TableNotEmpty, read_stored, stringify_temporal, table_exists, write_table
from revlens.sources.json_files import read_json_records, write_json_records

SCHEMA = "stage STRING, users BIGINT, loaded_date DATE"
DAY1, DAY2 = dt.date(2025, 5, 19), dt.date(2025, 5, 20)


def _rows(spark, day, n=2):
    return spark.createDataFrame([(f"s{i}", i, day) for i in range(n)], SCHEMA)


def test_append_creates_and_matches_by_name(spark, workdir):
    target = f"{workdir}/t"
    assert not table_exists(spark, target)
    write_table(_rows(spark, DAY1), target, partition_by=["loaded_date"])
    assert table_exists(spark, target)
    assert table_exists(spark, "t", warehouse=workdir)
    late = spark.createDataFrame([(7, "x")], "users BIGINT, stage STRING")
    write_table(late, target, partition_by=["loaded_date"])
    out = sorted((r.stage, r.users, r.loaded_date) for r in read_stored(spark, target).collect() if r.stage == "x")
    assert out == [("x", 7, None)]
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([(1,)], "other INT"), target)


def test_replace_partition_and_skip_empty(spark, workdir):
    target = f"{workdir}/t"
    write_table(_rows(spark, DAY1), target, partition_by=["loaded_date"])
    write_table(_rows(spark, DAY2), target, partition_by=["loaded_date"])
    for _ in range(2):
        write_table(_rows(spark, DAY2, 3), target, mode="overwrite", partition_by=["loaded_date"], replace_partitions=True)
    counts = {}
    for r in read_stored(spark, target).collect():
        counts[r.loaded_date] = counts.get(r.loaded_date, 0) + 1
    assert counts == {DAY1: 2, DAY2: 3}
    empty = spark.createDataFrame([], SCHEMA)
    assert write_table(empty, target, mode="append") is False
    assert write_table(empty, target, mode="overwrite") is False
    assert read_stored(spark, target).count() == 5


def test_write_if_empty(spark, workdir):
    target = f"{workdir}/t"
    write_table(_rows(spark, DAY1).limit(0), target, mode="overwrite", skip_empty=False)
    assert write_table(_rows(spark, DAY1), target, mode="if_empty") is True
    with pytest.raises(TableNotEmpty):
        write_table(_rows(spark, DAY2), target, mode="if_empty")
    assert read_stored(spark, target).count() == 2
    fresh = f"{workdir}/fresh"
    assert write_table(_rows(spark, DAY1), fresh, mode="if_empty") is True


def test_stringify_temporal_is_utc_and_zone_independent(spark):
    rows = [(dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 2)),
            (dt.datetime(2025, 7, 1, 23, 59, 59, 120000, tzinfo=dt.timezone.utc), None),
            (None, None)]
    df = spark.createDataFrame(rows, "ts TIMESTAMP, naive TIMESTAMP_NTZ")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = stringify_temporal(df).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.ts for r in out] == ["2025-01-02 03:04:05+00:00", "2025-07-01 23:59:59.120000+00:00", None]
    assert out[0].naive == dt.datetime(2025, 1, 2)
    assert dict(stringify_temporal(df).dtypes)["naive"] == "timestamp_ntz"


def test_json_roundtrip_keeps_types_and_null_columns(spark, workdir):
    # A numeric-looking string and a column that is null everywhere.
    df = spark.createDataFrame([("007", None, 1.5), ("x", None, None)], "code STRING, empty STRING, v DOUBLE")
    write_json_records(df, f"{workdir}/j")
    back = read_json_records(spark, f"{workdir}/j", df.schema)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{workdir}/j/*.json"))
    assert '"empty":null' in text


def test_catalog_tables(spark):
    name = "revlens_catalog_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert not table_exists(spark, name)
    write_table(_rows(spark, DAY1), name, mode="append")
    assert table_exists(spark, name)
    write_table(spark.createDataFrame([(3, "z")], "users BIGINT, stage STRING"), name, mode="append")
    assert read_stored(spark, name).count() == 3
    with pytest.raises(TableNotEmpty):
        write_table(_rows(spark, DAY2), name, mode="if_empty")
    write_table(_rows(spark, DAY2, 1), name, mode="overwrite")
    assert [tuple(r) for r in read_stored(spark, name).collect()] == [("s0", 0, DAY2)]
    spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize("catalog", [False, True])
def test_new_columns_are_null_in_earlier_rows(spark, workdir, catalog):
    target = f"grown_{workdir[-6:].lower()}" if catalog else f"{workdir}/t"
    write_table(_rows(spark, DAY1, 1), target, partition_by=["loaded_date"])
    later = _rows(spark, DAY2, 1).withColumn("region name", F.lit("EU"))
    with pytest.raises(ValueError):
        write_table(later, target, partition_by=["loaded_date"])
    write_table(later, target, partition_by=["loaded_date"], add_columns=True)
    write_table(_rows(spark, DAY2, 1), target, partition_by=["loaded_date"], add_columns=True)
    stored = read_stored(spark, target, all_columns=True)
    assert sorted((str(r.loaded_date), str(r["region name"])) for r in stored.collect()) == [(str(DAY1), "None"), (str(DAY2), "EU"), (str(DAY2), "None")]
