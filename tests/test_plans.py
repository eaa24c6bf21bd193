"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt
from sentrylake.operators import store as st
from sentrylake.operators.batch import select_batch, select_typed_batch
from sentrylake.operators.features import event_features
from sentrylake.sources.tables import read_event_store, read_typed_store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_prefilter_and_column_pruning(spark, sf001):
    df = event_features(select_batch(read_event_store(spark, sf001), dt.datetime(2024, 3, 20), 24))
    plan = _plan(df)
    assert "GreaterThanOrEqual(event_time,2024-03-14)" in plan
    for schema in [line.split("ReadSchema:")[1] for line in plan.split("\n") if "ReadSchema:" in line]:
        assert "raw_json" not in schema and "description" not in schema


def test_typed_store_batch_prunes_date_partitions(spark, sf001, tmp_path):
    typed, _ = st.typed_event_store(read_event_store(spark, sf001))
    path = str(tmp_path / "typed")
    typed.write.partitionBy("event_date").parquet(path)
    store = read_typed_store(spark, path)
    as_of = dt.datetime(2024, 3, 20, 12)
    batch = select_typed_batch(store, as_of, 36)
    plan = _plan(batch)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-03-19" in plan
    raw = sorted(r["id"] for r in select_batch(read_event_store(spark, sf001), as_of, 36).collect())
    assert sorted(r["id"] for r in batch.collect()) == raw


def test_hourly_run_on_the_typed_store_matches_the_raw_store(spark, sf001, tmp_path):
    from sentrylake.plans import detection
    from sentrylake.plans.outputs import latest_incident_list
    typed, _ = st.typed_event_store(read_event_store(spark, sf001))
    path = str(tmp_path / "typed")
    typed.write.partitionBy("event_date").parquet(path)
    as_of = dt.datetime(2024, 3, 20, 12)
    n_raw = detection.run_critical_incidents(spark, read_event_store(spark, sf001), str(tmp_path / "a"), as_of, 48, 60)
    n_typed = detection.run_critical_incidents(spark, read_typed_store(spark, path), str(tmp_path / "b"), as_of, 48, 60)
    a = latest_incident_list(spark, str(tmp_path / "a"), "2024-03-20").collect()
    b = latest_incident_list(spark, str(tmp_path / "b"), "2024-03-20").collect()
    assert n_raw == n_typed and sorted(r["id"] for r in a) == sorted(r["id"] for r in b)
