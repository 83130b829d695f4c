"""Laws that hold for any input: bounds, row counts, partitioning, idempotence."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantlens.operators import history
from plantlens.operators.scoring import minmax_normalize
from plantlens.plans.model import Model
from plantlens.sources.raw import Tables


def odd_model(spark, data_root):
    return Model(dict(Tables(spark, os.path.join(data_root, "odd"))))


def test_scores_and_forecast_stay_in_bounds(spark, data_root):
    m = odd_model(spark, data_root)
    for df, col in ((m.machine_scores, "machine_risk_score"), (m.supplier_scores, "supplier_risk_score")):
        lo, hi, nulls = df.agg(F.min(col), F.max(col), F.count_if(F.col(col).isNull())).first()
        assert 0.0 <= lo <= hi <= 100.0 and nulls == 0
    lo, hi = m.forecast.agg(F.min("forecasted_oee"), F.max("forecasted_oee")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert m.forecast.filter(F.col("forecasted_throughput_units") < 0).count() == 0


def test_enrich_keeps_every_run(spark, data_root):
    m = odd_model(spark, data_root)
    assert m.enriched.count() == m.tables["fact_production_run"].count()
    assert m.machine_scores.count() == m.tables["dim_machine"].count()
    assert m.supplier_scores.count() == m.tables["dim_supplier"].count()


def test_partitioning_does_not_change_results(spark, data_root):
    base = odd_model(spark, data_root)
    shuffled = dict(base.tables)
    shuffled["fact_production_run"] = base.tables["fact_production_run"].repartition(7, "machine_id")
    shuffled["fact_downtime"] = base.tables["fact_downtime"].repartition(3)
    other = Model(shuffled)
    for a, b in ((base.daily, other.daily), (base.machine_scores, other.machine_scores)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_laws_on_dirty_extracts(spark, data_root):
    extracts = Tables(spark, os.path.join(data_root, "odd"))["supplier_extracts"]
    h, _ = history.merge_extracts(history.empty_history(spark), extracts)
    h = spark.createDataFrame(h.collect(), h.schema)
    open_counts = h.filter(F.col("valid_to").isNull()).groupBy("supplier_id").count()
    assert open_counts.filter(F.col("count") != 1).count() == 0
    assert open_counts.count() == extracts.select("supplier_id").distinct().count() - _never_usable(extracts)
    latest = extracts.agg(F.max("batch_ts")).first()[0]
    again, _ = history.merge_extracts(h, extracts.filter(F.col("batch_ts") == F.lit(latest)))
    assert again.exceptAll(h).count() == 0 and h.exceptAll(again).count() == 0
    v = history.supplier_versions(h)
    gaps = v.groupBy("supplier_id").agg(F.max("version_no").alias("n"), F.count(F.lit(1)).alias("c"))
    assert gaps.filter(F.col("n") != F.col("c")).count() == 0


def _never_usable(extracts):
    """Keys that are ambiguous in every extract they appear in never open a version."""
    rows = extracts.distinct()
    per = rows.groupBy("supplier_id", "batch_ts").count()
    usable = per.groupBy("supplier_id").agg(F.count_if(F.col("count") == 1).alias("ok"))
    return usable.filter(F.col("ok") == 0).count()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=12))
def test_minmax_components_lie_in_unit_interval(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, x double")
    out = minmax_normalize(df, {"x": "n"}).collect()
    known = [v for v in values if v is not None]
    constant = len(set(known)) <= 1
    for r in out:
        if r.x is None or constant:
            assert r.n is None
        else:
            assert 0.0 <= r.n <= 1.0
    if not constant:
        assert min(r.n for r in out if r.n is not None) == 0.0
        assert max(r.n for r in out if r.n is not None) == 1.0


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def _merge_one_by_one(batches):
    """Brute force: apply extracts in time order with the snapshot rule, one at a time."""
    versions = []  # [supplier, rate, tier, valid_from, valid_to]
    for ts, rows in sorted(batches.items()):
        distinct = {}
        for key, rate, tier in set(rows):
            distinct.setdefault(key, set()).add((rate, tier))
        for key, values in distinct.items():
            if len(values) != 1:
                continue  # differing rows in one extract: treated as absent
            (rate, tier), = values
            open_v = [v for v in versions if v[0] == key and v[4] is None]
            if open_v and (open_v[0][1], open_v[0][2]) == (rate, tier):
                continue
            if open_v:
                open_v[0][4] = ts
            versions.append([key, rate, tier, ts, None])
    return sorted((tuple(v) for v in versions), key=_order)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(
        st.integers(1, 6),
        st.lists(
            st.tuples(st.sampled_from(["S1", "S2", "S3"]), st.sampled_from([None, 0.5, 0.7]), st.sampled_from(["Tier 1", "Tier 2"])),
            max_size=6,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_history_equals_one_by_one_merge(spark, batches):
    import datetime as dt

    base = dt.datetime(2024, 1, 1, 6)
    rows = [
        (base + dt.timedelta(days=21 * ts), key, "Name", "Region", 3.5, tier, rate)
        for ts, items in batches.items()
        for key, rate, tier in items
    ]
    extracts = spark.createDataFrame(
        rows,
        "batch_ts timestamp, supplier_id string, supplier_name string, region string, "
        "lpi_score double, tier string, on_time_delivery_rate double",
    )
    merged, _ = history.merge_extracts(history.empty_history(spark), extracts)
    got = sorted(
        ((r.supplier_id, r.on_time_delivery_rate, r.tier, r.valid_from, r.valid_to) for r in merged.collect()),
        key=_order,
    )
    expected = _merge_one_by_one(
        {base + dt.timedelta(days=21 * ts): items for ts, items in batches.items() if items}
    )
    assert got == expected
