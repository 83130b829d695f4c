"""Every month of the risk trend equals the register over what had happened by then."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plantlens.plans import jobs
from plantlens.plans.model import Model
from plantlens.sources.raw import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_equal_the_register_of_that_time(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = {(r.month_end, r.risk_type, r.entity_id): r for r in jobs.monthly_risk_trend(spark, data_dir).collect()}
    ends = sorted({end for end, _, _ in found})
    assert ends[0] == dt.date(2024, 1, 31) and len(ends) >= 18
    given = Tables(spark, data_dir)
    happened = {
        "fact_production_run": F.col("date"),
        "fact_downtime": F.col("date"),
        "fact_material_shortage_downtime": F.col("date"),
        "fact_supplier_delivery": F.coalesce("actual_date", "scheduled_date"),
    }
    for end in (ends[0], ends[7], ends[-1]):
        by_then = {n: given[n].where(happened[n] <= F.lit(end)) if n in happened else given[n] for n in given}
        register = Model(by_then).register.collect()
        assert len(register) == sum(key[0] == end for key in found)
        for wanted in register:
            row = found[end, wanted.risk_type, wanted.entity_id]
            assert row.risk_score == pytest.approx(wanted.risk_score, abs=0.1001)
            assert row.estimated_financial_impact_usd == pytest.approx(wanted.estimated_financial_impact_usd, abs=0.0101)
    for (end, kind, entity), row in found.items():
        if end == ends[0]:
            assert row.score_change is None
        else:
            before = found[ends[ends.index(end) - 1], kind, entity]
            assert row.score_change == pytest.approx(row.risk_score - before.risk_score, abs=0.1501)
