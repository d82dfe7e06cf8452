"""Physical plans: the panel stays in the JVM and reads the facts once."""

from __future__ import annotations

from natalis.plans import facility


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_has_no_python_and_one_fact_pass(spark, data_dir):
    df = facility.build_facility_panel(spark, str(data_dir / "sf0.001"))
    plan = _final_plan(df)
    final = plan.split("Initial Plan")[0]
    assert "EvalPython" not in final and "MapInPandas" not in final
    fact_scans = [ln for ln in final.splitlines() if "FileScan parquet" in ln and "CODESTAB" in ln]
    newest_scans = [ln for ln in final.splitlines()
                    if "FileScan parquet" in ln and "struct<ano:int,loaded_at:timestamp>" in ln]
    # One scan feeds the facility-year aggregate, one narrow scan finds each year's newest load.
    assert len(fact_scans) == 1 and len(newest_scans) == 1
