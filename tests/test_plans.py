"""The physical plans the reports rely on."""

from __future__ import annotations

from geocount.operators import reports as R


def plan_text(df) -> str:
    """The executed plan; with adaptive execution, only its final plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_report_plan_shape(spark, small_tables):
    members = spark.read.parquet(f"{small_tables}/members.parquet")
    df = R.country_report(members)
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = plan_text(df)
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert "NestedLoopJoin" not in physical and "CartesianProduct" not in physical
    # Two shuffles: partial counts by raw text, then sums by resolved value.
    assert physical.count("Exchange hashpartitioning") <= 2
    assert "location" in plan


def test_row_preserving_resolution_never_shuffles(spark, small_tables):
    members = spark.read.parquet(f"{small_tables}/members.parquet")
    physical = plan_text(R.normalized_profiles(members))
    assert "Exchange" not in physical
    assert "ReadSchema: struct<id:bigint,location:string>" in physical
