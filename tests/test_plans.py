"""Physical-plan properties that keep the jobs scalable."""

from pyspark.sql import Window
from reelrank.plans import profiles
from reelrank.plans.common import current_ratings_of
from tests.compare import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_ratings_push_filters_and_avoid_windows(spark):
    plan = physical(current_ratings_of(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1.0), LessThanOrEqual(rating,5.0)" in plan
    assert "Window" not in plan
    # Latest per pair combines map-side before the shuffle.
    assert "partial_max(struct(ts" in plan


def test_attach_titles_reads_only_needed_columns(spark):
    plan = physical(profiles.attach_titles(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double,ts:bigint>" in plan
    assert "ReadSchema: struct<item_id:bigint,title:string>" in plan


def single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
