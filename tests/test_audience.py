"""Charts, histories and tastes against their DuckDB statements."""

import pytest

from reelrank.plans import audience, profiles
from reelrank.plans.common import load_sql
from tests.compare import assert_same, data_dir, duck

JOBS = {
    "user_history_top10": audience.user_history_top10,
    "weekly_film_chart": audience.weekly_film_chart,
    "taste_by_occupation": audience.taste_by_occupation,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(JOBS[name](spark, folder), duck(folder), load_sql(name))


def test_top_ten_begins_the_full_history(spark):
    folder = data_dir("sf0.01")
    full = profiles.user_history(spark, folder).where("rank <= 10").select("rank", "item_id").collect()
    top = audience.user_history_top10(spark, folder).where(f"user_id = {profiles.DEFAULT_USER}").select("rank", "item_id").collect()
    assert full and sorted(full) == sorted(top)
