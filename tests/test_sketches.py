"""Sketches only where a key has many rows."""

from reelrank.operators.sketches import approx_distinct_per_key


def test_only_keys_with_many_rows_are_sketched(spark):
    # key 0 has 3,000 values, key 1 has 300, key 2 has many rows of 20 values, key 3 has none
    rows = spark.range(3000).selectExpr("0L k", "id v").union(spark.range(900).selectExpr("1L", "id % 300"))
    rows = rows.union(spark.range(2000).selectExpr("2L", "id % 20")).union(spark.range(5).selectExpr("3L", "cast(null as long)"))
    found = {r.k: r.estimate for r in approx_distinct_per_key(rows, "k", "v", sketch_from=1000).collect()}
    assert abs(found.pop(0) - 3000) <= 150
    assert found == {1: 300, 2: 20, 3: 0}
