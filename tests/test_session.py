"""Size proofs that decide broadcasts."""

from __future__ import annotations

from salesmart.session import broadcast_limit, prove_small, row_width, sized_broadcast


def test_prove_small_counts_each_frame_against_its_limit(spark):
    three, five = spark.range(3), spark.range(5)
    assert prove_small([(three, 3), (five, 4), (spark.range(0), 0)]) == [True, False, True]


def test_wide_rows_lower_the_row_limit(spark):
    narrow = spark.range(1)
    wide = spark.range(1).selectExpr(*[f"cast(id as string) as c{i}" for i in range(100)])
    assert row_width(wide.schema) > row_width(narrow.schema)
    assert broadcast_limit(wide) < broadcast_limit(narrow)


def test_sized_broadcast_only_marks_proven_small_frames(spark):
    small = sized_broadcast(spark.range(10), max_rows=10)
    large = sized_broadcast(spark.range(11), max_rows=10)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()
