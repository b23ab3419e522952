"""Test that large-table profiles are exact and respect the per-task value limit."""

import re

from playledger.operators.profile import profile_columns
from tests.builders import values
from tests.comparing import get_physical_plan


def test_partition_count_scales_with_column_cardinality(spark_at_scale):
    columns = (
        "string(id) as name",
        "if(id % 2 = 0, null, id) as half_null",
        "id % 3 as kind",
    )
    df = spark_at_scale.range(0, 20_000, 1, 1).selectExpr(*columns)
    profile = profile_columns(
        {"large": df, "empty": df.limit(0)}, "table", values_per_task=1000
    )
    (num_partitions,) = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(profile)
    )
    assert 15 <= int(num_partitions)
    assert values(profile) == [
        ("empty", "half_null", 0, 0, 0, None),
        ("empty", "kind", 0, 0, 0, None),
        ("empty", "name", 0, 0, 0, 0),
        ("large", "half_null", 20_000, 10_000, 10_000, None),
        ("large", "kind", 20_000, 0, 3, None),
        ("large", "name", 20_000, 0, 20_000, sum(len(str(i)) for i in range(20_000))),
    ]
