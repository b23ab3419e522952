"""Test that deduplication skips the shuffle for unique keys without changing the results."""

import pytest

from playledger.operators.repeats import BLOOM_FILTER_WORDS, deduplicate
from playledger.plans.build import build_tables
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from tests.builders import values
from tests.comparing import get_physical_plan


@pytest.mark.parametrize("words", [1, BLOOM_FILTER_WORDS])
def test_deduplicate_keeps_first_row_per_key_regardless_of_bloom_filter_saturation(
    spark_at_scale, words
):
    df = spark_at_scale.range(540).selectExpr(
        "if(id % 500 = 7, null, id % 500) as key", "-id as place"
    )
    expected = {None if i % 500 == 7 else i % 500: -i for i in range(540)}
    actual = values(deduplicate(df, ["key"], ["place"], words))
    assert len(actual) == 500 and dict(actual) == expected


def test_build_shuffles_only_candidate_duplicate_sessions(
    spark_at_scale, awkward_dir, tmp_path
):
    studio = Studio.from_parquet(spark_at_scale, awkward_dir)
    stored_tables = build_tables(
        studio, Warehouse(spark_at_scale, str(tmp_path)), ["session_facts"]
    )
    assert "sessions_in_place" in vars(studio)
    plan = get_physical_plan(studio.sessions_in_place)
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    assert values(stored_tables["session_facts"]) == values(studio.session_facts)
