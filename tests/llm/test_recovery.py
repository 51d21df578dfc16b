"""Test that operator results can be recomputed after all executor state is lost."""

import pytest

from shortfall.llm.queries import (
    personal_data_spans,
    repeated_passages,
    simhash_groups,
    source_mix,
)
from tests.comparing import to_sorted_tuples
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "query", [personal_data_spans, repeated_passages, simhash_groups, source_mix]
)
def test_result_is_unchanged_after_executor_loss(spark, small_dir, as_if_large, query):
    result_df = query(spark, small_dir)
    expected = to_sorted_tuples(result_df)
    simulate_executor_loss(spark)
    assert to_sorted_tuples(result_df) == expected
