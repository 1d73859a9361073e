"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from ledgerloom.operators import ownership
from ledgerloom.operators.windows import MIN_SPLIT_ROWS_SETTING
from ledgerloom.queries.catalog import named_queries
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.review_matches import ReviewMatchStream
from tests.support import CHART, get_executed_plan, settings, table

SKEWED_KEYS = [i if i % 10 == 0 else 1 for i in range(3000)]


@pytest.fixture
def plan(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield lambda name: get_executed_plan(
            named_queries()[name](spark, f"{sample_data}/sf0.001")
        )


def test_top_expenses_use_predicate_pushdown_column_pruning_and_broadcast_join(plan):
    plan_text = plan("top_expense_accounts")
    assert (
        "GreaterThan(debit,0.00)" in plan_text
        and "EqualTo(account_type,Expense)" in plan_text
    )
    assert "description" not in plan_text and "credit" not in plan_text
    assert "BroadcastHashJoin" in plan_text


def test_parameterized_sql_filters_are_pushed_down(plan):
    assert "GreaterThanOrEqual(txn_date,2024-01-01)" in plan("adhoc_ledger_sql")


@pytest.mark.parametrize("name", ["statement_to_summary", "with_statement_totals"])
def test_documents_are_parsed_once(plan, name):
    assert plan(name).count("ArrowEvalPython") == 1


def test_period_date_inference_requires_no_shuffle(plan):
    assert "ENSURE_REQUIREMENTS" not in plan("statement_to_summary")


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan("high_debits"))


@pytest.fixture
def as_if_large(spark):
    """Lower size thresholds so a few thousand rows trigger large-table query plans."""
    thresholds = {
        MIN_SPLIT_ROWS_SETTING: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        # AQE splits a skewed partition by map task, so the scan needs multiple tasks.
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, thresholds):
        yield


def assert_skew_join_optimized(df):
    assert len(df.collect()) == len(SKEWED_KEYS)
    assert "skew=true" in get_executed_plan(df)


def test_ownership_traversal_uses_skew_join_for_hot_parent_key(spark, as_if_large):
    entities_df = table(
        spark, "entities", [dict(parent_entity_id=key) for key in SKEWED_KEYS]
    )
    direct_owners_df = ownership._get_direct_owners(entities_df)
    assert_skew_join_optimized(direct_owners_df)
    assert_skew_join_optimized(
        ownership._pointer_jump(materialize(direct_owners_df, "owners"))
    )


def test_consolidation_uses_skew_join_for_large_group_and_long_cycle(
    spark, as_if_large
):
    tree_rows = [
        dict(entity_id=n, parent_entity_id=n and n % 20 // 19 * (n - 1))
        for n in range(8000)
    ]
    tree_rows[0]["parent_entity_id"] = None
    cycle_rows = [
        dict(entity_id=-n, parent_entity_id=-(n % 4000 + 1)) for n in range(1, 4001)
    ]
    lines_df = table(
        spark, "journal_lines", [dict(entity_id=n, debit=1) for n in (1, 2, -1)]
    )
    entities_df = table(spark, "entities", tree_rows + cycle_rows)
    accounts_df = table(spark, "accounts", CHART)
    result_df = ownership.group_consolidation(entities_df, lines_df, accounts_df)
    assert len(result_df.collect()) == 3 + len(cycle_rows)
    assert {"ancestor", "ring"} <= set(
        re.findall(r"skew=true\) \[(\w+)#", get_executed_plan(result_df))
    )


def test_review_matching_uses_skew_join_for_hot_txn_key(spark, as_if_large, folder):
    lines_df = table(
        spark, "journal_lines", [dict(txn_id=key) for key in set(SKEWED_KEYS)]
    )
    reviews_df = table(
        spark, "audit_reviews", [dict(txn_id=key) for key in SKEWED_KEYS]
    )
    assert_skew_join_optimized(
        ReviewMatchStream(spark, folder)._match(lines_df, reviews_df)
    )
