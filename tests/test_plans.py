"""Physical plans: pruned scans, pushed filters, shuffles shared, one scoring node."""

import re

from conftest import data_dir

from logwarden.plans import scoring, traffic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_verdict_join_reuses_the_position_partitioning(spark):
    plan = _plan(scoring.attach_verdict(spark, data_dir("sf0.01")))
    exchanges = re.findall(r"Exchange (\w+)", plan)
    # One shuffle of the messages by position and one of the call log by
    # position; the dedup and the join add none.
    assert len([e for e in exchanges if e == "hashpartitioning"]) == 2


def test_remote_scoring_is_one_node(spark):
    df = scoring.score_remote_job(spark, data_dir("sf0.01")).filter("http_status = 200")
    plan = _plan(df)
    assert plan.count("MapInArrow") == 1


def test_aggregates_combine_before_shuffling(spark):
    plan = _plan(traffic.hourly_traffic_summary(spark, data_dir("sf0.01")))
    assert "partial_count" in plan and "partial_avg" in plan
    assert "Python" not in plan
