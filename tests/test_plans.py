"""Compare every plan with an exact result to its SQL or brute-force reference, on sample and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from rowtide.plans import audits, ingest, live, warehouse
from rowtide.plans.catalog import all_plans
from tests.support.brute_force import BruteForce
from tests.support.frames import (
    ONE_FILE_PER_BATCH,
    TINY_SLICES,
    assert_matches_sql,
    bag,
    session_settings,
)

SQL_EQUIVALENTS = {
    plan: sql
    for name, plan in all_plans().items()
    if (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}

PLANS_WITH_BRUTE_FORCE = [
    ingest.relayed_ingest_table,
    ingest.relay_then_ingest,
    ingest.failed_rows_sink,
    ingest.envelope_avro_read,
    ingest.ingest_evolving_table,
    ingest.stream_dedupe_redeliveries,
    warehouse.merge_topic_into_replica,
    warehouse.backfill_missing_changes,
    live.stream_decode_counts,
    live.stream_observe,
    live.stream_window_op_counts,
    audits.shared_email_identities,
    audits.transaction_replay_groups,
]

STRICT_PLANS = [ingest.direct_ingest_table, ingest.direct_ingest_text]


def run_brute_force(plan, data_dir):
    return bag(getattr(BruteForce(data_dir), plan.__name__)())


@pytest.fixture(scope="module", params=["sample", "odd"])
def runs(request, spark):
    """Return the data directory and a completed future for each selected plan.

    Plans run concurrently because they spend most of their time waiting.
    """
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run(plan):
        return plan(spark, input_dir).toArrow()

    settings = TINY_SLICES | ONE_FILE_PER_BATCH if request.param == "odd" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        futures = {
            case["plan"]: pool.submit(run, case["plan"])
            for case in cases
            if case["runs"] == request.param
        }
    return input_dir, futures


@pytest.mark.parametrize("plan", SQL_EQUIVALENTS)
def test_plan_matches_sql(runs, plan):
    input_dir, futures = runs
    assert_matches_sql(futures[plan].result(), input_dir, SQL_EQUIVALENTS[plan])


@pytest.mark.parametrize("plan", PLANS_WITH_BRUTE_FORCE)
def test_plan_matches_brute_force(runs, plan):
    input_dir, futures = runs
    assert bag(futures[plan].result()) == run_brute_force(plan, input_dir)


@pytest.mark.parametrize("plan", STRICT_PLANS)
def test_strict_plan_loads_valid_messages(spark, sample_dir, plan):
    assert bag(plan(spark, sample_dir)) == run_brute_force(plan, sample_dir)


@pytest.mark.parametrize("plan", STRICT_PLANS)
def test_strict_plan_fails_on_malformed_messages(spark, odd_dir, plan):
    with pytest.raises(
        Exception,
        match=r"bad message in topic shop.sales.customers, partition \d+, offset -?\d+",
    ):
        plan(spark, odd_dir).count()
