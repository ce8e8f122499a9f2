import pytest

from tests.support import get_query_plan
from tripflow import scratch
from tripflow.session import setting


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins to exercise the shuffle joins used for large inputs."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_FILE_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that the query plans of a result and its scratch tables have no Python operators."""
    plans, original_write = [], scratch._written

    def record_plan_and_write(df, folder):
        plans.append(get_query_plan(df))
        return original_write(df, folder)

    def assert_no_python_operators(result_df):
        for plan in (*plans, get_query_plan(result_df)):
            assert not any(
                node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD")
            )

    monkeypatch.setattr(scratch, "_written", record_plan_and_write)
    return assert_no_python_operators
