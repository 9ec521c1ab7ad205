"""Physical plans: JVM-only reports, no cartesian products, pruned and pushed scans."""

import pytest

from chanlake.plans import jobs

REPORTS = ["top_products", "channel_activity", "search_messages", "channel_activity_all", "fct_messages",
           "run_quality_suite", "pending_images", "detect_objects_standin", "load_audit_messages",
           "message_star", "top_products_by_channel"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_image_reports_never_read_documents_or_bytes(spark, sf0001):
    plan = _plan(jobs.pending_images(spark, sf0001))
    assert "raw_json" not in plan and "content" not in plan
    plan = _plan(jobs.scan_image_lake(spark, sf0001))
    assert "ReadSchema: struct<path:string>" in plan


def test_detection_fact_prunes_message_columns(spark, sf0001):
    plan = _plan(jobs.top_products(spark, sf0001))
    assert "ReadSchema: struct<message_id:bigint,image_path:string,detected_object_class:string," in plan
