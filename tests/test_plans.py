"""Physical plans: no cartesian products, no Python in the hot path, filters and columns pushed to the scans."""

import pytest

from courtlens.plans import city_jobs, docket_jobs, feed_jobs, linkage_jobs

JOBS = [docket_jobs.docket_scorecard, feed_jobs.pretrial_scorecard, feed_jobs.cook_disposition_scorecard,
        feed_jobs.fulton_caseload_scorecard, city_jobs.national_ranking, linkage_jobs.opinion_mention_counts,
        linkage_jobs.people_registry_link]


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, data_dir, capsys, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_feed_filters_reach_the_scan(spark, data_dir, capsys):
    plan = _plan(feed_jobs.cook_disposition_scorecard(spark, f"{data_dir}/sf0.001"), capsys)
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,cook), IsNotNull(judge)]" in plan
    assert "ReadSchema: struct<feed:string,judge:string,disposition:string>" in plan
