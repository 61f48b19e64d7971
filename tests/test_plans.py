"""Physical plan shapes: shuffles, pushdown and pruning that the jobs rely on at scale."""

from scorelane.plans import clinical, messages, trips
from scorelane.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_redelivery_removal_shuffles_once_by_offset_block(spark, small):
    plan = _plan(messages.dedupe_redelivered_messages(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "_blk" in plan


def test_assignment_and_explicit_scoring_do_not_shuffle(spark, small):
    assert "Exchange" not in _plan(trips.assign_clusters(spark, small))
    assert "Exchange" not in _plan(clinical.score_logistic(spark, small))
    assert "Exchange" not in _plan(clinical.score_mlp(spark, small))


def test_parsing_reads_needed_columns_and_parses_once(spark, small):
    plan = _plan(messages.parse_json_clinical(spark, small))
    assert plan.count("from_json") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,tumour_screening)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_review_lookup_pushes_id_filter_and_uses_top_k(spark, small):
    plan = _plan(jobs.find_reviews_by_rating_and_id(spark, small))
    assert "StringContains(_id,P7Q0XK21MA)" in plan
    assert "TakeOrderedAndProject" in plan


def test_preview_is_top_k(spark, small):
    from scorelane.plans import energy

    plan = _plan(energy.preview(spark, small))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
