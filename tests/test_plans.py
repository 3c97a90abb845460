"""Physical plans: pushed filters, top-k operators, no Python evaluation."""

from __future__ import annotations

from reelstats.operators import past, stats
from reelstats.plans import jobs, modeling
from reelstats.sources.raw import read_raw


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_valid_rating_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.ratings_by_user(spark, small_dir, user_id=7))
    assert "EqualTo(userId,7)" in plan and "GreaterThanOrEqual(timestamp,788918400)" in plan
    assert "In(rating, [0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0])" in plan


def test_top_k_uses_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.best_movies(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(jobs.top_recent_users(spark, small_dir))


def test_no_python_evaluation_in_hot_paths(spark, small_dir):
    for job in (jobs.join_inner, jobs.user_stats, jobs.genre_year_ratings, jobs.movie_mean_density, modeling.validate_app_requests):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.rating_histogram(spark, small_dir))
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double,timestamp:bigint>" in plan
    plan = _plan(jobs.movie_title(spark, small_dir, movie_id=5))
    assert "ReadSchema: struct<movieId:bigint,title:string,genres:string>" in plan


def test_means_are_formed_before_a_shuffled_semi_join(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = jobs.Inputs(spark, small_dir)
        plan = stats.movie_avg_rating_above(t.valid, t.movies)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 <= plan.index("Join LeftSemi") < plan.index("avg(")


def test_past_features_deal_the_ratings_by_user_once(spark, small_dir):
    plan = past.past_rating_features(read_raw(spark, small_dir, "movie_ratings"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == plan.count("Scan parquet")
    assert "Exchange hashpartitioning(user_id" in plan and "Exchange hashpartitioning(movie_id" in plan
