"""SQL over the registered views gives the operators' answers."""

from shoplake.operators import metrics
from shoplake.operators.rollup import build_rollup
from shoplake.sources.lake import write_lake
from shoplake.sources.views import register_views
from shoplake.sources.warehouse import write_facts, write_rollup
from tests.fixtures import golden_facts, lake_rows


def test_views_answer_the_metric_queries(spark, workdir):
    facts = golden_facts(spark)
    write_lake(lake_rows(spark), f"{workdir}/lake")
    write_facts(facts, f"{workdir}/facts")
    write_rollup(build_rollup(facts), f"{workdir}/rollup")
    assert register_views(spark, f"{workdir}/lake", f"{workdir}/facts", f"{workdir}/rollup") == [
        "raw_events", "facts", "rollup"]
    dau = spark.sql("""
        SELECT event_date, theta_sketch_estimate(theta_union_agg(users, 16)) AS dau
        FROM rollup GROUP BY event_date ORDER BY event_date""").collect()
    assert [tuple(r) for r in dau] == [tuple(r) for r in metrics.daily_active_users(build_rollup(facts)).collect()]
    funnel = spark.sql("""
        SELECT event_date, sum(views) AS v, sum(carts) AS c, sum(purchases) AS p
        FROM rollup GROUP BY event_date ORDER BY event_date""").collect()
    assert [tuple(r)[1:] for r in funnel] == [(3, 1, 3), (0, 1, 0), (1, 0, 0)]
    assert spark.sql("SELECT count(*) FROM raw_events").first()[0] == 9
    assert spark.sql("SELECT count(*) FROM facts WHERE event_type = 'purchase'").first()[0] == 3
