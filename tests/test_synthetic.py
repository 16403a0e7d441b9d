"""Seeded synthetic events: value ranges, weights and reproducibility."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.sources.synthetic import generate_events

AS_OF = dt.datetime(2026, 10, 5, 12, tzinfo=dt.timezone.utc)


def test_generated_events_follow_the_generator_ranges(spark):
    df = generate_events(spark, 20000, AS_OF, seed=3)
    stats = df.agg(
        F.count(F.lit(1)), F.count_distinct("event_id"), F.min("user_id"), F.max("user_id"),
        F.min("product_id"), F.max("product_id"), F.min("price"), F.max("price"),
        F.min("event_ts"), F.max("event_ts"),
    ).first()
    assert stats[0] == stats[1] == 20000
    assert (stats[2], stats[3]) == (1, 1000) and (stats[4], stats[5]) == (1, 200)
    assert 100.0 <= stats[6] and stats[7] <= 5000.0
    assert stats[9] <= AS_OF.replace(tzinfo=None) and stats[8] >= (AS_OF - dt.timedelta(days=3)).replace(tzinfo=None)
    mix = {r.event_type: r["count"] / 20000 for r in df.groupBy("event_type").count().collect()}
    assert abs(mix["view"] - 0.7) < 0.02 and abs(mix["add_to_cart"] - 0.2) < 0.02 and abs(mix["purchase"] - 0.1) < 0.02
    assert {r[0] for r in df.select("category").distinct().collect()} == {"electronics", "clothing", "books", "home", "sport"}


def test_generation_is_reproducible_across_partitionings(spark):
    a = sorted(tuple(r) for r in generate_events(spark, 500, AS_OF, seed=1, partitions=1).collect())
    b = sorted(tuple(r) for r in generate_events(spark, 500, AS_OF, seed=1, partitions=7).collect())
    assert a == b
