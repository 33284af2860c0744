"""Places in series, pieces of series, and what is computed over them."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from assayer.operators.incidents import failure_episodes, failure_history
from assayer.operators.series import in_pieces, numbered

START = datetime(2026, 1, 1, tzinfo=UTC)
SCHEMA = "s string, event_id string, at long, computed_at timestamp, status string, score double"


@pytest.fixture(scope="module")
def verdicts(spark):
    """Made-up verdicts: one series with most of the rows, a null series, one that never passes."""
    rng, rows = random.Random(2), []
    for name, n in {"long": 900, "short": 7, None: 30, "down": 40}.items():
        status = "pass"
        for i in range(n):
            if rng.random() < 0.1:
                status = rng.choice(["pass", "fail", "warn"])
            rows.append((name, f"{name}-{i}", i, START + timedelta(minutes=i * i), "fail" if name == "down" else status, rng.choice([None, float(i)])))
    rng.shuffle(rows)
    # Small tables would end in one task otherwise, which hides how tasks fit together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.createDataFrame(rows, SCHEMA).repartition(6)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_places(verdicts):
    spark, found = verdicts.sparkSession, numbered(verdicts, ("s",), ("at",))
    assert found.where("position <> at + 1").count() == 0 and found.count() == verdicts.count()
    ranges = verdicts.repartitionByRange("s", "at").withColumn("task", F.spark_partition_id())
    assert ranges.where("s = 'long'").select("task").distinct().count() > 2
    everywhere = numbered(verdicts, (), (F.desc("at"), "event_id")).orderBy("position").collect()
    assert [r.position for r in everywhere] == list(range(1, len(everywhere) + 1))
    assert [(-r.at, r.event_id) for r in everywhere] == sorted((-r.at, r.event_id) for r in everywhere)
    assert numbered(spark.createDataFrame([], SCHEMA), ("s",), ("at",)).count() == 0


def test_pieces_pass_on_their_last_rows(verdicts):
    rows = in_pieces(numbered(verdicts.where("s = 'long'"), ("s",), ("at",)), 100, 30)
    sizes = {r._piece: (r.own, r.earlier) for r in rows.groupBy("_piece").agg(F.count_if("_earlier").alias("earlier"), F.count_if(~F.col("_earlier")).alias("own")).collect()}
    assert sizes == {0: (100, 0), **{i: (100, 30) for i in range(1, 9)}, 9: (0, 30)}


def test_failure_history_is_the_same_in_pieces(verdicts):
    rows = verdicts.where("s is not null")
    whole, pieces = (failure_history(rows, ("s",), ("at",), history_limit=20, piece=p) for p in (None, 20))
    assert whole.exceptAll(pieces.select(whole.columns)).count() == 0 and pieces.count() == rows.count()


def test_episodes_match_a_plain_scan(verdicts):
    rows = verdicts.where("s is not null")
    want, open_ones = {}, {}
    for r in sorted(rows.collect(), key=lambda r: r.at):
        episode = open_ones.get(r.s)
        if r.status == "pass":
            if episode:
                episode[3] = r.computed_at
            open_ones[r.s] = None
        elif episode:
            episode[0] += 1
            episode[1], episode[2] = r.computed_at, max((x for x in (episode[2], r.score) if x is not None), default=None)
        else:
            open_ones[r.s] = want[r.event_id] = [1, r.computed_at, r.score, None]
    for piece in (10, 10_000):
        got = failure_episodes(rows, ("s",), ("at",), piece).collect()
        assert {r.first_event_id: [r.failures, r.last_failed_at, r.peak_score, r.recovered_at] for r in got} == want
        assert all((r.minutes_to_recovery is None) == (r.recovered_at is None) for r in got)
