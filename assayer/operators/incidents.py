"""Ranking failures: failure history, deviation ratio, confidence, incident score
and explanation lines, all as Column expressions over verdict rows.

The failure history of a verdict is a bounded window frame over earlier
verdicts of the same series (``rowsBetween(-90, -1)``): number of earlier
non-pass verdicts, the current non-pass streak (from the row number of the
last pass inside the frame) and the failure rate. Everything else is
arithmetic on columns, so scoring a million verdicts is one projection after
one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.config import HISTORY_LIMIT
from assayer.functions.details import details_keys, has_key, parse_details
from assayer.functions.text import fixed, round_half_even, whole_percent
from assayer.operators.series import PIECE, in_pieces, numbered

# Component points per severity and per dataset criticality level.
SEVERITY_SCORES = {"info": 10.0, "warning": 40.0, "high": 70.0, "critical": 100.0}
CRITICALITY_SCORES = {"low": 10.0, "medium": 40.0, "high": 70.0, "critical": 100.0}
# Weights of the five components in the aggregate score.
WEIGHTS = {"severity": 0.30, "criticality": 0.30, "deviation": 0.20, "frequency": 0.10, "confidence": 0.10}
# Base confidence per strategy; any other strategy gets 0.50.
BASE_CONFIDENCE = {
    "static": 0.60,
    "percentage_deviation": 0.60,
    "statistical": 0.65,
    "median_mad": 0.75,
    "seasonal": 0.80,
}
DEFAULT_BASE_CONFIDENCE = 0.50
# Priority from the rounded score: at least 75 critical, 50 high, 25 warning.
PRIORITY_THRESHOLDS = (("critical", 75.0), ("high", 50.0), ("warning", 25.0))
PRIORITY_RANK = {"info": 1, "warning": 2, "high": 3, "critical": 4}
STATUS_RANK = {"pass": 0, "warn": 1, "fail": 2}

BOUND_STRATEGIES = ("statistical", "median_mad", "seasonal")


def _check_config() -> None:
    if abs(sum(WEIGHTS.values()) - 1.0) > 1e-6:
        raise ValueError("incident score weights must sum to 1")
    levels = [t for _, t in PRIORITY_THRESHOLDS]
    if not (0 < levels[2] < levels[1] < levels[0]):
        raise ValueError("priority thresholds must satisfy 0 < warning < high < critical")


_check_config()


def map_lookup(mapping: dict[str, float | int], key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, key)


def failure_history(
    verdicts: DataFrame,
    series: tuple[str, ...] = ("dataset_id", "metric_name"),
    order: tuple[str, ...] = ("computed_at", "run_id"),
    status_col: str = "status",
    history_limit: int = HISTORY_LIMIT,
    piece: int | None = None,
) -> DataFrame:
    """Adds total, occurrences, consecutive, is_first, rate from earlier verdicts.

    Non-pass means warn or fail; ``consecutive`` is the leading run of
    non-pass verdicts before the newest earlier pass. ``piece`` cuts each series
    into pieces of so many verdicts for separate tasks, with the same result.
    """
    if piece is not None:
        df = in_pieces(numbered(verdicts, series, order, "_frn"), piece, history_limit, "_frn")
        w = Window.partitionBy(*series, "_piece").orderBy("_frn")
    else:
        w = Window.partitionBy(*series).orderBy(*order)
        df = verdicts.withColumns({"_frn": F.row_number().over(w), "_earlier": F.lit(False), "_piece": F.lit(0)})
    frame = w.rowsBetween(-history_limit, -1)
    status = F.col(status_col)
    df = (
        df.withColumn("total", F.count(F.lit(1)).over(frame).cast("int"))
        .withColumn("occurrences", F.count(F.when(status != "pass", F.lit(1))).over(frame).cast("int"))
        .withColumn("_last_pass", F.max(F.when(status == "pass", F.col("_frn"))).over(frame))
    )
    consecutive = F.when(F.col("_last_pass").isNull(), F.col("total")).otherwise(
        F.col("_frn") - 1 - F.col("_last_pass")
    )
    return (
        df.withColumn("consecutive", consecutive.cast("int"))
        .withColumn("is_first", F.col("occurrences") == 0)
        .withColumn(
            "rate",
            F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
                F.col("occurrences").cast("double") / F.col("total").cast("double")
            ),
        )
        .where(~F.col("_earlier"))
        .drop("_frn", "_last_pass", "_earlier", "_piece")
    )


def failure_episodes(verdicts: DataFrame, series: tuple[str, ...], order: tuple[str, ...], piece: int = PIECE) -> DataFrame:
    """One row per unbroken stretch of non-pass verdicts in a series.

    ``verdicts`` holds event_id, status, computed_at and score beside the series and
    order columns. Columns: the series, first_event_id, started_at,
    last_failed_at, failures, peak_score (null if none has a score), recovered_at
    (the pass that ends the episode; null while it is open), minutes_to_recovery.

    An episode is known by the place of the pass before it. Each piece of a series
    passes on the place of its last pass, so an episode may go on over many pieces.
    """
    rows = in_pieces(numbered(verdicts, series, order), piece, 0)
    passed = F.col("status") == "pass"
    last = rows.groupBy(*series, "_piece").agg(F.max(F.when(passed, F.col("position"))).alias("last_pass"))
    # A row for each piece, so this window has few of them even in the longest series.
    pieces = Window.partitionBy(*series).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("handed_on", F.coalesce(F.max("last_pass").over(pieces), F.lit(0))).drop("last_pass")
    within = Window.partitionBy(*series, "_piece").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("pass_before", F.max(F.when(passed, F.col("position"))).over(within))
    rows = rows.join(last, [*series, "_piece"]).withColumn("pass_before", F.coalesce("pass_before", "handed_on"))
    failed_at = F.when(~passed, F.col("computed_at"))
    episodes = rows.groupBy(*series, "pass_before").agg(
        F.min_by("event_id", F.when(~passed, F.col("position"))).alias("first_event_id"),
        F.min(failed_at).alias("started_at"),
        F.max(failed_at).alias("last_failed_at"),
        F.count_if(~passed).alias("failures"),
        F.max(F.when(~passed, F.col("score"))).alias("peak_score"),
        F.max(F.when(passed, F.col("computed_at"))).alias("recovered_at"),
    )
    minutes = (F.unix_micros("recovered_at") - F.unix_micros("started_at")) / 6e7
    return episodes.where("failures > 0").drop("pass_before").withColumn("minutes_to_recovery", minutes)


def deviation_ratio_from_details(strategy: Column, details: Column) -> Column:
    """How far the value lay beyond its tolerance, read from stored details text."""
    d = parse_details(details)
    keys = details_keys(details)
    actual = d["actual"]
    pct = pct_ratio(d["deviation"], d["max_deviation"])
    static = static_ratio(actual, d["min"], d["max"])
    bound = bound_ratio(actual, d["lower"], d["upper"])
    ratio = (
        F.when(details.isNull() | keys.isNull(), F.lit(None).cast("double"))
        .when(strategy == "percentage_deviation", pct)
        .when(strategy == "static", static)
        .when(strategy.isin(*BOUND_STRATEGIES), bound)
    )
    return ratio


def bound_ratio(actual: Column, lower: Column, upper: Column) -> Column:
    """|actual - centre| / half-width of [lower, upper]; 2.0 for a zero width."""
    half = (upper - lower) / 2.0
    centre = (upper + lower) / 2.0
    return (
        F.when(actual.isNull() | lower.isNull() | upper.isNull(), F.lit(None).cast("double"))
        .when(half == 0, F.lit(2.0))
        .otherwise(F.abs(actual - centre) / half)
    )


def static_ratio(actual: Column, lo: Column, hi: Column) -> Column:
    return (
        F.when(actual.isNull(), F.lit(None).cast("double"))
        .when(lo.isNotNull() & (actual < lo), F.when(lo == 0, F.lit(2.0)).otherwise(F.abs(actual - lo) / F.abs(lo)))
        .when(hi.isNotNull() & (actual > hi), F.when(hi == 0, F.lit(2.0)).otherwise(F.abs(actual - hi) / F.abs(hi)))
        .otherwise(F.lit(0.0))
    )


def pct_ratio(deviation: Column, max_deviation: Column) -> Column:
    return F.when(
        deviation.isNull() | max_deviation.isNull() | (max_deviation == 0), F.lit(2.0)
    ).otherwise(F.abs(deviation) / max_deviation)


def n_history_from_details(details: Column) -> Column:
    """``n_history_in_bucket`` when the key is present, else ``n_history``, else NULL."""
    d = parse_details(details)
    keys = details_keys(details)
    return F.when(has_key(keys, "n_history_in_bucket"), d["n_history_in_bucket"]).otherwise(
        d["n_history"]
    ).cast("int")


def deviation_score(ratio: Column) -> Column:
    return F.when(ratio.isNull(), F.lit(50.0)).otherwise(
        F.least(F.greatest(ratio, F.lit(0.0)), F.lit(2.0)) / 2.0 * 100.0
    )


def confidence(strategy: Column, n_history: Column, consecutive: Column) -> Column:
    base = F.coalesce(map_lookup(BASE_CONFIDENCE, strategy), F.lit(DEFAULT_BASE_CONFIDENCE))
    fraction = F.least(F.greatest(n_history, F.lit(0)), F.lit(30)).cast("double") / 30.0
    sample = (
        F.when(strategy == "static", F.lit(1.0))
        .when(n_history.isNull(), F.lit(0.5))
        .otherwise(F.lit(0.5) + F.lit(0.5) * fraction)
    )
    consistency = F.least(F.lit(1.0) + F.lit(0.03) * consecutive, F.lit(1.15))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), base * sample * consistency))


def frequency_score(is_first: Column, rate: Column, consecutive: Column) -> Column:
    return F.when(is_first, F.lit(10.0)).otherwise(
        F.least(rate * 100.0 + F.least(consecutive * 5.0, F.lit(30.0)), F.lit(100.0))
    )


def priority_of(score: Column) -> Column:
    out = F.lit("info")
    for name, threshold in reversed(PRIORITY_THRESHOLDS):
        out = F.when(score >= threshold, F.lit(name)).otherwise(out)
    return out


def score_incidents(df: DataFrame) -> DataFrame:
    """Adds the five component scores, ``score`` and ``priority``.

    Needs: severity, criticality, ratio, is_first, rate, consecutive, confidence.
    """
    sev = map_lookup(SEVERITY_SCORES, F.col("severity"))
    crit = map_lookup(CRITICALITY_SCORES, F.col("criticality"))
    df = df.withColumns(
        {
            "severity_score": sev,
            "criticality_score": crit,
            "deviation_score": deviation_score(F.col("ratio")),
            "frequency_score": frequency_score(F.col("is_first"), F.col("rate"), F.col("consecutive")),
            "confidence_score": F.least(F.greatest(F.col("confidence"), F.lit(0.0)), F.lit(1.0)) * 100.0,
        }
    )
    raw = (
        F.col("severity_score") * WEIGHTS["severity"]
        + F.col("criticality_score") * WEIGHTS["criticality"]
        + F.col("deviation_score") * WEIGHTS["deviation"]
        + F.col("frequency_score") * WEIGHTS["frequency"]
        + F.col("confidence_score") * WEIGHTS["confidence"]
    )
    df = df.withColumn("score", round_half_even(raw, 1))
    return df.withColumn("priority", priority_of(F.col("score")))


def reasons(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: the five explanation lines in fixed order.

    Needs: criticality, severity, strategy_type, ratio, total, occurrences,
    consecutive, confidence, n_history.
    """
    t = F.col("strategy_type")
    deviation = F.when(
        F.col("ratio").isNull(),
        F.concat(F.lit("Deviation: unavailable for strategy '"), t, F.lit("' (no details recorded)")),
    ).otherwise(
        F.concat(F.lit("Deviation: "), whole_percent(F.col("ratio")), F.lit(" of the tolerance edge (strategy: "), t, F.lit(")"))
    )
    frequency = (
        F.when(F.col("total") == 0, F.lit("Failure frequency: first-ever recorded evaluation of this rule"))
        .when(
            F.col("occurrences") == 0,
            F.concat(
                F.lit("Failure frequency: first recorded failure (0 prior failures in the last "),
                F.col("total").cast("string"),
                F.lit(" observations)"),
            ),
        )
        .otherwise(
            F.concat(
                F.lit("Failure frequency: "),
                F.col("occurrences").cast("string"),
                F.lit(" occurrence(s) in the last "),
                F.col("total").cast("string"),
                F.lit(" observations ("),
                F.col("consecutive").cast("string"),
                F.lit(" consecutive)"),
            )
        )
    )
    conf = F.concat(
        F.lit("Anomaly confidence: "),
        fixed(F.col("confidence"), 2),
        F.lit(" ("),
        t,
        F.lit(", n="),
        F.coalesce(F.col("n_history").cast("string"), F.lit("n/a")),
        F.lit(")"),
    )
    return df.withColumn(
        "reasons",
        F.array(
            F.concat(F.lit("Dataset criticality: "), F.upper(F.col("criticality"))),
            F.concat(F.lit("Validation severity: "), F.upper(F.col("severity"))),
            deviation,
            frequency,
            conf,
        ),
    )


def components_struct() -> Column:
    return F.struct(
        F.col("severity_score").alias("severity"),
        F.col("criticality_score").alias("criticality"),
        F.col("deviation_score").alias("deviation"),
        F.col("frequency_score").alias("frequency"),
        F.col("confidence_score").alias("confidence"),
    )
