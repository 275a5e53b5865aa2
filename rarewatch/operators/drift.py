"""Weekly drift of a merchant's scores away from those its model was trained on.

Scores are counted per distinct value first. Running totals over the values, spread over all tasks
however large a merchant is, give both distributions at every score of a week. Their greatest
distance lies at such a score or just below it, so training rows are never repeated for each week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.operators.ordering import running_totals

MERCHANT_DRIFT_SQL = """
WITH valid AS (
  SELECT *, CAST(date_trunc('week', event_ts) AS DATE) AS week_start
  FROM score_history WHERE p1 >= 0 AND p1 <= 1 AND NOT isnan(p1)
),
training AS (
  SELECT model_name, merchant_id, count(*) AS n_training, count(*) FILTER (p1 > 0.5) AS alerts
  FROM valid WHERE in_training GROUP BY ALL
),
large AS (
  SELECT * FROM (SELECT *, sum(n_training) OVER (PARTITION BY model_name) AS total FROM training)
  WHERE merchant_id IS NOT NULL AND n_training * 1000 >= total
),
weeks AS (
  SELECT model_name, merchant_id, week_start, count(*) AS n, count(*) FILTER (p1 > 0.5) AS live_alerts
  FROM valid WHERE NOT in_training GROUP BY ALL
),
compared AS (
  SELECT w.*, l.n_training, l.alerts, x.p1 AS x
  FROM weeks w JOIN large l USING (model_name, merchant_id)
  JOIN (SELECT DISTINCT model_name, merchant_id, p1 FROM valid) x USING (model_name, merchant_id)
),
shares AS (
  SELECT c.model_name, c.merchant_id, c.week_start, c.x, any_value(c.n) AS n, any_value(c.live_alerts) AS live_alerts,
    any_value(c.n_training) AS n_training, any_value(c.alerts) AS alerts,
    count(*) FILTER (NOT v.in_training AND v.week_start = c.week_start) / any_value(c.n) AS live_share,
    count(*) FILTER (v.in_training) / any_value(c.n_training) AS training_share
  FROM compared c JOIN valid v ON v.model_name = c.model_name AND v.merchant_id = c.merchant_id AND v.p1 <= c.x
  GROUP BY c.model_name, c.merchant_id, c.week_start, c.x
)
SELECT model_name, merchant_id, week_start, any_value(n) AS n, any_value(n_training) AS n_training,
  max(abs(live_share - training_share)) AS shift,
  any_value(live_alerts / n) AS alert_rate, any_value(alerts / n_training) AS training_alert_rate,
  any_value(abs(live_alerts / n - alerts / n_training) > 3.29 * sqrt(
    (live_alerts + alerts) / (n + n_training) * (1 - (live_alerts + alerts) / (n + n_training)) * (1 / n + 1 / n_training))) AS moved
FROM shares GROUP BY model_name, merchant_id, week_start
"""


def _monday(ts: str) -> Column:
    """The Monday that begins the UTC week of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def merchant_drift(history: DataFrame, one_in: int = 1000, cutoff: float = 0.5, critical: float = 3.29) -> DataFrame:
    """One row per model, large merchant and week with live scores.

    A merchant is large for a model if it holds at least one in ``one_in`` of its training rows.
    ``shift`` is the greatest distance between the distributions of the week's scores and of the
    merchant's training scores. ``moved`` tells whether the shares of scores above ``cutoff``
    differ by more than ``critical`` standard errors. Scores that are null or outside [0, 1] don't count.
    """
    merchant = ["model_name", "merchant_id"]
    valid = history.filter(F.col("p1").between(0, 1) & F.col("in_training").isNotNull())
    week = F.when(~F.col("in_training"), _monday("event_ts")).alias("week_start")
    points = materialize(valid.groupBy(*merchant, "in_training", week, "p1").agg(F.count(F.lit(1)).alias("n")), "score-points")
    alerts = F.sum(F.when(F.col("p1") > cutoff, F.col("n")).otherwise(0))

    training = points.filter("in_training").groupBy(*merchant).agg(F.sum("n").alias("n_training"), alerts.alias("training_alerts"))
    totals = training.groupBy("model_name").agg(F.sum("n_training").alias("total"))
    large = training.join(totals, "model_name").filter(F.col("n_training") * one_in >= F.col("total")).drop("total")
    large = materialize(large.dropna(subset=merchant), "large-merchants")

    points = points.join(large.select(*merchant), merchant, "left_semi")
    trained = points.groupBy(*merchant, "p1").agg(F.sum(F.when(F.col("in_training"), F.col("n")).otherwise(0)).alias("trained"))
    trained = running_totals(trained, merchant, [F.col("p1")], ["trained"])
    live = points.filter(~F.col("in_training") & F.col("week_start").isNotNull()).drop("in_training")
    weekly = live.groupBy(*merchant, "week_start").agg(F.sum("n").alias("n_week"), alerts.alias("alerts"))
    live = running_totals(live, [*merchant, "week_start"], [F.col("p1")], ["n"])

    at = F.abs(F.col("cum_n") / F.col("n_week") - F.col("cum_trained") / F.col("n_training"))
    below = F.abs((F.col("cum_n") - F.col("n")) / F.col("n_week") - (F.col("cum_trained") - F.col("trained")) / F.col("n_training"))
    sized = weekly.join(large, merchant)
    shifts = (
        live.join(trained, [*merchant, "p1"])
        .join(sized, [*merchant, "week_start"])
        .groupBy(*merchant, "week_start")
        .agg(F.max(F.greatest(at, below)).alias("shift"))
    )
    rate, training_rate = F.col("alerts") / F.col("n_week"), F.col("training_alerts") / F.col("n_training")
    both = (F.col("alerts") + F.col("training_alerts")) / (F.col("n_week") + F.col("n_training"))
    error = F.sqrt(both * (1 - both) * (1 / F.col("n_week") + 1 / F.col("n_training")))
    return sized.join(shifts, [*merchant, "week_start"]).select(
        *merchant,
        "week_start",
        F.col("n_week").alias("n"),
        "n_training",
        "shift",
        rate.alias("alert_rate"),
        training_rate.alias("training_alert_rate"),
        (F.abs(rate - training_rate) > critical * error).alias("moved"),
    )
