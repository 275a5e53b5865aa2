"""DuckDB statements of what the named queries return, over views named after
the input tables. They restate each result independently of the Spark plan
(plain cross joins instead of buckets, windows instead of range slices) and
serve as test oracles.
"""

from __future__ import annotations

from rarewatch.operators.cleaning import (
    CHECKED_TRANSACTIONS_SQL,
    CLEAN_TRANSACTIONS_SQL,
    QUARANTINED_TRANSACTIONS_SQL,
    SCORED_CTE_SQL,
    SCORED_TRANSACTIONS_SQL,
)
from rarewatch.operators.drift import MERCHANT_DRIFT_SQL
from rarewatch.operators.metrics import (
    CLASSIFICATION_METRICS_SQL,
    CONFUSION_CTE_SQL,
    PR_AUC_CTE_SQL,
    PR_CURVE_CTE_SQL,
)
from rarewatch.operators.rebalancing import MINORITY_NEIGHBORS_SQL, TOMEK_KEPT_SQL
from rarewatch.operators.features import NEAR_ZERO_VARIANCE_SQL, ROC_SELECT_SQL
from rarewatch.operators.profiling import (
    CLASS_BALANCE_SQL,
    CLASS_DENSITY_SQL,
    CORRELATION_SQL,
    HISTOGRAM_SQL,
    LONG_CTE_SQL,
    MISSING_PROFILE_SQL,
    POINT_BISERIAL_SQL,
    QUANTILE_VALUES_SQL,
    TABLE_SUMMARY_SQL,
)
from rarewatch.operators.splitting import DOWNSAMPLE_SQL, FOLD_COUNTS_SQL, SAMPLE_SQL, SPLIT_CTE_SQL
from rarewatch.operators.velocity import CARD_VELOCITY_SQL
from rarewatch.operators.thresholds import (
    LOSS_CURVE_CTE_SQL,
    THRESHOLD_CHOICES_CTE_SQL,
    THRESHOLD_SWEEP_CTE_SQL,
)

CLEAN_TRANSACTIONS = CLEAN_TRANSACTIONS_SQL
QUARANTINED_TRANSACTIONS = QUARANTINED_TRANSACTIONS_SQL
SCORED_TRANSACTIONS = SCORED_TRANSACTIONS_SQL

CONFUSION_COUNTS = f"WITH {SCORED_CTE_SQL}, {CONFUSION_CTE_SQL} SELECT * FROM confusion"

RATES_AT_HALF = f"WITH {SCORED_CTE_SQL}, {CONFUSION_CTE_SQL} {CLASSIFICATION_METRICS_SQL}"

EXACT_PR_CURVE = f"WITH {SCORED_CTE_SQL}, {PR_CURVE_CTE_SQL} SELECT * FROM curve"

EXACT_PR_AUC = f"WITH {SCORED_CTE_SQL}, {PR_CURVE_CTE_SQL}, {PR_AUC_CTE_SQL} SELECT * FROM auc"

PRECISION_NEAREST_RECALL = f"""WITH {SCORED_CTE_SQL}, {PR_CURVE_CTE_SQL}
SELECT model_name, threshold, recall, precision FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY abs(recall - 0.9), threshold DESC) AS rn
  FROM curve WHERE recall IS NOT NULL) WHERE rn = 1"""

GRID_SWEEP = f"""WITH {SCORED_CTE_SQL}, {THRESHOLD_SWEEP_CTE_SQL}
SELECT model_name, idx, threshold, tp, fp, fn, recall, precision FROM sweep_rates"""

GRID_CHOICES = f"""WITH {SCORED_CTE_SQL}, {THRESHOLD_SWEEP_CTE_SQL}, {THRESHOLD_CHOICES_CTE_SQL}
SELECT * FROM choices"""

GRID_LOSS = f"""WITH {SCORED_CTE_SQL}, {LOSS_CURVE_CTE_SQL}
SELECT model_name, idx, threshold, -CAST(loss AS DOUBLE) AS lost FROM losses"""

LEAST_LOSS = f"""WITH {SCORED_CTE_SQL}, {LOSS_CURVE_CTE_SQL}
SELECT model_name, idx, threshold, CAST(loss AS DOUBLE) AS loss, tp, fp, fn FROM least_loss"""

MERCHANT_LOSS = f"""WITH {SCORED_CTE_SQL},
scored_merchant AS (SELECT s.*, c.merchant_id FROM scored s JOIN clean c USING (txn_id))
SELECT model_name, merchant_id, count(*) AS n,
       count(*) FILTER (WHERE p1 > 0.5 AND class = 1) AS tp,
       count(*) FILTER (WHERE p1 > 0.5 AND class = 0) AS fp,
       count(*) FILTER (WHERE p1 <= 0.5 AND class = 1) AS fn,
       CAST(coalesce(sum(CASE WHEN p1 > 0.5 AND class = 0 THEN CAST(amount AS DECIMAL(18,2)) * 0.1 END), 0) AS DOUBLE) AS fp_cost,
       CAST(coalesce(sum(CASE WHEN p1 <= 0.5 AND class = 1 THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS fn_cost,
       CAST(coalesce(sum(CASE WHEN p1 > 0.5 AND class = 0 THEN CAST(amount AS DECIMAL(18,2)) * 0.1
                              WHEN p1 <= 0.5 AND class = 1 THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS loss
FROM scored_merchant GROUP BY model_name, merchant_id"""

COSTLIEST_ERRORS = f"""WITH {SCORED_CTE_SQL}, {LOSS_CURVE_CTE_SQL},
errors AS (
  SELECT s.txn_id, s.model_name, s.p1, s.amount,
         CASE WHEN s.p1 > l.threshold THEN 'fp' ELSE 'fn' END AS kind,
         CASE WHEN s.p1 > l.threshold THEN s.amount / 10 ELSE s.amount END AS cost
  FROM scored s JOIN least_loss l USING (model_name)
  WHERE (s.p1 > l.threshold AND s.class = 0) OR (s.p1 <= l.threshold AND s.class = 1))
SELECT model_name, rank, txn_id, kind, p1, amount, cost FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY cost DESC, txn_id) AS INTEGER) AS rank
  FROM errors) WHERE rank <= 20"""

VERSION_COMPARISON = f"""WITH {SCORED_CTE_SQL},
v_points AS (
  SELECT model_name, model_version, p1, count(*) FILTER (WHERE class = 1) AS pos,
         count(*) FILTER (WHERE class = 0) AS neg
  FROM scored GROUP BY ALL),
v_cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg
  FROM v_points WINDOW w AS (PARTITION BY model_name, model_version ORDER BY p1 DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v_sizes AS (
  SELECT model_name, model_version, count(*) AS n, count(*) FILTER (WHERE class = 1) AS positives,
         CAST(coalesce(sum(CASE WHEN p1 > 0.5 AND class = 0 THEN CAST(amount AS DECIMAL(18,2)) * 0.1
                                WHEN p1 <= 0.5 AND class = 1 THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS loss
  FROM scored GROUP BY ALL),
v_auc AS (
  SELECT c.model_name, c.model_version,
         sum((c.cum_pos - (c.cum_pos - c.pos)) / s.positives
             * (c.cum_pos / (c.cum_pos + c.cum_neg)
                + CASE WHEN c.cum_pos + c.cum_neg - c.pos - c.neg = 0 THEN 1.0
                       ELSE (c.cum_pos - c.pos) / (c.cum_pos + c.cum_neg - c.pos - c.neg) END) / 2) AS area
  FROM v_cum c JOIN v_sizes s USING (model_name, model_version) WHERE s.positives > 0 GROUP BY ALL)
SELECT s.model_name, s.model_version, s.n, s.positives,
       CASE WHEN s.positives > 0 THEN a.area END AS pr_auc, s.loss
FROM v_sizes s LEFT JOIN v_auc a USING (model_name, model_version)"""

_CLEAN = f"WITH {CHECKED_TRANSACTIONS_SQL}"
_LONG = f"{_CLEAN}, {LONG_CTE_SQL}"

RAW_TABLE_SUMMARY = TABLE_SUMMARY_SQL
RAW_MISSING_PROFILE = f"WITH raw_distinct AS (SELECT DISTINCT * FROM card_txns) {MISSING_PROFILE_SQL}"
CLEAN_CARD_VELOCITY = f"{_CLEAN} {CARD_VELOCITY_SQL}"
WEEKLY_MERCHANT_DRIFT = MERCHANT_DRIFT_SQL
CLEAN_CLASS_BALANCE = f"{_CLEAN} {CLASS_BALANCE_SQL}"
CLEAN_HISTOGRAMS = f"{_LONG}, {HISTOGRAM_SQL}"
CLEAN_CORRELATIONS = f"{_CLEAN}, {CORRELATION_SQL}"
CLEAN_POINT_BISERIAL = f"{_LONG} {POINT_BISERIAL_SQL}"
CLEAN_QUANTILE_VALUES = f"{_LONG} {QUANTILE_VALUES_SQL}"
CLEAN_CLASS_DENSITY = f"{_LONG}, {CLASS_DENSITY_SQL}"
CLEAN_LONG = f"{_LONG} SELECT txn_id, variable, value, class FROM long"

CLEAN_SPLIT = f"{_CLEAN}, {SPLIT_CTE_SQL} SELECT txn_id, class, is_train FROM split"
CLEAN_FOLDS = f"{_CLEAN}, {SPLIT_CTE_SQL} SELECT txn_id, class, fold FROM folds"
CLEAN_FOLD_COUNTS = f"{_CLEAN}, {SPLIT_CTE_SQL} {FOLD_COUNTS_SQL}"
CLEAN_SAMPLE = f"{_CLEAN} {SAMPLE_SQL}"
CLEAN_DOWNSAMPLE = f"{_CLEAN} {DOWNSAMPLE_SQL}"

TRAIN_NEAR_ZERO_VARIANCE = f"{_CLEAN}, {SPLIT_CTE_SQL}, {NEAR_ZERO_VARIANCE_SQL}"
TRAIN_ROC_SELECT = f"{_CLEAN}, {SPLIT_CTE_SQL}, {ROC_SELECT_SQL}"
TRAIN_MINORITY_NEIGHBORS = f"{_CLEAN}, {SPLIT_CTE_SQL}, {MINORITY_NEIGHBORS_SQL}"
TRAIN_TOMEK_KEPT = f"{_CLEAN}, {SPLIT_CTE_SQL}, {TOMEK_KEPT_SQL}"

_SCORED_SPLIT = f"""WITH {SCORED_CTE_SQL}, {SPLIT_CTE_SQL},
scored_all AS (SELECT s.*, p.is_train FROM scored s JOIN split p USING (txn_id))"""

_TRAIN_CHOICE = THRESHOLD_SWEEP_CTE_SQL.replace("FROM scored s CROSS JOIN grid g", "FROM scored_all s CROSS JOIN grid g WHERE s.is_train")
_TRAIN_LOSS = LOSS_CURVE_CTE_SQL.replace("FROM scored s CROSS JOIN loss_grid g", "FROM scored_all s CROSS JOIN loss_grid g WHERE s.is_train")

TRANSFERRED_CUTOFF = f"""{_SCORED_SPLIT}, {_TRAIN_CHOICE}, {THRESHOLD_CHOICES_CTE_SQL}
SELECT s.model_name, s.is_train, c.threshold,
       count(*) FILTER (WHERE s.p1 > c.threshold AND s.class = 1) AS tp,
       count(*) FILTER (WHERE s.p1 > c.threshold AND s.class = 0) AS fp,
       count(*) FILTER (WHERE s.p1 <= c.threshold AND s.class = 1) AS fn,
       count(*) FILTER (WHERE s.p1 <= c.threshold AND s.class = 0) AS tn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision
FROM scored_all s JOIN choices c ON c.model_name = s.model_name AND c.policy = 'recall_0.9'
GROUP BY s.model_name, s.is_train, c.threshold"""

POLICIES_ON_TEST = f"""{_SCORED_SPLIT}, {_TRAIN_CHOICE}, {THRESHOLD_CHOICES_CTE_SQL}, {_TRAIN_LOSS},
cutoffs AS (
  SELECT DISTINCT model_name, 'default' AS policy, 0.5::DOUBLE AS threshold FROM scored_all WHERE is_train
  UNION ALL SELECT model_name, policy, threshold FROM choices WHERE policy = 'recall_0.9'
  UNION ALL SELECT model_name, 'min_loss', threshold FROM least_loss)
SELECT c.model_name, c.policy, c.threshold,
       CASE WHEN count(*) FILTER (WHERE s.class = 1) > 0
            THEN count(*) FILTER (WHERE s.p1 > c.threshold AND s.class = 1) / count(*) FILTER (WHERE s.class = 1) END AS recall,
       CASE WHEN count(*) FILTER (WHERE s.p1 > c.threshold) > 0
            THEN count(*) FILTER (WHERE s.p1 > c.threshold AND s.class = 1) / count(*) FILTER (WHERE s.p1 > c.threshold) END AS precision,
       CAST(coalesce(sum(CASE WHEN s.p1 > c.threshold AND s.class = 0 THEN CAST(s.amount AS DECIMAL(18,2)) * 0.1
                              WHEN s.p1 <= c.threshold AND s.class = 1 THEN CAST(s.amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS loss
FROM cutoffs c JOIN scored_all s ON s.model_name = c.model_name AND NOT s.is_train
GROUP BY c.model_name, c.policy, c.threshold"""

STREAMED_CLEAN = CLEAN_TRANSACTIONS_SQL
STREAMED_SCORED = SCORED_TRANSACTIONS_SQL

OPEN_ALERTS = """
SELECT txn_id, model_name, score_id, model_version, scored_ts, p1 FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id, model_name ORDER BY scored_ts DESC, score_id DESC) AS _rn
  FROM alert_scores WHERE p1 IS NOT NULL AND NOT isnan(CAST(CAST(p1 AS VARCHAR) AS DOUBLE)))
WHERE _rn = 1 AND p1 > 0.5"""

HOURLY_MONITOR = f"""WITH {SCORED_CTE_SQL},
timed AS (SELECT s.*, c.event_ts FROM scored s JOIN clean c USING (txn_id))
SELECT model_name, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour, count(*) AS n,
       count(*) FILTER (WHERE class = 1) AS positives, count(*) FILTER (WHERE p1 > 0.5) AS flagged,
       count(*) FILTER (WHERE p1 > 0.5 AND class = 1) AS tp,
       CASE WHEN positives > 0 THEN tp / positives END AS recall,
       CASE WHEN flagged > 0 THEN tp / flagged END AS precision,
       CAST(coalesce(sum(CASE WHEN p1 <= 0.5 AND class = 1 THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS amount_missed
FROM timed GROUP BY ALL"""

MODEL_METRICS = f"""WITH {SCORED_CTE_SQL}, {PR_CURVE_CTE_SQL}, {PR_AUC_CTE_SQL}, {LOSS_CURVE_CTE_SQL}
SELECT m.model_name, count(*) AS n, count(*) FILTER (WHERE class = 1) AS positives, a.pr_auc,
       l.threshold, CAST(l.loss AS DOUBLE) AS loss
FROM scored m JOIN auc a USING (model_name) JOIN least_loss l USING (model_name)
GROUP BY m.model_name, a.pr_auc, l.threshold, l.loss"""
