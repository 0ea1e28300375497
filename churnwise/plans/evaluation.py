"""Model-quality jobs over the labelled extract.

The scores come from the fixed test network applied to the cleaned
labelled rows, so every metric is reproducible and checkable; swap
``scored_customers`` for a trained model's output to evaluate that model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.operators.clean import clean_labelled
from churnwise.operators.scoring import score_with_fixed_network, threshold_labels
from churnwise.plans.sql_forms import STANDIN_SCORES_CTE
from churnwise.sources.tables import read_table


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled customers with logit, score and the 0.5-threshold prediction."""
    rows = clean_labelled(read_table(spark, data_dir, "customer_base"))
    scored = score_with_fixed_network(rows)
    return scored.select("customerID", "Contract", "label", "logit", "score",
                         threshold_labels(F.col("score"))[0].alias("pred"))


def _by_segment(scored: DataFrame) -> DataFrame:
    return scored.withColumn("segment", F.explode(F.array(F.lit("all"), F.col("Contract"))))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC overall ('all') and per contract type."""
    return M.roc_auc(_by_segment(scored_customers(spark, data_dir)), by=["segment"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision overall ('all') and per contract type."""
    return M.average_precision(_by_segment(scored_customers(spark, data_dir)), by=["segment"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the 0.5-threshold predictions against the labels."""
    return M.confusion_counts(scored_customers(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 for the positive class."""
    return M.binary_metrics(scored_customers(spark, data_dir)).select("accuracy", "precision", "recall", "f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return M.classification_report(scored_customers(spark, data_dir))


def business_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money cost of errors against flagging nobody, at the model card's unit costs."""
    return M.business_cost(M.confusion_counts(scored_customers(spark, data_dir)))


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the logits, positives weighted by negatives per positive."""
    return M.weighted_log_loss(scored_customers(spark, data_dir))


def squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the score against the 0/1 label."""
    return M.mean_squared_error(scored_customers(spark, data_dir))


SWEEP_THRESHOLDS = [k / 20 for k in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, rates and cost at thresholds 0.05 to 0.95."""
    return M.threshold_sweep(scored_customers(spark, data_dir), SWEEP_THRESHOLDS)


def acceptance_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail of each metric against the technical targets and the service objective."""
    scored = scored_customers(spark, data_dir)
    rates = M.binary_metrics(scored).withColumn("__k", F.lit(0))
    auc = M.roc_auc(scored).select(F.col("auc").alias("roc_auc")).withColumn("__k", F.lit(0))
    return M.acceptance_gates(rates.join(auc, "__k"))


_RATES = """
  CASE WHEN tp+tn+fp+fn = 0 THEN 0.0 ELSE (tp+tn)::DOUBLE/(tp+tn+fp+fn) END AS accuracy,
  CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS precision,
  CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS recall,
  CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1"""

_COUNTS = """counts AS (SELECT
  count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn,
  count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
  count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp FROM scored)"""

CONFUSION_MATRIX_SQL = f"WITH {STANDIN_SCORES_CTE}, {_COUNTS} SELECT tn, fp, fn, tp FROM counts"

BINARY_METRICS_SQL = f"WITH {STANDIN_SCORES_CTE}, {_COUNTS} SELECT {_RATES} FROM counts"

BUSINESS_COST_SQL = f"""WITH {STANDIN_SCORES_CTE}, {_COUNTS}
SELECT fp, fn, tp + fn AS positives, 50.0*fp + 500.0*fn AS cost, 500.0*(tp+fn) AS always_no_cost,
       500.0*(tp+fn) - (50.0*fp + 500.0*fn) AS saving,
       CASE WHEN tp+fn = 0 THEN NULL ELSE (500.0*(tp+fn) - (50.0*fp + 500.0*fn)) / (500.0*(tp+fn)) END AS saving_share
FROM counts"""

CLASSIFICATION_REPORT_SQL = f"""WITH {STANDIN_SCORES_CTE}, {_COUNTS},
c AS (SELECT *,
  CASE WHEN tn+fn = 0 THEN 0.0 ELSE tn::DOUBLE/(tn+fn) END AS p0,
  CASE WHEN tn+fp = 0 THEN 0.0 ELSE tn::DOUBLE/(tn+fp) END AS r0,
  CASE WHEN 2*tn+fp+fn = 0 THEN 0.0 ELSE 2.0*tn/(2*tn+fp+fn) END AS f0,
  CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS p1,
  CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS r1,
  CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1,
  tn+fp AS s0, tp+fn AS s1, tn+fp+fn+tp AS n FROM counts)
SELECT 'No' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM c
UNION ALL SELECT 'Yes', p1, r1, f1, s1 FROM c
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp+tn)::DOUBLE/n END, n FROM c
UNION ALL SELECT 'macro avg', (p0+p1)/2, (r0+r1)/2, (f0+f1)/2, n FROM c
UNION ALL SELECT 'weighted avg', (p0*s0+p1*s1)/n, (r0*s0+r1*s1)/n, (f0*s0+f1*s1)/n, n FROM c"""

_SEGMENTS = """seg AS (SELECT 'all' AS segment, label, score FROM scored
              UNION ALL SELECT Contract, label, score FROM scored)"""

ROC_AUC_SQL = f"""WITH {STANDIN_SCORES_CTE}, {_SEGMENTS},
pairs AS (SELECT p.segment,
  sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
  FROM seg p JOIN seg n ON p.segment = n.segment AND p.label = 1 AND n.label = 0 GROUP BY p.segment),
cnt AS (SELECT segment, count(*) FILTER (WHERE label = 1) AS positives,
               count(*) FILTER (WHERE label = 0) AS negatives FROM seg GROUP BY segment)
SELECT cnt.segment, positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE u / (positives * negatives) END AS auc
FROM cnt LEFT JOIN pairs USING (segment)"""

AVERAGE_PRECISION_SQL = f"""WITH {STANDIN_SCORES_CTE}, {_SEGMENTS},
ts AS (SELECT segment, score, count(*) FILTER (WHERE label = 1) AS pos FROM seg GROUP BY segment, score),
pr AS (SELECT t.segment, t.pos,
  (SELECT count(*) FILTER (WHERE label = 1) FROM seg s WHERE s.segment = t.segment AND s.score >= t.score) AS tp,
  (SELECT count(*) FROM seg s WHERE s.segment = t.segment AND s.score >= t.score) AS k
  FROM ts t),
cnt AS (SELECT segment, count(*) FILTER (WHERE label = 1) AS positives FROM seg GROUP BY segment)
SELECT cnt.segment, positives,
       CASE WHEN positives = 0 THEN NULL ELSE (SELECT sum(pos * tp / k) FROM pr WHERE pr.segment = cnt.segment) / positives END AS ap
FROM cnt"""

WEIGHTED_LOG_LOSS_SQL = f"""WITH {STANDIN_SCORES_CTE},
s AS (SELECT count(*) AS rows, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
  sum(label * (greatest(-logit, 0) + ln(1 + exp(-abs(logit))))) AS pos_term,
  sum((1 - label) * (greatest(logit, 0) + ln(1 + exp(-abs(logit))))) AS neg_term FROM scored)
SELECT rows, n::DOUBLE / p AS pos_weight, (n::DOUBLE / p * pos_term + neg_term) / rows AS loss,
       (pos_term + neg_term) / rows AS unweighted_loss FROM s"""

SQUARED_ERROR_SQL = f"""WITH {STANDIN_SCORES_CTE}
SELECT count(*) AS rows, avg((score - label) * (score - label)) AS mse FROM scored"""

THRESHOLD_SWEEP_SQL = f"""WITH {STANDIN_SCORES_CTE},
th AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
c AS (SELECT threshold,
  count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
  count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
  count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn,
  count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn
  FROM th, scored GROUP BY threshold)
SELECT threshold, tp, fp, fn, tn,
  CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS precision,
  CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS recall,
  CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2.0*tp/(2*tp+fp+fn) END AS f1,
  50.0*fp + 500.0*fn AS cost FROM c"""

ACCEPTANCE_GATES_SQL = f"""WITH {STANDIN_SCORES_CTE}, {_COUNTS},
r AS (SELECT {_RATES} FROM counts),
a AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
             / (count(DISTINCT p.customerID) * count(DISTINCT n.customerID)) AS roc_auc
      FROM scored p JOIN scored n ON p.label = 1 AND n.label = 0),
m AS (SELECT * FROM r, a),
t(gate, metric, target) AS (VALUES ('technical', 'accuracy', 0.80), ('technical', 'recall', 0.50),
  ('technical', 'precision', 0.50), ('technical', 'f1', 0.60), ('slo', 'recall', 0.70),
  ('slo', 'precision', 0.45), ('slo', 'roc_auc', 0.78)),
v AS (UNPIVOT m ON accuracy, precision, recall, f1, roc_auc INTO NAME metric VALUE value)
SELECT gate, t.metric, value, target::DOUBLE AS target, value >= target AS passed FROM t JOIN v USING (metric)"""
