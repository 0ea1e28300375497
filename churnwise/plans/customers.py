"""Customer lifetime, and the segments in which the model's errors cost most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.numbers import trim_space
from churnwise.plans.sql_forms import errors_array, trimmed
from churnwise.plans.weekly import judged_predictions, validated_report
from churnwise.sources.tables import read_table

SEGMENTS = ["Contract", "InternetService", "PaymentMethod"]


def lifetimes(reports: DataFrame, cancellations: DataFrame) -> DataFrame:
    """(Contract, month, left) of each customer: months with the company, until it left or so far.

    Contract and tenure are those of the customer's newest report.  The first
    cancellation counts; one without a usable tenure takes the report's.
    """
    key = trim_space(F.col(spec.KEY)).alias("customer")
    newest = reports.groupBy(key).agg(F.max_by(
        F.struct("Contract", "tenure"), F.struct("report_week", "extracted_at", "snapshot_id")).alias("report"))
    gone = cancellations.groupBy(key).agg(F.min_by("tenure_months", F.struct("cancelled_at", "cancellation_id")).alias("after"))
    gone = gone.withColumn("left", F.lit(True))
    return newest.join(gone, "customer", "left").select(
        "report.Contract", F.coalesce(F.when(F.col("after") >= 0, F.col("after")), "report.tenure").alias("month"),
        F.coalesce("left", F.lit(False)).alias("left"))


def survival(customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per contract: the share of customers still there after each month with a leaver.

    Customers that haven't left count as long as they have been there.
    """
    months = customers.groupBy("Contract", "month").agg(F.count("*").alias("ended"), F.count_if("left").alias("leavers"))
    # One row for each contract and month of tenure from here on.
    in_time = Window.partitionBy("Contract").orderBy("month")
    months = months.withColumn("at_risk", F.sum("ended").over(in_time.rowsBetween(0, Window.unboundedFollowing)))
    kept = months.where("leavers > 0").withColumn("survival", F.product(1 - F.col("leavers") / F.col("at_risk")).over(in_time))
    median = F.min(F.when(F.col("survival") <= 0.5, F.col("month"))).over(Window.partitionBy("Contract"))
    return kept.select("Contract", F.col("month").cast("int").alias("month"), "at_risk", "leavers", "survival",
                       median.cast("int").alias("median_lifetime"))


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers of each contract type stay, from the valid weekly reports and all cancellations."""
    return survival(lifetimes(validated_report(spark, data_dir).where("valid"), read_table(spark, data_dir, "cancellations")))


def _as_specified(column: str) -> Column:
    """The field's value as the record rules spell it, whatever its case and outer spaces; any other is 'other'."""
    known = F.create_map(*[F.lit(x) for value in spec.DOMAINS[column] for x in (value.lower(), value)])
    return F.coalesce(F.try_element_at(known, F.lower(trim_space(F.col(column)))), F.lit("other"))


def missed_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed cancellations and wasted contacts, with their cost, for every combination of three customer fields.

    A field that a segment leaves open is 'all'.
    """
    judged = judged_predictions(read_table(spark, data_dir, "inference_log"), read_table(spark, data_dir, "cancellations"), keep=SEGMENTS)
    cancelled, flagged = F.col("label") == 1, F.col("pred") == 1
    counts = judged.withColumns({c: _as_specified(c) for c in SEGMENTS}).cube(*SEGMENTS).agg(
        F.count("*").alias("rows"), F.count_if(cancelled).alias("cancelled"), F.count_if(cancelled & ~flagged).alias("missed"),
        F.count_if(~cancelled & flagged).alias("wasted"))
    recall = F.when(F.col("cancelled") > 0, (F.col("cancelled") - F.col("missed")) / F.col("cancelled"))
    cost = spec.COST_FALSE_POSITIVE * F.col("wasted") + spec.COST_FALSE_NEGATIVE * F.col("missed")
    return counts.select(*[F.coalesce(c, F.lit("all")).alias(c) for c in SEGMENTS], "rows", "cancelled", "missed", "wasted",
                         recall.alias("recall"), cost.alias("cost"))


# ---- statements of the same results in SQL ----

CUSTOMER_SURVIVAL_SQL = f"""WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM weekly_snapshots),
v AS (SELECT *, {trimmed('customerID')} AS c FROM s WHERE len({errors_array()}) = 0),
r AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY c ORDER BY report_week DESC, extracted_at DESC, snapshot_id DESC) = 1),
g AS (SELECT {trimmed('customerID')} AS c, tenure_months FROM cancellations
      QUALIFY row_number() OVER (PARTITION BY {trimmed('customerID')} ORDER BY cancelled_at, cancellation_id) = 1),
l AS (SELECT r.Contract, CASE WHEN g.tenure_months >= 0 THEN g.tenure_months ELSE r.tenure END AS month, g.c IS NOT NULL AS gone
      FROM r LEFT JOIN g ON g.c = r.c),
m AS (SELECT Contract, month, count(*) FILTER (WHERE gone) AS leavers, count(*) AS n FROM l GROUP BY ALL),
a AS (SELECT *, sum(n) OVER (PARTITION BY Contract ORDER BY month DESC) AS at_risk FROM m),
p AS (SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY Contract ORDER BY month) AS survival FROM a WHERE leavers > 0)
SELECT Contract, CAST(month AS INTEGER) AS month, CAST(at_risk AS BIGINT) AS at_risk, leavers, survival,
  CAST(min(month) FILTER (WHERE survival <= 0.5) OVER (PARTITION BY Contract) AS INTEGER) AS median_lifetime FROM p"""


def _specified_sql(column: str) -> str:
    cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in spec.DOMAINS[column])
    return f"CASE lower({trimmed(column)}) {cases} ELSE 'other' END AS {column}"


MISSED_CHURN_SEGMENTS_SQL = f"""WITH h AS (SELECT max(recorded_at) AS hz FROM cancellations),
p AS (SELECT * FROM inference_log WHERE source = 'batch' AND churn IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_id, customerID ORDER BY scored_at DESC, prediction_id DESC) = 1),
j AS (SELECT {', '.join(map(_specified_sql, SEGMENTS))}, churn, scored_at,
        EXISTS (SELECT 1 FROM cancellations c WHERE c.customerID = p.customerID AND c.cancelled_at > p.scored_at
                AND c.cancelled_at <= p.scored_at + INTERVAL 30 DAY) AS gone FROM p),
k AS (SELECT * FROM j WHERE gone OR scored_at + INTERVAL 30 DAY <= (SELECT hz FROM h)),
n AS (SELECT {', '.join(f"coalesce({c}, 'all') AS {c}" for c in SEGMENTS)}, count(*) AS rows, count(*) FILTER (WHERE gone) AS cancelled,
        count(*) FILTER (WHERE gone AND churn = 0) AS missed, count(*) FILTER (WHERE NOT gone AND churn = 1) AS wasted
      FROM k GROUP BY CUBE ({', '.join(f'k.{c}' for c in SEGMENTS)}))
SELECT *, CASE WHEN cancelled > 0 THEN (cancelled - missed) / cancelled END AS recall, 50.0 * wasted + 500.0 * missed AS cost FROM n"""
