"""churnwise: customer-retention analytics on Spark.

Loads, cleans, validates and profiles telecom customer tables; splits and
encodes them without leakage; trains and scores churn models; measures
quality and business cost; and monitors predictions, inputs and the
prediction service for drift and incidents.  Every job is a DataFrame
plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
