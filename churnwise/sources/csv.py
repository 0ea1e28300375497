"""Loading the customer extract from headered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.numbers import lenient_number

# The training extract's layout: ids and text as strings, two integers,
# monthly charges as a number and total charges as text (blank for new customers).
CUSTOMER_CSV_SCHEMA = (
    "customerID string, gender string, SeniorCitizen int, Partner string, Dependents string, tenure int, "
    "PhoneService string, MultipleLines string, InternetService string, OnlineSecurity string, "
    "OnlineBackup string, DeviceProtection string, TechSupport string, StreamingTV string, "
    "StreamingMovies string, Contract string, PaperlessBilling string, PaymentMethod string, "
    "MonthlyCharges double, TotalCharges string, Churn string"
)


def load_customer_csv(spark: SparkSession, path: str, schema: str | None = CUSTOMER_CSV_SCHEMA) -> DataFrame:
    """Read headered CSV with the project schema (or inferred types when ``schema`` is None).

    An empty field is null, a quoted empty field is the empty string and
    white space inside values is kept.  When a ``TotalCharges`` column
    exists it becomes a number by the lenient rule (blank and junk are 0).
    A missing path fails.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if "TotalCharges" in df.columns:
        df = df.withColumn("TotalCharges", lenient_number(F.col("TotalCharges").cast("string")))
    return df


_END = "\u0001"  # marks a line's end while its fields are counted


def checked_lines(lines: DataFrame, schema: str = CUSTOMER_CSV_SCHEMA) -> DataFrame:
    """Parse the lines (value) of headered CSV files: ``raw``, ``record``, and ``reason`` and ``field`` if broken.

    A line is broken if it has a 'missing field', an 'extra field', or a 'bad
    value': text in a number's place, in column ``field``.  An open quotation
    mark swallows the fields after it.  Headers and blank lines are left out;
    a record must not span lines.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    # One field more than there should be, and one for the mark: it lands behind the last field.
    text = F.from_csv(F.concat("value", F.lit("," + _END)), ", ".join(f"f{i} string" for i in range(len(names) + 2)), options)
    found = lines.select("value", text.alias("text"), F.from_csv("value", schema, options).alias("record"))
    field = lambda i: F.col(f"text.f{i}")
    header = F.forall(F.array(*[F.struct(field(i).alias("v"), F.lit(n).alias("n")) for i, n in enumerate(names)]),
                      lambda x: x.v.eqNullSafe(x.n))
    short = F.exists(F.array(*map(field, range(len(names)))), lambda v: F.coalesce(F.endswith(v, F.lit(_END)), F.lit(False)))
    numbers = [i for i, part in enumerate(schema.split(", ")) if part.split()[1] != "string"]
    bad = F.coalesce(*[F.when(field(i).isNotNull() & (field(i) != "") & F.col(f"record.{names[i]}").isNull(), F.lit(names[i]))
                       for i in numbers]) if numbers else F.lit(None)
    reason = F.when(short, "missing field").when(~field(len(names)).eqNullSafe(F.lit(_END)), "extra field").when(
        bad.isNotNull(), "bad value")
    return found.where((F.trim("value") != "") & ~header).select(
        F.col("value").alias("raw"), field(0).alias("first"), "record", reason.alias("reason"),
        F.when(reason == "bad value", bad).alias("field"))


def load_csv_with_quarantine(spark: SparkSession, path: str, out_dir: str, schema: str = CUSTOMER_CSV_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Load headered CSV; write sound lines as typed rows and broken ones, as they stand, with their reason.

    Returns both tables, ``loaded`` and ``quarantine`` under ``out_dir``; their
    rows together are the lines of the input.
    """
    lines = checked_lines(spark.read.text(path), schema)
    sound = lines.where("reason is null").select("record.*")
    if "TotalCharges" in sound.columns:
        sound = sound.withColumn("TotalCharges", lenient_number(F.col("TotalCharges")))
    sound.write.mode("overwrite").parquet(f"{out_dir}/loaded")
    key = schema.split()[0]
    lines.where("reason is not null").select(F.col("first").alias(key), "reason", "field", "raw").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/loaded"), spark.read.parquet(f"{out_dir}/quarantine")
