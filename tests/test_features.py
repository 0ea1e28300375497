"""Split and feature jobs against their SQL statements, plus split laws and encoder examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.operators import encode as E
from churnwise.operators import split as S
from churnwise.plans import features as J
from tests.compare import assert_same_rows

CASES = [
    (J.stratified_split, J.STRATIFIED_SPLIT_SQL, ["customerID"]),
    (J.train_val_test_split, J.TRAIN_VAL_TEST_SPLIT_SQL, ["customerID"]),
    (J.stratified_kfold, J.STRATIFIED_KFOLD_SQL, ["customerID"]),
    (J.minibatch_assign, J.MINIBATCH_ASSIGN_SQL, ["customerID", "epoch"]),
    (J.split_balance, J.SPLIT_BALANCE_SQL, ["split"]),
    (J.positive_weight, J.POSITIVE_WEIGHT_SQL, None),
    (J.binary_encode, J.BINARY_ENCODE_SQL, None),
    (J.one_hot_drop_first, J.ONE_HOT_DROP_FIRST_SQL, ["snapshot_id", "feature"]),
    (J.one_hot_full, J.ONE_HOT_FULL_SQL, ["snapshot_id", "feature"]),
    (J.strict_one_hot, J.STRICT_ONE_HOT_SQL, ["snapshot_id", "feature"]),
    (J.dummy_encode, J.DUMMY_ENCODE_SQL, None),
    (J.scale_unit_variance, J.SCALE_UNIT_VARIANCE_SQL, ["snapshot_id"]),
    (J.standardize, J.STANDARDIZE_SQL, ["snapshot_id"]),
    (J.serving_feature_matrix, J.SERVING_FEATURE_MATRIX_SQL, ["snapshot_id"]),
    (J.baseline_feature_matrix, J.BASELINE_FEATURE_MATRIX_SQL, ["snapshot_id"]),
    (J.integer_features, J.INTEGER_FEATURES_SQL, ["customerID"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    assert_same_rows(job(spark, sf001), duck.sql(sql), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql), key)


def test_allocation_rules():
    assert S.split_quotas({0: 70, 1: 30}, [0.2]) == [{0: 14, 1: 6}]
    # 0.2 * 7 = 1.4 -> ceil 2 rows; shares 1.4 * 5/7 = 1.0 and 0.4 -> label 1 gets the leftover.
    assert S.split_quotas({0: 5, 1: 2}, [0.2]) == [{0: 1, 1: 1}]
    # equal fractional parts: the leftover goes to label 0.
    assert S.allocate(1, {0: 1, 1: 1}) == {0: 1, 1: 0}


def test_split_is_partition_independent(spark, sf001):
    rows = J.one_row_per_customer(spark, sf001)
    a = S.stratified_split(rows, "customerID", [0.2], ["test", "train"]).orderBy("customerID").collect()
    b = S.stratified_split(rows.repartition(7), "customerID", [0.2], ["test", "train"]).orderBy("customerID").collect()
    assert a == b


def test_folds_balanced(spark, sf001):
    folds = J.stratified_kfold(spark, sf001)
    per = {(r.label, r.fold): r["count"] for r in folds.groupBy("label", "fold").count().collect()}
    for lab in (0, 1):
        sizes = [per.get((lab, f), 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    totals = [per.get((0, f), 0) + per.get((1, f), 0) for f in range(5)]
    assert max(totals) - min(totals) <= 1


def test_minibatch_shapes(spark, sf001):
    mb = J.minibatch_assign(spark, sf001, shards=3)
    sizes = mb.groupBy("epoch", "shard", "batch").count()
    last = sizes.groupBy("epoch", "shard").agg(F.max("batch").alias("last"))
    bad = sizes.join(last, ["epoch", "shard"]).where((F.col("batch") < F.col("last")) & (F.col("count") != 64))
    assert bad.count() == 0


def test_strict_encoder_example(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(["red", "blue", "red", "green"])], "id int, color string")
    cats = E.fit_categories(df, ["color"], as_text=True)
    out = E.one_hot_long(df, "id", cats, drop_first=True, as_int=True, as_text=True)
    got = {(r.id, r.feature): r.value for r in out.collect()}
    assert [(got[(i, "color_green")], got[(i, "color_red")]) for i in range(4)] == [(0, 1), (0, 0), (0, 1), (1, 0)]


def test_binary_encoder_examples(spark):
    df = spark.createDataFrame([("Male", "Yes"), ("female", "no"), (" Male", "maybe")], "gender string, Partner string")
    rows = E.binary_encode(df, ["gender", "Partner"]).collect()
    assert [(r.gender, r.Partner) for r in rows[:2]] == [(1, 1), (0, 0)]
    assert rows[2].unrecognised == ["gender", "Partner"]
    with pytest.raises(Exception, match="maybe|Male"):
        E.binary_encode(df, ["gender", "Partner"], strict=True).collect()


def test_serving_state_roundtrip_and_by_hand(spark, tmp_path):
    rows = spark.createDataFrame([("Male", "Month-to-month", 1), ("Female", "Two year", 12)],
                                 "gender string, Contract string, tenure int")
    fs = E.FeatureSpec(["gender"], ["Contract"], ["tenure"], drop_first=True, scale="unit_variance",
                       scale_all=True, numeric_first=False)
    fitted = fs.fit(rows)
    fitted.save(spark, str(tmp_path / "state"))
    again = E.FittedFeatures.load(spark, str(tmp_path / "state"))
    got = [r.features for r in again.transform(rows, []).collect()]
    assert got[0] == pytest.approx([2.0, 0.0, 2 / 11]) and got[1] == pytest.approx([0.0, 2.0, 24 / 11])
    with pytest.raises(FileNotFoundError):
        E.FittedFeatures.load(spark, str(tmp_path / "missing"))


def test_strict_one_hot_without_drop_fails_on_unseen(spark, sf001):
    from churnwise.plans.features import strict_one_hot
    # The weekly report carries values never seen in the labelled extract.
    with pytest.raises(Exception, match="unseen value"):
        strict_one_hot(spark, sf001, fieldname="customerID", drop_first=False).collect()


def test_a_field_with_too_many_values_is_named(spark, monkeypatch):
    monkeypatch.setattr(E, "MOST_CATEGORIES", 20)
    rows = spark.range(100).selectExpr("cast(id % 3 as string) as few", "cast(id as string) as many")
    assert E.fit_categories(rows, ["few"]) == {"few": ["0", "1", "2"]}
    with pytest.raises(ValueError, match="many has over 20"):
        E.fit_categories(rows, ["few", "many"])


def test_processed_table_holds_numbers_only(spark, sf001, tmp_path):
    out = J.processed_training_table(spark, sf001, str(tmp_path / "p"))
    rows = J.fit_rows(spark, sf001)
    assert not {"customerID", "Churn", "label", "gender"} & set(out.columns)
    assert {t for _, t in out.dtypes} <= {"int", "double"} and out.count() == rows.count()
    sums = out.agg(F.sum("Partner").alias("p"), F.sum("gender_Male").alias("m"), F.sum("Contract_Two year").alias("c")).first()
    want = rows.agg(F.count_if(F.col("Partner") == "Yes").alias("p"), F.count_if(F.col("gender") == "Male").alias("m"),
                    F.count_if(F.col("Contract") == "Two year").alias("c")).first()
    assert tuple(sums) == tuple(want)
