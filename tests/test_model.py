"""Model entry points: SQL checks, optimality of the fit and the training job."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lakewatch.functions.split import is_training_row
from lakewatch.operators import features as feat
from lakewatch.plans import lake_model as lm
from lakewatch.plans.lake_cleaning import cleaned_logs
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over, lake

CASES = [
    ("train_test_split", lm.train_test_split, lm.TRAIN_TEST_SPLIT_SQL),
    ("assemble_features", lm.assemble_features, lm.ASSEMBLE_FEATURES_SQL),
    ("standardize_features", lm.standardize_features, lm.STANDARDIZE_FEATURES_SQL),
    ("encode_categoricals", lm.encode_categoricals, lm.ENCODE_CATEGORICALS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, table_set, name, query, sql):
    lake_dir = lake(table_set)
    expected = duckdb_over(lake_dir).execute(sql).fetchall()
    assert_same_rows(query(spark, lake_dir), expected)


def test_split_is_independent_of_partitioning(spark):
    cleaned = cleaned_logs(spark, lake("sf0.01"))
    a = feat.with_split(cleaned.repartition(3)).select("log_id", "split")
    b = feat.with_split(cleaned.repartition(17, "protocol")).select("log_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fit_logistic_meets_optimality_conditions(spark):
    lake_dir = lake("sf0.01")
    coef = {r["term"]: r["value"] for r in lm.fit_logistic(spark, lake_dir).collect()}
    cleaned = cleaned_logs(spark, lake_dir)
    packed = feat.assembler().transform(cleaned)
    train = packed.where(is_training_row("log_id"))
    scaled = feat.scaler().fit(train).transform(train.where(F.col("label").isNotNull()))
    rows = scaled.select(vector_to_array("features").alias("x"),
                         feat.binary_target("label").alias("y")).collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["y"] for r in rows])
    w = np.array([coef[c] for c in ("source_port", "destination_port", "bytes_sent",
                                    "bytes_received", "duration")])
    b = coef["intercept"]
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + 0.002 * w
    grad_b = float(np.mean(p - y))
    assert abs(grad_b) < 1e-5
    for g, wi in zip(grad_w, w):
        if wi != 0.0:
            assert abs(g + 0.008 * np.sign(wi)) < 1e-5
        else:
            assert abs(g) <= 0.008 + 1e-5


def test_training_job_passes_its_checks(spark):
    row = lm.train_intrusion_model(spark, lake("sf0.01")).first()
    assert row["n_train"] > 0 and row["n_test"] > 0
    assert row["auc"] >= 0.75
    assert row["weighted_recall"] == pytest.approx(row["accuracy"], abs=1e-12)


def test_metrics_report_leaves_no_scratch_data(spark):
    import os

    from lakewatch.operators import metrics
    from lakewatch.session import checkpoint_root

    rows = spark.createDataFrame([(0.9, 1.0, 1.0), (0.2, 0.0, 0.0), (0.6, 0.0, 1.0)], "s double, y double, prediction double")
    report = metrics.metrics_report(rows, "s").first()
    assert (report["accuracy"], report["auc"]) == (0.6667, 1.0)
    scores = os.path.join(checkpoint_root(spark).removeprefix("file:"), "lakewatch", "scores")
    assert not os.path.isdir(scores) or not os.listdir(scores)


@pytest.mark.parametrize("label", ["int", "boolean", "string"])
def test_training_takes_any_label_type_and_a_feature_named_target(spark, scratch_dir, label):
    # Made-up records: a high value marks an attack.
    rows = [(i, float(i % 10), i * 7 % 13, i % 10 > 6) for i in range(600)]
    logs = spark.createDataFrame(rows, "id long, target double, other int, class boolean")
    logs = logs.withColumn("class", F.when(F.col("class"), "attack").otherwise("normal") if label == "string"
                           else F.col("class").cast(label))
    run = lm.run_training(spark, logs, f"{scratch_dir}/model", f"{scratch_dir}/scored", verbose=False, key="id")
    assert (run.label, run.features) == ("class", ("target", "other"))
    assert run.metrics.first()["auc"] > 0.99
    assert spark.read.parquet(f"{scratch_dir}/scored").where("target <> id % 10").count() == 0


def test_a_table_without_features_is_an_error(spark, scratch_dir):
    logs = spark.createDataFrame([(1, "attack")], "id long, label string")
    with pytest.raises(ValueError):
        lm.run_training(spark, logs, f"{scratch_dir}/model", f"{scratch_dir}/scored", key="id")
