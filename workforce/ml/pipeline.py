"""The attrition model and segmentation pipelines, end to end.

Fitting is eager and runs many Spark jobs; the feature table, the split and
the weights are checkpointed once and shared by training, evaluation and
scoring.  Only the fitted model and small metric tables reach the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.functions import is_no
from workforce.functions.risk import risk_band
from workforce.ml import metrics
from workforce.ml.features import FEATURES, apply_codes, encode_categories, feature_table
from workforce.ml.forest import feature_importance, predict_attrition, train_attrition_model, with_feature_vector
from workforce.ml.parts import training_parts
from workforce.ml.segments import SEGMENT_FEATURES, employee_segments, kmeans_segments, label_personas, segment_profiles
from workforce.ml.split import balanced_class_weights, class_quotas, stratified_split
from workforce.sources.csv import write_table_csv

RISK_COLUMNS = ("EmployeeID", "Department", "JobRole", "MonthlyIncome", "AttritionRiskScore", "RiskCategory")


@dataclass
class AttritionModel:
    """A fitted forest with the category codes that it knows and its held-out rows, scored once."""

    model: RandomForestClassificationModel
    codes: DataFrame
    held_out: DataFrame

    def save(self, path: str) -> None:
        """Write the model, its codes and its scored held-out rows to folders below ``path``."""
        self.model.write().overwrite().save(os.path.join(path, "forest"))
        self.codes.write.mode("overwrite").parquet(os.path.join(path, "codes"))
        self.held_out.write.mode("overwrite").parquet(os.path.join(path, "held_out"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> AttritionModel:
        read = lambda name: spark.read.parquet(os.path.join(path, name))
        return AttritionModel(RandomForestClassificationModel.load(os.path.join(path, "forest")), read("codes"), read("held_out"))


def fit_attrition_model(employees: DataFrame, seed: int = 42, test_fraction: float = 0.2, **forest_params) -> AttritionModel:
    """Code categories on all employees, split 80/20 by class, weight classes and fit the forest."""
    codes = encode_categories(employees).checkpoint()
    table = feature_table(employees, codes)
    split = stratified_split(table, test_fraction=test_fraction, seed=seed)
    weights = balanced_class_weights(class_quotas(table, test_fraction=test_fraction)).select("label", "weight")
    # Two classes at most, so the broadcast weight table is bounded.
    # Adaptive execution may pack a small table into one partition, which would train on one core;
    # spreading the rows over the cluster's parallelism keeps every core busy.
    rows = (
        with_feature_vector(split.join(F.broadcast(weights), "label", "left"))
        .select("EmployeeID", "label", "is_test", "weight", "features")
        .repartition(training_parts(employees.sparkSession, employees.count()), "EmployeeID")
        .checkpoint(eager=True)
    )
    model = train_attrition_model(rows.filter(~F.col("is_test")), seed=seed, **forest_params)
    held_out = predict_attrition(model, rows.filter("is_test")).select("label", "AttritionRiskScore")
    return AttritionModel(model=model, codes=codes, held_out=held_out.checkpoint())


def score_current_employees(fitted: AttritionModel, employees: DataFrame) -> DataFrame:
    """Probability of leaving and risk band for every current employee, highest score first.

    ``employees`` may be any snapshot: its categories are coded with the model's own codes, and a category
    that the model has never seen counts as missing.  The scores are materialised, so that writing, counting and
    reading them runs the forest once.
    """
    current = employees.filter(F.col("Attrition").isNotNull() & is_no("Attrition"))
    kept = current.select("EmployeeID", F.struct("Department", "JobRole", "MonthlyIncome").alias("_as_given"), *FEATURES)
    coded = with_feature_vector(apply_codes(kept, fitted.codes)).select("EmployeeID", "_as_given.*", "features")
    scored = predict_attrition(fitted.model, coded).withColumn("RiskCategory", risk_band(F.col("AttritionRiskScore")))
    return scored.select(*RISK_COLUMNS).checkpoint().orderBy(F.desc("AttritionRiskScore"), "EmployeeID")


def held_out_predictions(fitted: AttritionModel, threshold: float = 0.5) -> DataFrame:
    return fitted.held_out.withColumn("predicted", (F.col("AttritionRiskScore") > threshold).cast("int"))


def band_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each employee scored in two snapshots moved between risk bands; other columns as in the later one."""
    earlier = before.select(
        "EmployeeID", F.col("AttritionRiskScore").alias("score_before"), F.col("RiskCategory").alias("band_before")
    )
    return after.join(earlier, "EmployeeID").select(
        "EmployeeID",
        "Department",
        "JobRole",
        "score_before",
        "band_before",
        F.col("AttritionRiskScore").alias("score_after"),
        F.col("RiskCategory").alias("band_after"),
    )


def evaluate(fitted: AttritionModel, threshold: float = 0.5) -> DataFrame:
    """(metric, class, value): held-out ROC-AUC, per-class precision, recall, F1 and support, accuracy, averages."""
    scored = held_out_predictions(fitted, threshold)
    auc = metrics.roc_auc(scored, "AttritionRiskScore", "label").select(
        F.lit("roc_auc").alias("metric"), F.lit("all").alias("class"), F.col("auc").alias("value")
    )
    report = metrics.classification_report(metrics.confusion_matrix(scored))
    return auc.unionByName(report)


def write_model_report(fitted: AttritionModel, report: DataFrame, out_dir: str, threshold: float = 0.5) -> dict[str, str]:
    """Write the metrics ``report`` of :func:`evaluate` as text, the confusion matrix and the top-12 importances."""
    spark = fitted.codes.sparkSession
    scored = held_out_predictions(fitted, threshold)
    paths = {
        "report": os.path.join(out_dir, "model_metrics"),
        "confusion_matrix": os.path.join(out_dir, "confusion_matrix"),
        "feature_importance": os.path.join(out_dir, "feature_importance"),
    }
    lines = report.select(
        F.format_string("%-10s %-13s %.3f", "metric", "class", "value").alias("value")
    )
    header = spark.createDataFrame([("Attrition model: random forest, held-out rows",)], "value string")
    header.unionByName(lines).coalesce(1).write.mode("overwrite").text(paths["report"])
    write_table_csv(metrics.confusion_matrix(scored), paths["confusion_matrix"], single_file=True)
    write_table_csv(feature_importance(fitted.model, spark), paths["feature_importance"], single_file=True)
    return paths


def write_risk_table(risk: DataFrame, path: str) -> int:
    """Write the risk table as CSV with a header, highest score first; return the count of 'High' rows."""
    write_table_csv(risk, path, order_by=[F.desc("AttritionRiskScore"), F.asc("EmployeeID")])
    return risk.filter(F.col("RiskCategory") == "High").count()


def segment_employees(employees: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster all employees (leavers included) into ``k`` personas and name them.

    Returns EmployeeID, Department, JobRole, Segment and SegmentLabel; rows with a
    NULL feature get NULL Segment and SegmentLabel.
    """
    segments = kmeans_segments(employees.select("EmployeeID", *SEGMENT_FEATURES), k=k, restarts=restarts, seed=seed)
    profiles = segment_profiles(employees.select("EmployeeID", *SEGMENT_FEATURES).join(segments, "EmployeeID"))
    return employee_segments(employees, segments, label_personas(profiles))


def write_segments(segmented: DataFrame, employees: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the segment table and the segment profiles as CSV with headers."""
    paths = {"segments": os.path.join(out_dir, "employee_segments"), "profiles": os.path.join(out_dir, "segment_profiles")}
    write_table_csv(segmented, paths["segments"], order_by="EmployeeID")
    profiles = segment_profiles(employees.join(segmented.select("EmployeeID", "Segment"), "EmployeeID"))
    write_table_csv(profiles, paths["profiles"], single_file=True)
    return paths
