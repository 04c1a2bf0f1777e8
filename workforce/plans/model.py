"""Model jobs: features, split, attrition risk scores, evaluation and personas.

The scoring, evaluation, importance and extract jobs share one fitted forest and
one set of personas of a tables folder.  Both are fitted again once the files of
its employee table have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.ml import calibration, explain, features, pipeline, segments, split
from workforce.ml.forest import feature_importance as top_importances
from workforce.operators.changes import upsert_employee_changes
from workforce.sources import read_table, shared_dir
from workforce.sources.csv import write_table_csv
from workforce.sources.tables import file_versions, table_path

#: What was last fitted on a tables folder: (application, files of the employee table) and the fit.
_FITTED: dict[tuple[str, str], tuple[tuple, object]] = {}


def _fitted_once(spark: SparkSession, tables_dir: str, what: str, fit):
    state = spark.sparkContext.applicationId, file_versions(spark, table_path(tables_dir, "employees"))
    known = _FITTED.get((tables_dir, what))
    if known is None or known[0] != state:
        _FITTED[tables_dir, what] = known = state, fit(_employees(spark, tables_dir))
    return known[1]


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def fitted_model(spark: SparkSession, tables_dir: str) -> pipeline.AttritionModel:
    return _fitted_once(spark, tables_dir, "forest", pipeline.fit_attrition_model)


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code dictionary of the seven categorical model features."""
    return features.encode_categories(_employees(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model-ready row per employee."""
    return features.feature_table(_employees(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 80/20 split of employees keeping the share of leavers, seed 42."""
    emp = _employees(spark, tables_dir)
    labelled = emp.select("EmployeeID", features.leaving_label().alias("label"))
    return split.stratified_split(labelled).select("EmployeeID", "label", "is_test")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights over the training rows of the split."""
    labels = _employees(spark, tables_dir).select(features.leaving_label().alias("label"))
    return split.balanced_class_weights(split.class_quotas(labels))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or shared_dir(spark, "reports", name, unique=True)


def risk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk table of current employees (no files written), scored once per folder and kept beside the fit."""

    def score(employees: DataFrame) -> DataFrame:
        return pipeline.score_current_employees(fitted_model(spark, tables_dir), employees).checkpoint()

    return _fitted_once(spark, tables_dir, "risk", score)


def score_attrition_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of leaving and risk band for every current employee.

    Also writes the risk table, highest score first, as CSV with a header to
    ``out_dir`` (a fresh folder under the shared checkpoint root by default).
    """
    risk = risk_table(spark, tables_dir)
    pipeline.write_risk_table(risk, _out(spark, out_dir, "risk_table"))
    return risk


def evaluate_attrition_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out ROC-AUC and classification report of the attrition forest.

    Also writes the text report, the confusion matrix and the top-12
    importances to ``out_dir``.
    """
    fitted = fitted_model(spark, tables_dir)
    report = pipeline.evaluate(fitted).checkpoint()
    pipeline.write_model_report(fitted, report, _out(spark, out_dir, "model_report"))
    return report


def _later_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee table with the change feed applied."""
    return upsert_employee_changes(_employees(spark, tables_dir), read_table(spark, tables_dir, "employee_updates")).checkpoint()


def score_later_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk scores after the change feed, by the model fitted before it.

    The model and its category codes are saved to ``out_dir`` and scored from there, without refitting.
    """
    folder = _out(spark, out_dir, "attrition_model")
    fitted_model(spark, tables_dir).save(folder)
    return pipeline.score_current_employees(pipeline.AttritionModel.load(spark, folder), _later_employees(spark, tables_dir))


def risk_band_transitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How current employees move between risk bands when the model is refitted after the change feed.

    Also writes the number of employees for each pair of bands as CSV to ``out_dir``.
    """
    later = _later_employees(spark, tables_dir)
    after = pipeline.score_current_employees(pipeline.fit_attrition_model(later), later)
    moves = pipeline.band_transitions(risk_table(spark, tables_dir), after).checkpoint()
    counts = moves.groupBy("band_before", "band_after").count()
    write_table_csv(counts, _out(spark, out_dir, "risk_band_transitions"), order_by=["band_before", "band_after"], single_file=True)
    return moves


def explain_attrition_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each current employee has their risk score: what every feature adds or takes away."""
    forest_dir = shared_dir(spark, "explained_forest", unique=True)
    return explain.explain_current_employees(fitted_model(spark, tables_dir), _employees(spark, tables_dir), forest_dir)


def calibrate_attrition_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of leaving and expected replacement cost per employee, scored by forests that never saw them.

    Also writes expected leavers and costs per department as CSV to ``out_dir``.
    """
    employees = _employees(spark, tables_dir)
    found = calibration.calibrate_attrition_risk(employees).checkpoint()
    summary = calibration.expected_by_department(found, employees)
    write_table_csv(summary, _out(spark, out_dir, "expected_leavers"), order_by="Department", single_file=True)
    return found


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve most important features of the attrition forest."""
    return top_importances(fitted_model(spark, tables_dir).model, spark)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the six segmentation features."""
    return segments.standardize(_employees(spark, tables_dir))


def personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named k-means personas of all employees (no files written), fitted once per folder."""
    return _fitted_once(spark, tables_dir, "personas", pipeline.segment_employees)


def segment_employee_personas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four k-means personas over all employees, named by the persona rule.

    Also writes the segment table and the segment profiles as CSV to ``out_dir``.
    """
    segmented = personas(spark, tables_dir)
    pipeline.write_segments(segmented, _employees(spark, tables_dir), _out(spark, out_dir, "segments"))
    return segmented


def model_bi_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard feed from the fitted models: one wide row per employee with the forest's
    risk score and band (current staff) and the k-means persona (all employees)."""
    from workforce.operators.dashboards import bi_extract

    emp = _employees(spark, tables_dir)
    return bi_extract(emp, risk_table(spark, tables_dir), personas(spark, tables_dir))


def segment_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition rate per k-means persona."""
    from workforce.operators.attrition import attrition_by_segment

    return attrition_by_segment(_employees(spark, tables_dir), personas(spark, tables_dir))


def model_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline dashboard figures on the model extract: attrition rate, mean forest risk score,
    high-risk count and headcount."""
    from workforce.operators.dashboards import dashboard_kpis

    return dashboard_kpis(model_bi_extract(spark, tables_dir))


def model_sliced_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figures for every combination of department, overtime and k-means persona,
    totals included, on the model extract."""
    from workforce.operators.dashboards import sliced_kpis

    return sliced_kpis(model_bi_extract(spark, tables_dir))
