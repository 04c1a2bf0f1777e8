import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from workforce.operators import attrition as ops
from workforce.plans import attrition as jobs

CASES = [
    (jobs.attrition_overall, ops.ATTRITION_OVERALL_SQL),
    (jobs.attrition_by_department, ops.ATTRITION_BY_DEPARTMENT_SQL),
    (jobs.high_attrition_departments, ops.HIGH_ATTRITION_DEPARTMENTS_SQL),
    (jobs.department_vs_company, ops.DEPARTMENT_VS_COMPANY_SQL),
    (jobs.attrition_by_factors, ops.ATTRITION_BY_FACTORS_SQL),
    (jobs.replacement_cost, ops.REPLACEMENT_COST_SQL),
    (jobs.attrition_by_promotion_gap, ops.ATTRITION_BY_PROMOTION_GAP_SQL),
    (jobs.attrition_by_training, ops.ATTRITION_BY_TRAINING_SQL),
    (jobs.attrition_by_commute, ops.ATTRITION_BY_COMMUTE_SQL),
    (jobs.eda_snapshot, ops.EDA_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), duck(d, sql))
