"""Employee cleaning queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerflow.plans import employees
from tests.compare import assert_same

CASES = [
    (employees.employee_null_profile, employees.EMPLOYEE_NULL_PROFILE_SQL),
    (employees.distinct_employee_rows, employees.DISTINCT_EMPLOYEE_ROWS_SQL),
    (employees.drop_empty_employee_rows, employees.DROP_EMPTY_EMPLOYEE_ROWS_SQL),
    (employees.employee_fill_values, employees.EMPLOYEE_FILL_VALUES_SQL),
    (employees.department_label_map, employees.DEPARTMENT_LABEL_MAP_SQL),
    (employees.rejected_employee_rows, employees.REJECTED_EMPLOYEE_ROWS_SQL),
    (employees.employee_cleaning_audit, employees.EMPLOYEE_CLEANING_AUDIT_SQL),
    (employees.clean_employees, employees.CLEAN_EMPLOYEE_RECORDS_SQL),
    (employees.clean_employee_records, employees.CLEAN_EMPLOYEE_RECORDS_SQL),
    (employees.employee_csv_roundtrip, employees.EMPLOYEE_CSV_ROUNDTRIP_SQL),
    (employees.employee_id_conflicts, employees.EMPLOYEE_ID_CONFLICTS_SQL),
    (employees.department_headcount, employees.DEPARTMENT_HEADCOUNT_SQL),
    (employees.upsert_employee_master, employees.UPSERT_EMPLOYEE_MASTER_SQL),
    (employees.clean_current_employees, employees.CLEAN_CURRENT_EMPLOYEES_SQL),
    (employees.employee_history, employees.EMPLOYEE_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
