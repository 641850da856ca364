"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB
over the same Parquet tables, on a regular folder and on the folder of odd rows
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

import oracle
from tarmac.plans import flights, monitoring, streams

CASES = []
for module in (flights, monitoring, streams):
    for attr in sorted(dir(module)):
        if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(getattr(module, attr), str):
            name = attr[: -len("_SQL")].lower()
            if hasattr(module, name):
                CASES.append((module, name, getattr(module, name), getattr(module, attr)))
CASES.append((monitoring, "retrain_decision_table", monitoring.retrain_decision_table, monitoring.RETRAIN_DECISION_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, case):
    _, _, job, sql = case
    tables = f"{data_root}/{folder}"
    oracle.assert_same(job(spark, tables), sql, tables)


def test_every_flight_report_is_covered():
    names = {c[1] for c in CASES}
    for expected in ["rate_by_carrier", "rate_by_route", "attach_late_labels", "batch_accuracy", "parse_requests"]:
        assert expected in names
