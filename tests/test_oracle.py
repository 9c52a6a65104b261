"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from boxlens.plans import clustering, logs, reports, streams
from tests.compare import assert_same_rows
from tests.conftest import data_root

MODULES = (reports, clustering, logs, streams)


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                sql = getattr(module, name)
                if callable(job) and isinstance(sql, str):
                    yield pytest.param(job, sql, id=f"{module.__name__.rsplit('.', 1)[1]}.{job.__name__}")


CASES = list(_cases())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_reference_sql(spark, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    assert_same_rows(job(spark, folder), sql, folder)
