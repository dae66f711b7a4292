import pytest

from jobpulse import queries as Q
from jobpulse.operators.sql_statements import STATEMENTS
from tests.sqlcheck import assert_matches_statement


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_its_statement(spark, sf01, name):
    assert_matches_statement(getattr(Q, name)(spark, sf01), sf01, name)
