import pytest

from conftest import compare_with_sql
from graphprep.plans import profiles


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_profile_summary(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(profiles.person_profile_summary(spark, d), profiles.PERSON_PROFILE_SUMMARY_SQL, d)
