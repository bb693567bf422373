import pytest
from sqlcheck import assert_same

from reckon.plans import registry_audit, roster_audit

CASES = [
    (roster_audit.roster_exclusions, roster_audit.ROSTER_EXCLUSIONS_SQL),
    (roster_audit.roster_keys, roster_audit.ROSTER_KEYS_SQL),
    (roster_audit.key_format_profile, roster_audit.KEY_FORMAT_PROFILE_SQL),
    (roster_audit.personnel_dedup, roster_audit.PERSONNEL_DEDUP_SQL),
    (roster_audit.late_roster_rows, roster_audit.LATE_ROSTER_ROWS_SQL),
    (registry_audit.late_registry_docs, registry_audit.LATE_REGISTRY_DOCS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, any_dir, job, sql):
    assert_same(job(spark, any_dir), any_dir, sql)
