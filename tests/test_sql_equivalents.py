"""Each job against its plain-SQL statement on a second engine, at two scales and on the odd tables."""

import pytest

from admitrisk.plans import jobs
from admitrisk.plans import sql_equivalents as S
from compare import assert_same_rows

CASES = [
    (jobs.snapshot_month_read, S.SNAPSHOT_MONTH_READ),
    (jobs.condition_flags, S.CONDITION_FLAGS),
    (jobs.outcome_stays, S.OUTCOME_STAYS),
    (jobs.outcome_stays_excluding, S.OUTCOME_STAYS_EXCLUDING),
    (jobs.last_stay_per_person, S.LAST_STAY_PER_PERSON),
    (jobs.excluded_stays, S.EXCLUDED_STAYS),
    (jobs.cohort_build, S.COHORT_BUILD),
    (jobs.cohort_sorted, S.COHORT_SORTED),
    (jobs.cohort_dedup, S.COHORT_DEDUP),
    (jobs.stratified_split_counts, S.STRATIFIED_SPLIT_COUNTS),
    (jobs.cohort_condition_mix, S.COHORT_CONDITION_MIX),
    (jobs.top100_baseline_precision, S.TOP100_BASELINE_PRECISION),
    (jobs.rolling_cohorts, S.ROLLING_COHORTS),
    (jobs.cohort_publish, S.COHORT_PUBLISH),
    (jobs.demographic_features, S.DEMOGRAPHIC_FEATURES),
    (jobs.pharmacy_features, S.PHARMACY_FEATURES),
    (jobs.lab_features, S.LAB_FEATURES),
    (jobs.diagnosis_features, S.DIAGNOSIS_FEATURES),
    (jobs.procedure_features, S.PROCEDURE_FEATURES),
    (jobs.bmi_features, S.BMI_FEATURES),
    (jobs.bp_features, S.BP_FEATURES),
    (jobs.drug_code_translate, S.DRUG_CODE_TRANSLATE),
    (jobs.feature_extract, S.FEATURE_EXTRACT),
    (jobs.person_token_sequences, S.PERSON_SEQUENCE),
    (jobs.person_token_ngrams, S.TOKEN_NGRAMS),
    (jobs.vocabulary_build, S.VOCABULARY_BUILD),
    (jobs.person_labels, S.PERSON_LABELS),
    (jobs.training_set_build, S.TRAINING_SET_BUILD),
    (jobs.split_stats, S.SPLIT_STATS),
    (jobs.stratified_holdout, S.STRATIFIED_HOLDOUT),
    (jobs.baseline_confusion, S.BASELINE_CONFUSION),
    (jobs.precision_at_k, S.PRECISION_AT_K),
    (jobs.baseline_gains, S.BASELINE_GAINS),
    (jobs.gains_head, S.GAINS_HEAD),
    (jobs.gains_preview, S.GAINS_PREVIEW),
    (jobs.scores_unpivot, S.SCORES_UNPIVOT),
    (jobs.score_standardize, S.SCORE_STANDARDIZE),
    (jobs.score_minmax, S.SCORE_MINMAX),
    (jobs.score_describe, S.SCORE_DESCRIBE),
    (jobs.random_baseline, S.RANDOM_BASELINE),
    (jobs.risk_decile_lift, S.RISK_DECILE_LIFT),
    (jobs.token_admission_rates, S.TOKEN_ADMISSION_RATES),
    (jobs.feature_type_summary, S.FEATURE_TYPE_SUMMARY),
    (jobs.score_csv_roundtrip, S.SCORE_CSV_ROUNDTRIP),
    (jobs.feature_append, S.FEATURE_APPEND),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
