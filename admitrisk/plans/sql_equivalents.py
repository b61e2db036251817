"""Plain SQL statements of what the study jobs compute, for checking them on a second engine.

Each constant is one self-contained SELECT over the nine input tables (read by
their table names) for the default design: index date 2016-05-01, feature
window 2016-02-01 to 2016-04-30, outcome stays from 2016-05-01 00:00 to before
2017-05-01 00:00.  The statements use only portable SQL plus ``md5`` and list
aggregation, and reproduce the seeded sampling exactly: a person's uniform number
is the first 13 hex digits of ``md5('<seed>:<mrn>')`` over 2^52.
"""

from __future__ import annotations

from admitrisk.settings import EXCLUDED_STAY_CODES

_EXCLUDED = ", ".join(f"'{c}'" for c in EXCLUDED_STAY_CODES)


def _uniform(seed: str, key: str = "mrn") -> str:
    return f"(CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 13)) AS BIGINT) / 4503599627370496.0)"


_FLAGS = """
raw_flags AS (
  SELECT chsid AS mrn,
         nullif(rtrim(dialysis_service), '') AS dialysis_service,
         nullif(rtrim(chronic_renal_failure_condition), '') AS chronic_renal_failure_condition,
         nullif(rtrim(congestive_heart_failure_conditi), '') AS congestive_heart_failure_conditi,
         nullif(rtrim(diabetes_condition), '') AS diabetes_condition,
         probability_ip_hosp,
         CASE WHEN rtrim(chronic_renal_failure_condition) IS NOT DISTINCT FROM 'NP'
               AND rtrim(dialysis_service) IS DISTINCT FROM '1' THEN 0 ELSE 1 END AS esrd,
         CASE WHEN rtrim(diabetes_condition) IS NOT DISTINCT FROM 'NP' THEN 0 ELSE 1 END AS diabetes,
         CASE WHEN rtrim(congestive_heart_failure_conditi) IS NOT DISTINCT FROM 'NP' THEN 0 ELSE 1 END AS chf
  FROM risk_snapshot WHERE snapshot_month = '201604'
),
flagged AS (
  SELECT *, (CASE WHEN esrd = 1 THEN 'E' ELSE '_' END || CASE WHEN diabetes = 1 THEN 'D' ELSE '_' END
             || CASE WHEN chf = 1 THEN 'C' ELSE '_' END) AS combo
  FROM raw_flags WHERE esrd = 1 OR diabetes = 1 OR chf = 1
)"""

_CANDIDATES = _FLAGS + """,
candidates AS (
  SELECT f.*, a.drgkey, a.admitdt, nullif(rtrim(a.msdrg), '') AS msdrg,
         CASE WHEN a.chsid IS NULL THEN 0 ELSE 1 END AS was_hospitalized,
         substr(nullif(concat_ws(': ', nullif(rtrim(a.msdrg), ''), nullif(rtrim(a.ms_drg_desc), '')), ''), 1, 60)
           AS ms_drg
  FROM flagged f LEFT JOIN admissions a
    ON f.mrn = a.chsid AND a.admitdt >= TIMESTAMP '2016-05-01 00:00:00'
   AND a.admitdt < TIMESTAMP '2017-05-01 00:00:00'
)"""

_LAST_ORDER = """admitdt DESC NULLS LAST, drgkey DESC NULLS LAST, dialysis_service DESC NULLS LAST,
    chronic_renal_failure_condition DESC NULLS LAST, congestive_heart_failure_conditi DESC NULLS LAST,
    diabetes_condition DESC NULLS LAST, probability_ip_hosp DESC NULLS LAST, esrd DESC, diabetes DESC,
    chf DESC, combo DESC, msdrg DESC NULLS LAST, was_hospitalized DESC, ms_drg DESC NULLS LAST"""

_COHORT = _CANDIDATES + f""",
kept AS (
  SELECT * FROM candidates WHERE NOT coalesce(rtrim(msdrg) IN ({_EXCLUDED}), false)
),
per_person AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY {_LAST_ORDER}) AS rn FROM kept) WHERE rn = 1
),
sampled AS (
  SELECT *, {_uniform('7817')} AS randy,
         row_number() OVER (PARTITION BY was_hospitalized, diabetes, esrd, chf
                            ORDER BY {_uniform('890')}, mrn) AS pos,
         count(*) OVER (PARTITION BY was_hospitalized, diabetes, esrd, chf) AS stratum_n
  FROM per_person
),
cohort AS (
  SELECT mrn, dialysis_service, chronic_renal_failure_condition, congestive_heart_failure_conditi,
         diabetes_condition, probability_ip_hosp, esrd, diabetes, chf, combo, was_hospitalized, drgkey,
         admitdt, msdrg, ms_drg, randy,
         CASE WHEN pos <= ceil(0.8 * stratum_n) THEN 'development' ELSE 'validation' END AS portion
  FROM sampled
)"""

_AGE = ("(2016 - year(d.birth_date) - CASE WHEN 4 < month(d.birth_date) OR (4 = month(d.birth_date) "
        "AND 30 < day(d.birth_date)) THEN 1 ELSE 0 END)")
_BAND = " ".join(
    [f"WHEN {_AGE} >= {low} THEN '{label}'" for label, low in reversed((
        ("00to04", 0), ("05to09", 5), ("10to14", 10), ("15to19", 15), ("20to29", 20), ("30to39", 30),
        ("40to49", 40), ("50to59", 50), ("60to64", 60), ("65to69", 65), ("70to74", 70), ("75to79", 75),
        ("80to84", 80), ("85+", 85)))])

_WINDOW = "BETWEEN DATE '2016-02-01' AND DATE '2016-04-30'"

_FEATURES = _COHORT + f""",
members AS (SELECT mrn FROM cohort),
f_agegender AS (
  SELECT mrn, feature_date, 'agegender' AS feature_type,
         substr(nullif(concat_ws('_', band, nullif(rtrim(gender), '')), ''), 1, 12) AS feature_code,
         CAST(NULL AS VARCHAR) AS feature_result
  FROM (SELECT d.mrn, d.birth_date AS feature_date, d.gender, CASE {_BAND} END AS band
        FROM demographics d WHERE d.mrn IN (SELECT mrn FROM members))
  WHERE band IS NOT NULL
),
f_rx AS (
  SELECT p.mrn, p.rxdate AS feature_date, 'rx' AS feature_type,
         substr(coalesce(x.cui, nullif(rtrim(p.ndc), '')), 1, 12) AS feature_code,
         CAST(NULL AS VARCHAR) AS feature_result
  FROM pharmacy p
  LEFT JOIN (SELECT nullif(rtrim(ndc), '') AS k, nullif(rtrim(rxn_rxcui), '') AS cui FROM drug_crosswalk) x
    ON nullif(rtrim(p.ndc), '') = x.k
  WHERE p.rxdate {_WINDOW} AND p.mrn IN (SELECT mrn FROM members)
),
f_lab AS (
  SELECT mrn, lab_dt AS feature_date, 'lab' AS feature_type,
         substr(nullif(concat_ws(':', nullif(rtrim(test_type), ''), nullif(rtrim(abn_ind), '')), ''), 1, 12)
           AS feature_code,
         nullif(substr(nullif(rtrim(result_c), ''), 1, 8), '') AS feature_result
  FROM labs WHERE lab_dt {_WINDOW} AND mrn IN (SELECT mrn FROM members)
),
f_dx AS (
  SELECT mrn, diagdate AS feature_date, 'dx' AS feature_type,
         substr(nullif(rtrim(dx), ''), 1, 12) AS feature_code, CAST(NULL AS VARCHAR) AS feature_result
  FROM diagnoses WHERE diagdate {_WINDOW} AND mrn IN (SELECT mrn FROM members)
),
f_px AS (
  SELECT mrn, procdate AS feature_date, 'px' AS feature_type,
         substr(nullif(rtrim(px), ''), 1, 12) AS feature_code,
         nullif(substr(nullif(rtrim(cptmod1), ''), 1, 8), '') AS feature_result
  FROM procedures WHERE procdate {_WINDOW} AND mrn IN (SELECT mrn FROM members)
),
bmi_rows AS (
  SELECT mrn, measure_date, CASE WHEN ht * ht = 0 THEN NULL ELSE wt / (ht * ht) * 703 END AS bmi
  FROM vitals WHERE measure_date {_WINDOW} AND mrn IN (SELECT mrn FROM members)
    AND ht IS NOT NULL AND wt IS NOT NULL
),
f_bmi AS (
  SELECT mrn, measure_date AS feature_date, 'bmi' AS feature_type,
         CASE WHEN bmi IS NULL THEN '.' WHEN bmi >= 55 THEN 'ob6' WHEN bmi >= 50 THEN 'ob5'
              WHEN bmi >= 45 THEN 'ob4' WHEN bmi >= 40 THEN 'ob3' WHEN bmi >= 35 THEN 'ob2'
              WHEN bmi >= 30 THEN 'ob1' WHEN bmi >= 25 THEN 'ovw' WHEN bmi >= 18.5 THEN 'nrm' ELSE 'und' END
           AS feature_code,
         substr(CASE WHEN bmi IS NULL THEN '.' ELSE printf('%.2f', floor(bmi * 100 + 0.5) / 100) END, 1, 8)
           AS feature_result
  FROM bmi_rows
),
f_bp AS (
  SELECT mrn, measure_date AS feature_date, 'bp' AS feature_type,
         CASE WHEN diastolic > 80 THEN 'high' WHEN systolic >= 130 THEN 'high'
              WHEN systolic >= 120 THEN 'elev' ELSE 'norm' END AS feature_code,
         substr(CAST(systolic AS VARCHAR) || '/' || CAST(diastolic AS VARCHAR), 1, 8) AS feature_result
  FROM vitals WHERE measure_date {_WINDOW} AND mrn IN (SELECT mrn FROM members)
    AND systolic IS NOT NULL AND diastolic IS NOT NULL
),
features AS (
  SELECT * FROM f_agegender UNION ALL SELECT * FROM f_rx UNION ALL SELECT * FROM f_lab
  UNION ALL SELECT * FROM f_dx UNION ALL SELECT * FROM f_px UNION ALL SELECT * FROM f_bmi
  UNION ALL SELECT * FROM f_bp
)"""

_TRAINING = _FEATURES + """,
tokens AS (
  SELECT f.mrn, f.feature_date, f.feature_type, f.feature_code,
         f.feature_type || ':' || coalesce(f.feature_code, '') AS token
  FROM features f WHERE f.mrn IN (SELECT mrn FROM cohort)
),
vocab AS (
  SELECT token AS feature, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT token FROM tokens)
),
training AS (
  SELECT c.mrn, c.was_hospitalized AS hospitalized, c.portion, c.probability_ip_hosp AS baseline_risk,
         p.indices, (SELECT CAST(count(*) AS INTEGER) FROM vocab) AS n_tokens
  FROM cohort c JOIN (
    SELECT t.mrn, list_sort(list(DISTINCT v.idx)) AS indices
    FROM tokens t JOIN vocab v ON t.token = v.feature GROUP BY t.mrn) p ON c.mrn = p.mrn
),
validation_wide AS (
  SELECT mrn, hospitalized, portion, baseline_risk, CAST(hospitalized AS DOUBLE) AS perfect
  FROM training WHERE portion = 'validation'
),
long_scores AS (
  SELECT mrn, hospitalized, 'baseline_risk' AS classifier, baseline_risk AS prediction FROM validation_wide
  UNION ALL
  SELECT mrn, hospitalized, 'perfect' AS classifier, perfect AS prediction FROM validation_wide
),
gains AS (
  SELECT classifier,
         row_number() OVER w AS num_examined,
         CAST(sum(hospitalized) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS num_detected,
         mrn
  FROM long_scores
  WINDOW w AS (PARTITION BY classifier ORDER BY prediction DESC NULLS LAST, mrn)
)"""

_FEATURE_COLS = "SELECT mrn, feature_date, feature_type, feature_code, feature_result FROM "

SNAPSHOT_MONTH_READ = """
SELECT chsid, dialysis_service, chronic_renal_failure_condition, congestive_heart_failure_conditi,
       diabetes_condition, probability_ip_hosp
FROM risk_snapshot WHERE snapshot_month = '201604'"""

CONDITION_FLAGS = f"WITH {_FLAGS} SELECT mrn, esrd, diabetes, chf, combo, probability_ip_hosp FROM flagged"

OUTCOME_STAYS = (f"WITH {_CANDIDATES} SELECT mrn, combo, was_hospitalized, drgkey, admitdt, msdrg, ms_drg "
                 "FROM candidates")

OUTCOME_STAYS_EXCLUDING = f"""WITH {_FLAGS},
stays AS (SELECT * FROM admissions WHERE NOT coalesce(rtrim(msdrg) IN ({_EXCLUDED}), false)
          AND admitdt >= TIMESTAMP '2016-05-01 00:00:00' AND admitdt < TIMESTAMP '2017-05-01 00:00:00'),
j AS (SELECT f.mrn, s.drgkey, s.admitdt, nullif(rtrim(s.msdrg), '') AS msdrg,
             CASE WHEN s.chsid IS NULL THEN 0 ELSE 1 END AS was_hospitalized
      FROM flagged f LEFT JOIN stays s ON f.mrn = s.chsid)
SELECT mrn, was_hospitalized, drgkey, admitdt, msdrg FROM (
  SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY admitdt DESC NULLS LAST, drgkey DESC NULLS LAST) AS rn
  FROM j) WHERE rn = 1"""

LAST_STAY_PER_PERSON = f"""WITH {_CANDIDATES},
kept AS (SELECT * FROM candidates WHERE NOT coalesce(rtrim(msdrg) IN ({_EXCLUDED}), false))
SELECT mrn, was_hospitalized, drgkey, admitdt, msdrg FROM (
  SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY admitdt DESC NULLS LAST, drgkey DESC NULLS LAST) AS rn
  FROM kept) WHERE rn = 1"""

EXCLUDED_STAYS = f"""WITH {_CANDIDATES}
SELECT mrn, esrd, diabetes, chf, combo, was_hospitalized, drgkey, admitdt, msdrg, ms_drg
FROM candidates WHERE coalesce(rtrim(msdrg) IN ({_EXCLUDED}), false)"""

COHORT_BUILD = f"WITH {_COHORT} SELECT * FROM cohort"

COHORT_SORTED = f"""WITH {_COHORT}
SELECT row_number() OVER (ORDER BY was_hospitalized NULLS FIRST, diabetes NULLS FIRST, esrd NULLS FIRST,
                                   chf NULLS FIRST, mrn NULLS FIRST) AS position,
       mrn, was_hospitalized, diabetes, esrd, chf
FROM cohort"""

COHORT_DEDUP = f"WITH {_FLAGS} SELECT mrn, count(*) AS n_rows FROM flagged GROUP BY mrn"

STRATIFIED_SPLIT_COUNTS = f"""WITH {_COHORT}
SELECT was_hospitalized, diabetes, esrd, chf, count(*) AS n,
       count(*) FILTER (WHERE portion = 'development') AS development,
       count(*) FILTER (WHERE portion = 'validation') AS validation
FROM cohort GROUP BY ALL"""

COHORT_CONDITION_MIX = f"""WITH {_COHORT}
SELECT combo, was_hospitalized, count(*) AS people,
       count(*) FILTER (WHERE portion = 'development') AS development,
       count(*) FILTER (WHERE portion = 'validation') AS validation
FROM cohort GROUP BY ALL"""

TOP100_BASELINE_PRECISION = f"""WITH {_COHORT},
top AS (SELECT * FROM cohort ORDER BY probability_ip_hosp DESC NULLS LAST, mrn LIMIT 100)
SELECT count(*) AS k_used, CAST(sum(was_hospitalized) AS BIGINT) AS detected,
       sum(was_hospitalized) / count(*) AS precision FROM top"""

ROLLING_COHORTS = f"""WITH months(snapshot_month, index_month, start_ts, end_ts) AS (VALUES
  ('201512', '201601', TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01'),
  ('201601', '201602', TIMESTAMP '2016-02-01', TIMESTAMP '2017-02-01'),
  ('201602', '201603', TIMESTAMP '2016-03-01', TIMESTAMP '2017-03-01'),
  ('201603', '201604', TIMESTAMP '2016-04-01', TIMESTAMP '2017-04-01'),
  ('201604', '201605', TIMESTAMP '2016-05-01', TIMESTAMP '2017-05-01'),
  ('201605', '201606', TIMESTAMP '2016-06-01', TIMESTAMP '2017-06-01')),
flags AS (
  SELECT m.index_month, m.start_ts, m.end_ts, s.chsid AS mrn,
         CASE WHEN rtrim(chronic_renal_failure_condition) IS NOT DISTINCT FROM 'NP'
               AND rtrim(dialysis_service) IS DISTINCT FROM '1' THEN 0 ELSE 1 END AS esrd,
         CASE WHEN rtrim(diabetes_condition) IS NOT DISTINCT FROM 'NP' THEN 0 ELSE 1 END AS diabetes,
         CASE WHEN rtrim(congestive_heart_failure_conditi) IS NOT DISTINCT FROM 'NP' THEN 0 ELSE 1 END AS chf
  FROM risk_snapshot s JOIN months m ON s.snapshot_month = m.snapshot_month
),
flagged AS (
  SELECT *, (CASE WHEN esrd = 1 THEN 'E' ELSE '_' END || CASE WHEN diabetes = 1 THEN 'D' ELSE '_' END
             || CASE WHEN chf = 1 THEN 'C' ELSE '_' END) AS combo
  FROM flags WHERE esrd = 1 OR diabetes = 1 OR chf = 1
),
candidates AS (
  SELECT f.index_month, f.mrn, f.combo, a.drgkey, a.admitdt, a.msdrg,
         CASE WHEN a.chsid IS NULL THEN 0 ELSE 1 END AS was_hospitalized,
         coalesce(rtrim(a.msdrg) IN ({_EXCLUDED}), false) AS excluded
  FROM flagged f LEFT JOIN admissions a
    ON f.mrn = a.chsid AND a.admitdt >= f.start_ts AND a.admitdt < f.end_ts
),
members AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY index_month, mrn
                                 ORDER BY admitdt DESC NULLS LAST, drgkey DESC NULLS LAST,
                                          combo DESC, was_hospitalized DESC) AS rn
    FROM candidates WHERE NOT excluded) WHERE rn = 1
),
counts AS (SELECT index_month, combo, count(*) AS people, CAST(sum(was_hospitalized) AS BIGINT) AS hospitalized
           FROM members GROUP BY ALL),
routed AS (SELECT index_month, combo, count(*) AS excluded_stays FROM candidates WHERE excluded GROUP BY ALL)
SELECT c.index_month, c.combo, c.people, c.hospitalized, coalesce(r.excluded_stays, 0) AS excluded_stays
FROM counts c LEFT JOIN routed r USING (index_month, combo)"""

COHORT_PUBLISH = f"WITH {_COHORT} SELECT substr(mrn, 1, 10) AS mrn, was_hospitalized, portion FROM cohort"

DEMOGRAPHIC_FEATURES = f"WITH {_FEATURES} {_FEATURE_COLS} f_agegender"
PHARMACY_FEATURES = f"WITH {_FEATURES} {_FEATURE_COLS} f_rx"
LAB_FEATURES = f"WITH {_FEATURES} {_FEATURE_COLS} f_lab"
DIAGNOSIS_FEATURES = f"WITH {_FEATURES} {_FEATURE_COLS} f_dx"
PROCEDURE_FEATURES = f"WITH {_FEATURES} {_FEATURE_COLS} f_px"
BMI_FEATURES = f"WITH {_FEATURES} {_FEATURE_COLS} f_bmi"
BP_FEATURES = f"WITH {_FEATURES} {_FEATURE_COLS} f_bp"
FEATURE_EXTRACT = f"WITH {_FEATURES} {_FEATURE_COLS} features"

DRUG_CODE_TRANSLATE = """
SELECT p.mrn, p.rxdate, p.ndc, coalesce(x.cui, nullif(rtrim(p.ndc), '')) AS drug_code,
       CASE WHEN x.cui IS NOT NULL THEN 1 ELSE 0 END AS mapped
FROM pharmacy p
LEFT JOIN (SELECT nullif(rtrim(ndc), '') AS k, nullif(rtrim(rxn_rxcui), '') AS cui FROM drug_crosswalk) x
  ON nullif(rtrim(p.ndc), '') = x.k"""

PERSON_SEQUENCE = f"""WITH {_TRAINING}
SELECT mrn, list(token ORDER BY feature_date, feature_type, feature_code NULLS FIRST) AS tokens,
       CAST(count(*) AS INTEGER) AS n
FROM tokens GROUP BY mrn"""

TOKEN_NGRAMS = f"""WITH {_TRAINING},
seqs AS (SELECT mrn, list(token ORDER BY feature_date, feature_type, feature_code NULLS FIRST) AS t
         FROM tokens GROUP BY mrn)
SELECT mrn, list_concat(t, flatten(list_transform(range(1, len(t) - 1),
         lambda i: [array_to_string(t[i:i+1], '_'), array_to_string(t[i:i+2], '_')]))) AS grams
FROM seqs"""

VOCABULARY_BUILD = f"WITH {_TRAINING} SELECT feature, idx FROM vocab"

PERSON_LABELS = f"WITH {_TRAINING} SELECT mrn, hospitalized, portion, baseline_risk FROM training"

TRAINING_SET_BUILD = f"WITH {_TRAINING} SELECT * FROM training"

SPLIT_STATS = f"""WITH {_TRAINING}
SELECT CASE WHEN portion = 'validation' THEN 'validation' ELSE 'development' END AS portion,
       count(*) AS n, CAST(sum(hospitalized) AS BIGINT) AS n_hosp
FROM training GROUP BY 1"""

STRATIFIED_HOLDOUT = f"""WITH {_TRAINING}
SELECT mrn, hospitalized,
       CASE WHEN row_number() OVER (PARTITION BY hospitalized ORDER BY {_uniform('0')}, mrn)
                 <= ceil(0.67 * count(*) OVER (PARTITION BY hospitalized)) THEN 'train' ELSE 'test' END AS split
FROM training"""

BASELINE_CONFUSION = f"""WITH {_TRAINING},
p AS (SELECT classifier, hospitalized AS y, CASE WHEN prediction >= 0.5 THEN 1 ELSE 0 END AS yhat FROM long_scores)
SELECT classifier, count(*) AS test_n,
       count(*) FILTER (WHERE y = 0 AND yhat = 0) AS true_neg,
       count(*) FILTER (WHERE y = 1 AND yhat = 0) AS false_neg,
       count(*) FILTER (WHERE y = 1 AND yhat = 1) AS true_pos,
       count(*) FILTER (WHERE y = 0 AND yhat = 1) AS false_pos,
       avg(CASE WHEN y = yhat THEN 1 ELSE 0 END) AS accuracy
FROM p GROUP BY classifier"""

PRECISION_AT_K = f"""WITH {_TRAINING}
SELECT classifier, count(*) AS k_used, CAST(sum(h) AS BIGINT) AS detected, sum(h) / count(*) AS precision
FROM (SELECT g.classifier, g.num_examined, l.hospitalized AS h FROM gains g
      JOIN long_scores l ON g.mrn = l.mrn AND g.classifier = l.classifier WHERE g.num_examined <= 100)
GROUP BY classifier"""

BASELINE_GAINS = f"WITH {_TRAINING} SELECT classifier, num_examined, num_detected, mrn FROM gains"

GAINS_HEAD = (f"WITH {_TRAINING} SELECT classifier, num_examined, num_detected FROM gains "
              "WHERE num_examined <= 300")

GAINS_PREVIEW = f"""WITH {_TRAINING}
SELECT CAST(row_number() OVER (ORDER BY classifier, num_examined) AS INTEGER) AS position,
       classifier, num_examined, num_detected
FROM gains ORDER BY classifier, num_examined LIMIT 20"""

SCORES_UNPIVOT = f"WITH {_TRAINING} SELECT mrn, hospitalized, classifier, prediction FROM long_scores"

SCORE_STANDARDIZE = f"""WITH {_TRAINING},
s AS (SELECT classifier, avg(prediction) AS m, stddev_pop(prediction) AS sd FROM long_scores
      WHERE prediction IS NOT NULL GROUP BY classifier)
SELECT l.mrn, l.classifier,
       CASE WHEN l.prediction IS NULL THEN NULL WHEN s.sd = 0 THEN 0.0 ELSE (l.prediction - s.m) / s.sd END AS z
FROM long_scores l LEFT JOIN s USING (classifier)"""

SCORE_MINMAX = f"""WITH {_TRAINING},
s AS (SELECT classifier, min(prediction) AS lo, max(prediction) AS hi FROM long_scores
      WHERE prediction IS NOT NULL GROUP BY classifier)
SELECT l.mrn, l.classifier,
       CASE WHEN l.prediction IS NULL THEN NULL WHEN s.hi = s.lo THEN 0.0
            ELSE (l.prediction - s.lo) / (s.hi - s.lo) END AS scaled
FROM long_scores l LEFT JOIN s USING (classifier)"""

SCORE_DESCRIBE = f"""WITH {_TRAINING}
SELECT classifier, count(prediction) AS count, avg(prediction) AS mean, stddev_samp(prediction) AS std,
       min(prediction) AS min, quantile_cont(prediction, 0.25) AS p25, quantile_cont(prediction, 0.5) AS p50,
       quantile_cont(prediction, 0.75) AS p75, max(prediction) AS max
FROM long_scores WHERE prediction IS NOT NULL GROUP BY classifier"""

RISK_DECILE_LIFT = f"""WITH {_TRAINING},
binned AS (
  SELECT classifier, hospitalized, prediction,
         ntile(10) OVER (PARTITION BY classifier ORDER BY prediction DESC NULLS LAST, mrn) AS decile
  FROM long_scores
),
per_bin AS (
  SELECT classifier, CAST(decile AS INTEGER) AS decile, count(*) AS people,
         CAST(sum(hospitalized) AS BIGINT) AS hospitalized, avg(hospitalized) AS rate,
         avg(prediction) AS mean_score, min(prediction) AS min_score, max(prediction) AS max_score
  FROM binned GROUP BY 1, 2
)
SELECT classifier, decile, people, hospitalized, rate,
       rate / (sum(hospitalized) OVER (PARTITION BY classifier) / sum(people) OVER (PARTITION BY classifier)) AS lift,
       mean_score, min_score, max_score
FROM per_bin"""

TOKEN_ADMISSION_RATES = f"""WITH {_TRAINING},
dev AS (SELECT mrn, hospitalized FROM training WHERE portion IS DISTINCT FROM 'validation'),
pairs AS (SELECT DISTINCT t.mrn, t.token FROM tokens t JOIN dev d ON t.mrn = d.mrn),
per_token AS (
  SELECT p.token AS feature, count(*) AS people, CAST(sum(d.hospitalized) AS BIGINT) AS hospitalized
  FROM pairs p JOIN dev d ON p.mrn = d.mrn GROUP BY p.token
)
SELECT feature, people, hospitalized, hospitalized / people AS rate,
       (hospitalized / people) / (SELECT avg(hospitalized) FROM dev) AS lift
FROM per_token"""

RANDOM_BASELINE = f"WITH {_TRAINING} SELECT mrn, {_uniform('890:1')} AS random FROM validation_wide"

SCORE_CSV_ROUNDTRIP = f"WITH {_TRAINING} SELECT mrn, hospitalized, portion, baseline_risk, perfect FROM validation_wide"

FEATURE_APPEND = FEATURE_EXTRACT

FEATURE_TYPE_SUMMARY = f"""WITH {_FEATURES}
SELECT feature_type, count(*) AS rows, count(DISTINCT mrn) AS people, count(DISTINCT feature_code) AS codes,
       count(*) FILTER (WHERE feature_code IS NULL) AS missing_codes
FROM features GROUP BY feature_type"""
