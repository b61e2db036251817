"""Study parameters and the fixed code lists the study depends on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Stay group codes for pregnancy, childbirth and accidents: stays that case
# management cannot prevent, so they never count as an outcome (54 codes).
EXCLUDED_STAY_CODES: tuple[str, ...] = (
    "082", "083", "084", "085", "086", "087", "089", "131", "155", "183", "184",
    "266", "463", "464", "465", "492", "511", "533", "534", "536", "537", "562",
    "563", "604", "605", "765", "766", "767", "768", "774", "775", "776", "781",
    "782", "789", "792", "793", "794", "795", "857", "862", "863", "902", "903",
    "908", "923", "928", "933", "935", "955", "956", "957", "963", "965",
)

# Age bands in completed years, as (label, lowest age); each band runs up to
# the next band's lowest age minus one and the last one is open-ended.
AGE_BANDS: tuple[tuple[str, float], ...] = (
    ("00to04", 0), ("05to09", 5), ("10to14", 10), ("15to19", 15),
    ("20to29", 20), ("30to39", 30), ("40to49", 40), ("50to59", 50),
    ("60to64", 60), ("65to69", 65), ("70to74", 70), ("75to79", 75),
    ("80to84", 80), ("85+", 85),
)

# Body-mass-index classes by inclusive lower bound; values below the first
# bound are underweight.
BMI_CLASSES: tuple[tuple[str, float], ...] = (
    ("und", float("-inf")), ("nrm", 18.5), ("ovw", 25.0), ("ob1", 30.0),
    ("ob2", 35.0), ("ob3", 40.0), ("ob4", 45.0), ("ob5", 50.0), ("ob6", 55.0),
)

# Systolic pressure classes by inclusive lower bound.
SYSTOLIC_CLASSES: tuple[tuple[str, float], ...] = (
    ("norm", float("-inf")), ("elev", 120.0), ("high", 130.0),
)

# Diastolic pressure above which a reading is high whatever the systolic.
DIASTOLIC_HIGH_ABOVE = 80

# Condition letters of the combination code, in position order.
CONDITION_LETTERS: tuple[tuple[str, str], ...] = (("esrd", "E"), ("diabetes", "D"), ("chf", "C"))

# The fixed widths of the feature table's text columns.
FEATURE_TYPE_WIDTH = 9
FEATURE_CODE_WIDTH = 12
FEATURE_RESULT_WIDTH = 8
STAY_TEXT_WIDTH = 60
PERSON_KEY_WIDTH = 10

# Order in which the seven extracts are appended to the feature table.
FEATURE_TYPES: tuple[str, ...] = ("agegender", "rx", "lab", "dx", "px", "bmi", "bp")

# Scorer names used in every log and report.
MODEL_SCORERS: tuple[str, ...] = ("random_forest", "gaussian_nb", "rbf_svm")
LABEL_ONLY_MODELS: tuple[str, ...] = ("perceptron", "linear_svm")
BASELINE_SCORERS: tuple[str, ...] = ("baseline_risk", "perfect")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one study run; the defaults are the published design."""

    index_date: dt.date = dt.date(2016, 5, 1)
    lookback_months: int = 3
    horizon_months: int = 12
    development_rate: str = "0.8"
    split_seed: int = 890
    randy_seed: int = 7817
    excluded_codes: tuple[str, ...] = EXCLUDED_STAY_CODES
    strata: tuple[str, ...] = ("was_hospitalized", "diabetes", "esrd", "chf")
    holdout_test_rate: str = "0.33"
    holdout_seed: int = 0
    top_k: int = 100
    gains_head_k: int = 300
    forest_trees: int = 10
    forest_max_depth: int = 6
    svm_c: float = 1.0
    perceptron_max_iter: int = 1000
    perceptron_tol: float = 0.001
    rff_dimensions: int = 256
