"""Column expressions shared by the operators; all run inside whole-stage codegen."""

from admitrisk.functions.bands import age_band, bmi_class, bp_class, range_bucket
from admitrisk.functions.dates import StudyWindows, age_years, study_windows
from admitrisk.functions.random import seeded_uniform
from admitrisk.functions.text import clean_text, cut, fixed_decimals, join_nonblank, whole_number_text
from admitrisk.functions.tokens import feature_token, token_ngrams

__all__ = [
    "StudyWindows", "age_band", "age_years", "bmi_class", "bp_class", "clean_text", "cut",
    "feature_token", "fixed_decimals", "join_nonblank", "range_bucket", "seeded_uniform",
    "study_windows", "token_ngrams", "whole_number_text",
]
