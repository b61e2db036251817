"""Classifiers over per-person token vectors.

MLlib supplies Gaussian naive Bayes and the logistic curve used for calibration.  The random forest, the perceptron,
the linear and kernel SVMs and the linear discriminant are built here on the public ``pyspark.ml`` API.
"""

from admitrisk.models.classifiers import (
    gaussian_nb,
    label_column,
    score_model,
)
from admitrisk.models.forest import TokenForest

__all__ = [
     "TokenForest", "gaussian_nb", "label_column",
    "score_model",
]
