"""Cohort-based hospitalisation risk study on Spark.

The package turns a monthly risk registry, hospital stays and dated clinical
event feeds into a labelled study cohort, sparse per-person token features,
MLlib classifiers and gains-style evaluations.  Every step is a DataFrame
operator so Catalyst plans it and the cluster runs it.

Layout:

* ``functions``  - column expressions (dates, bands, text, hashing, n-grams)
* ``sources``    - table reads, CSV / JDBC / Parquet sinks and sources
* ``operators``  - cohort, sampling, feature, encoding, ranking and metric operators
* ``models``     - MLlib classifiers plus the estimators MLlib lacks
* ``plans``      - end-to-end jobs composed from the operators
"""

from admitrisk.settings import StudyConfig

__all__ = ["StudyConfig"]
