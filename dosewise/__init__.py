"""dosewise: opioid claims analytics on Spark.

Raw pharmacy and medical claim lines are parsed per load year, opioid fills are
converted to morphine milligram equivalents (MME), per-patient dose and prescriber
look-back features are computed, patients are labeled from listed diagnosis codes,
cohorts are profiled and sampled, and risk classifiers are trained and compared.

Every step is a DataFrame -> DataFrame function; jobs in ``dosewise.plans`` chain
them and store their tables.
"""

__version__ = "0.1.0"
