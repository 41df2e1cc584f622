"""Supply-chain risk analytics on Spark.

From a supplier dimension and a table of supplier-material records, the library
scores every supplier on seven weighted risk factors, answers the analyst
queries built on those scores (country concentration, single-source materials,
compliance gaps, spend exposure), checks the inputs' integrity and writes
report-ready datasets. Every operator is a function from DataFrames to a
DataFrame, so the work runs on the cluster and Catalyst plans it.
"""

from supplyrisk.model import RiskModel, DEFAULT_MODEL

__all__ = ["RiskModel", "DEFAULT_MODEL"]
