"""skewlearn: rare-class classification workflows on Spark DataFrames.

The package reads attribute-described delimited data (header files plus raw
text lines), decodes it into labeled numeric examples, profiles it, discretizes
features by entropy (MDLP), ranks them by mutual information (mRMR), rebalances
classes by reproducible under- and oversampling, trains trees and forests and
scores predictions with imbalance-aware metrics.

Every step is a DataFrame-in, DataFrame-out function that Spark plans and runs
on the cluster; only model-sized results (cut points, selected features,
per-class counts) ever reach the driver.
"""

__version__ = "0.1.0"
