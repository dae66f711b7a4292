"""Job-posting analytics on Spark.

Raw job-board feed rows go in; typed staging, an observation history, the
current state of every posting, skill detection, two explainable scores and a
set of market and pipeline-health tables come out. Every operator is a lazy
DataFrame-to-DataFrame function, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
