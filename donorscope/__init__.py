"""donorscope: donor RFM segmentation and gift analytics on Apache Spark.

The package turns a constituent profile export, a trusted gift summary and raw
gift lines into corrected, scored and segmented donor tables, plus reports and
audits around them. Every job is a composition of Spark DataFrame operations:

* ``sources``   - declared schemas, Parquet and CSV readers/writers, key checks
* ``functions`` - column expressions (strict date parsing, recency, bins, labels)
* ``operators`` - reusable distributed operators (exact order statistics,
                  global ranks, current-gift de-duplication, upserts)
* ``plans``     - the jobs themselves (reconcile, score, segment, report, audit)
* ``streaming`` - Structured Streaming versions of the gift-intake jobs
"""

__version__ = "0.1.0"
