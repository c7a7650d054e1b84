"""ledgerguard: data-integrity jobs for billing tables on Apache Spark.

The library audits existing data (dates out of order, duplicate values,
totals that disagree with their lines), judges incoming rows under
required, unique and state-transition rules, keeps derived totals current
as their lines change (in batch or with Structured Streaming), and turns
exported database catalogs into index, foreign-key and DDL reports.

Every operator is a plain function over DataFrames.  ``ledgerguard.plans``
binds them to the billing tables as ready-to-run jobs that take
``(spark, data_dir)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
