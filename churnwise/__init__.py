"""churnwise: subscriber churn analytics as Spark DataFrame jobs.

The package loads and validates subscriber extracts, reports churn and lost
revenue by segment, profiles data quality, engineers model features, prepares
balanced training sets, trains and compares classifiers, explains scores with
Shapley values and scores customers in batch or as a stream.

Layout:

* ``sources``   - declared schemas, readers and writers of the stored tables.
* ``functions`` - column expressions (exact rounding, feature rules, request parsing).
* ``operators`` - DataFrame -> DataFrame building blocks and fitted transformers.
* ``plans``     - whole jobs taking ``(spark, data_dir)``; one per report or table.
* ``streaming`` - the continuous scoring job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
