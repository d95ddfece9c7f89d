"""Build hospital cohorts, train mortality classifiers and audit them for group fairness on Spark.

``functions``  column expressions
``sources``    readers and writers for tables, incoming files and reports
``operators``  reusable DataFrame transformations
``models``     classifier training, scoring and comparison
``plans``      end-to-end batch jobs over a directory of tables
``streaming``  streaming jobs
"""
