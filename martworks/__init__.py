"""martworks: operational shop tables to analytical marts, on Spark.

Load related tables with generated keys, defaults and integrity checks,
replicate them between stores from short YAML specs, build marts from SQL
files or DataFrames, and report on the ``sales_analysis`` mart.
"""

__version__ = "0.1.0"
