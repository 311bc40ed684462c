"""strata: layered refinement of periodic statistical time series on Spark.

Raw landed files and API payloads become typed tables under named
data-quality rules, and typed tables become analytical answers. Every job is
a DataFrame or Spark SQL plan over tables given by path.
"""

__version__ = "0.1.0"
