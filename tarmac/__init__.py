"""tarmac: a star-schema flight warehouse on Spark.

Raw flight files, airline and airport dictionaries, hourly weather and
time-zone polygons become conformed dimensions and an enriched fact table;
loads are idempotent, quality rules and profiles are DataFrames, and cube
queries run as joins, groupings, rollups and cubes.
"""

__version__ = "0.1.0"
