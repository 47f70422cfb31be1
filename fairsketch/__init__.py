"""Group-fair k-means clustering and stream frequency estimation on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``    turn raw point files and received item lines into typed rows;
* ``functions``  column expressions shared by the jobs (parsing, distances, hashes);
* ``operators``  clustering, fair clustering, exact frequencies and sketches;
* ``plans``      whole queries over a directory of tables, with their defaults;
* ``streaming``  Structured Streaming jobs that keep counts and sketches as state.
"""

__version__ = "0.1.0"
