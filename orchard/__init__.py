"""orchard: tabular machine learning and recommendation jobs on Spark.

The package turns raw text tables (delimited files, sparse label lines,
rating and play-count feeds) into typed, deduplicated tables, profiles
them, builds feature vectors, fits and evaluates Spark ML models, and
serves recommendations. Every operator takes and returns DataFrames;
nothing creates its own SparkSession.

Layout
------
sources     reading and writing text, delimited and LIBSVM files; tables
functions   column expressions shared by the operators (cleaning, hashing)
operators   the building blocks: ingest, parse, profile, metrics, features,
            models, recommendation, approximate aggregates
plans       the end-to-end jobs, each a function of (spark, table_dir)
streaming   Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
