"""ormeau: batch and streaming analytics jobs for film ratings, tree inventories,
plain text and clock readings, written as lazy Spark DataFrame plans.

Every job is a function of DataFrames (or of a SparkSession and a data folder)
that returns a DataFrame; nothing is collected to the driver.  Column helpers
live in ``ormeau.functions``, readers and writers in ``ormeau.sources``,
reusable relational steps in ``ormeau.operators``, the jobs themselves in
``ormeau.plans`` and their incremental forms in ``ormeau.streaming``.
"""

__version__ = "0.3.0"
