"""Supermarket receipt ingestion and spending analytics on PySpark.

The package is layered; each layer depends only on those listed before it:

* ``functions``: column expressions for amounts, dates, ticket JSON, labels and images.
* ``scaling``: skew-resistant joins, rankings, medians and connected components.
* ``sources``: tables, topics and image folders.
* ``operators``: DataFrame transformations, from parsing to reports.
* ``models``: adapters for hosted models, and models trained with Spark.
* ``jobs`` and ``streaming``: batch and streaming jobs that keep tables up to date.
* ``plans``: predefined pipelines that take a data folder and return a DataFrame.
"""
