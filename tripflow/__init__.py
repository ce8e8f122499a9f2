"""Ingest, partition and analyse monthly trip record files with Apache Spark.

- ``functions``: column expressions for type coercion, monetary amounts, time ranges and CSV fields
- ``sources``: readers for Parquet, CSV and potentially malformed monthly deliveries
- ``tables``: the data lake, monthly tables, catalog tables and relational databases
- ``operators``: DataFrame-to-DataFrame analytics
- ``plans``: end-to-end jobs that a scheduler calls
- ``streaming``: jobs that process files incrementally as they arrive
- ``queries``: predefined reports over a directory of trip tables
- ``llm`` (optional): operators that prepare text corpora for training
- ``cli`` and ``commands``: the command-line interface, ``python -m tripflow COMMAND``
"""

__version__ = "0.1.0"
