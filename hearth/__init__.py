"""hearth: Spark-native jobs that turn messy JSON listing feeds into trustworthy market tables.

Layers:

* ``hearth.functions``  - Column -> Column helpers (text, dates, arrays, derived values, measures).
* ``hearth.operators``  - DataFrame -> DataFrame operators (JSON flattening, rules, top-1 per key,
  group statistics joined back, connected components).
* ``hearth.sources``    - landing-folder scans, table loading and layer sinks.
* ``hearth.streaming``  - incremental, checkpointed versions of the ingestion and merge steps.
* ``hearth.plans``      - the listing pipeline (bronze, silver, gold) and its reports, each a
  function of ``(spark, tables_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
