"""gamelake: match-history analytics on Spark.

Landed match documents (nested JSON) are parsed with a fixed schema, reduced
to one chosen payload per match, and normalized into five flat tables
(``matches``, ``player_info``, ``champs``, ``items``, ``champ_stats``).
Reports and analytics are plain DataFrame functions over those tables, so
they run the same on stored tables, on freshly built frames, and inside
Structured Streaming micro-batches.

Layout:

* ``sources``   -- readers of landed inputs, catalogs and the table store
* ``functions`` -- column expressions (patch id, game mode, times, labels)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- the named jobs, each taking ``(spark, source_dir)``
* ``streaming`` -- Structured Streaming loads and running aggregates
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
