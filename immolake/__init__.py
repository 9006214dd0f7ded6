"""immolake: property-listing ETL and market analytics on Spark.

The package turns stored web pages of two listing sites into raw listings,
conforms both sources to one typed clean schema, loads a star schema
incrementally and answers market questions over it.  Every step is a
DataFrame transformation, so Catalyst plans it and it scales with the data.

Layout:

* ``schemas`` / ``profiles``: declared schemas and per-site settings.
* ``functions``: column expressions (parsing, flags, relative dates) and the
  per-page HTML pass.
* ``operators``: conforming, validation, star loading, incremental delta,
  profiling, extraction, market analytics and enrichment.
* ``sources``: table, file and warehouse readers and writers.
* ``plans``: ready-to-run jobs that take a session and a folder of tables.
* ``streaming``: the same flows as file streams with checkpoints.
"""

__all__ = ["schemas", "profiles"]
