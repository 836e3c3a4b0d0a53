"""evmart: an electric-vehicle registration warehouse built on Spark.

The package turns raw registration lines and saved county-income API
responses into a six-table star schema (five dimensions and one fact table),
validates the schema's key and value constraints before publishing, and
answers reports over the published tables.

Layout:

* ``sources``    readers for the raw inputs, with explicit schemas
* ``functions``  column expressions (padding, masking, parsing, key formats)
* ``operators``  reusable table operators (ordered keys, first row per key,
                 size-checked lookups, constraint checks, CSV export)
* ``plans``      the jobs: cleaning, warehouse build, reports, audits, exports
* ``streaming``  incremental variants over registration files as they arrive
* ``jobs``       one entry point per job, taking (spark, data folder, parameters)

Run ``python -m evmart --help`` for the command line.
"""
