"""ledgerlake: batch analytics jobs for registers, logs, readings and catalogues on Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms that compose with
``DataFrame.transform``, plus small runners that read the input tables from a
folder, run one job and return its result as a lazy DataFrame.

Layout:

* ``functions``  column expressions: tolerant number parsing, strict dates, seeded draws
* ``sources``    readers and writers: tables, CSV, embedded JSON, JDBC, text lists, sinks
* ``operators``  generic operators: top-k, distributed row numbering, checked joins,
                 profiles, NULL injection, sessions, sketches
* ``plans``      the domain jobs: housing, web logs, weather, library, purchases,
                 persons, word lists
* ``streaming``  Structured Streaming forms of the running reports
* ``jobs``       the runners by name; ``python -m ledgerlake`` runs one of them
"""

__version__ = "0.1.0"
