"""tonality: a PySpark engine for classifying labelled conversation text at scale.

The work runs as DataFrame jobs: profile a corpus, normalise its text, make exact and
repeatable stratified splits, rebalance rare classes, tokenise, train small classifier
heads, score tables with stored models, and evaluate and compare the results.

Subpackages:

* ``functions``  - column builders (text cleaning, label maps, hashing, array maths).
* ``sources``    - reading and writing tables: corpora, CSV, weights, run logs, workspaces.
* ``operators``  - ``DataFrame -> DataFrame`` operators composed with ``df.transform``.
* ``plans``      - whole jobs bound to a folder of tables, taking ``(spark, root)``.
* ``streaming``  - Structured Streaming versions of the preparation, scoring and monitoring jobs.
"""

__version__ = "0.1.0"
