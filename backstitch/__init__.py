"""Reversible, validated bulk updates of customer and address tables on Spark.

The library turns an address feed into new customer addresses, repoints the
customers' default addresses, prunes superseded addresses and undoes either
change, with snapshots, checksums and reconciliation checks around each step.
Every step is a DataFrame-in, DataFrame-out function, so Catalyst plans the
whole job and the work spreads over the cluster.

Sub-packages:

* ``functions`` - column expressions (null tokens, id parsing, row text).
* ``operators`` - generic operators: first/last row per key, dense ids,
  running sums, SQL ``NOT IN``, digests, multiset comparison, table changes,
  validations and sketches.
* ``sources`` - feed CSV parsing, exports, run catalogs and publishing.
* ``plans`` - the end-to-end jobs: lookup, migration, rollback, prune,
  audits and runbooks.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
