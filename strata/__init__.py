"""strata: a Spark-native warehouse for raw CRM and ERP extracts.

Raw extracts land in a bronze layer, are cleaned and conformed into silver
tables, and are published as a gold star schema (two dimensions and a sales
fact).  Profiling queries and data tests run as distributed Spark jobs over
the same tables.

Subpackages:

* ``strata.functions`` -- column expressions (trimming, code tables, date and
  integer parsing, measure repair).
* ``strata.operators`` -- reusable DataFrame operators (top-1 per key, version
  history repair, gap-free surrogate keys, null-aware anti joins, checks).
* ``strata.sources`` -- declared raw schemas, table and CSV readers, layered
  table storage.
* ``strata.plans`` -- the warehouse itself: silver and gold models, data tests,
  profiling and reporting queries, the refresh workflow and batch merges.
* ``strata.streaming`` -- Structured Streaming versions of the sales jobs.
"""

__version__ = "0.1.0"
