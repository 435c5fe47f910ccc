"""Sales datamart on Spark.

Merges two differently shaped sales systems -- a transaction-grain film
rental shop and a header/line music store -- into one star schema, reports on
it (rankings, cross-tabs with margins, headline figures) and reconciles the
mart against its sources.  Every step is a DataFrame plan, so the same code
runs on a laptop and on a cluster.

Layout:

* ``sources``   -- declared source schemas, strict readers, mart sinks
* ``functions`` -- column expressions (exact rounding, calendar, formatting)
* ``operators`` -- reusable DataFrame operators (dedup, key chains, ranking)
* ``plans``     -- staging, mart, report, reconciliation and quality plans
* ``streaming`` -- Structured Streaming versions of the staging plans
* ``queries``   -- one ``(spark, root)`` function per named query
"""

__version__ = "0.1.0"
