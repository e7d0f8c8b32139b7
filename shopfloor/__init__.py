"""shopfloor: grocery catalog, checkout, inventory and membership jobs on Spark.

The package runs a grocery shop's checkout as table-at-a-time Spark jobs.
Every typed answer of a shopper is a column, and every printed verdict is a
``status`` value, so one plan checks, bills and settles all orders at once.

Layout:

* ``sources``    -- readers with declared schemas and snapshot writers.
* ``functions``  -- column expressions: missing-value tokens, number parsing,
                    white-space stripping, UTC calendar helpers, bill layout.
* ``operators``  -- DataFrame -> DataFrame building blocks (catalog, checkout,
                    inventory, members, reports, sketches, graph clusters).
* ``plans``      -- whole queries and jobs that take table locations.
* ``streaming``  -- Structured Streaming versions of checkout and enrolment.
"""

__version__ = "0.1.0"
