"""orderflow: an e-commerce order-event engine built on Spark.

Order events arrive as JSON broker records. They are decoded, typed and
landed in an append-only raw table (``streaming``), cleaned and enriched into
staging and enriched models, aggregated into daily revenue, status funnel and
product ranking marts (``operators``), checked by declarative data-quality
rules, and summarised by operational metrics. ``plans`` holds the runnable
jobs that read tables from a folder and compose those operators.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans the whole chain and the same code
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
