"""Product analytics for online-gaming data on Apache Spark.

The package turns raw player, session, wallet-event and experiment tables into
activity, monetisation, retention, funnel, segmentation and experiment metrics.
Every metric is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst plans it and the work is partitioned across the
cluster.

Layout:

* ``functions`` - column expressions shared by the metrics (text clean-up,
  exact decimal ratios, statistical tails).
* ``sources`` - reading the stored tables, parsing landed delimited text,
  relational-database I/O.
* ``operators`` - the metrics themselves, grouped by subject.
* ``plans`` - named jobs that read a folder of tables and run one metric, and
  jobs that write tables incrementally.
* ``streaming`` - continuously maintained metrics over feeds.
"""

__version__ = "0.1.0"
