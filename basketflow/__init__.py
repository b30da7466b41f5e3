"""basketflow: next-purchase recommendations as Spark DataFrame jobs.

From an online shop's order feed and an item-to-next-item model, the package finds
each customer's latest valid basket, expands it into candidate products, weighs the
candidates by how much evidence supports them, keeps the best per customer and
publishes the ranked lists to files or a serving table.

Layout:

* ``functions``  column expressions (time windows, weights, id parsing, list text)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``sources``    table loading, the candidate history store, list files, JDBC
* ``plans``      end-to-end jobs composed from the operators
* ``streaming``  Structured Streaming forms of the nightly jobs
"""

from basketflow.config import RecommendConfig, DEFAULTS

__all__ = ["RecommendConfig", "DEFAULTS"]
