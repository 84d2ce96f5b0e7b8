"""The named jobs, each a function of ``(spark, root)``; see :mod:`recordflow.plans.catalog`."""
