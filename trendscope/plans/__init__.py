"""Whole jobs: the seven score tables, their publication, cleaning and reports.

``report`` holds the scoring job itself.  ``scores``, ``steps``, ``reports`` and
``writing`` expose every job as a function of ``(spark, folder)`` over a folder of input
tables (see ``trendscope.sources.tables``).
"""
