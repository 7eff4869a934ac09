"""Spark-native dataset ingestion and publication.

The library takes raw datasets into staging tables, applies a small declarative
column configuration (choose, filter, rename and cast columns, build points,
set the coordinate reference system) and writes checked final tables.  Around
that core it answers catalog questions (access levels, visibility, sharing
roll-ups, schedules, table names) and run-history questions.

Everything is built from lazy DataFrame and Column operations so Catalyst
plans the work and it runs on the executors.
"""

__version__ = "0.1.0"
