"""Named queries: whole jobs and reports, each a function of a session and a folder of input tables.

Queries that store something do so in a fresh lake in the run's working storage, and return what
they read back from it. The folder `sql/` restates the exact ones in plain SQL for the tests.
"""
