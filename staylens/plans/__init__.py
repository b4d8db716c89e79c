"""Ready-to-run queries. Each takes a session and the raw table directory and returns a DataFrame.

A plan only selects the input tables and passes them to a report, job or model. Plans that write
output also take a ``target`` directory, which defaults to a new directory under the session's
shared scratch directory.
"""
