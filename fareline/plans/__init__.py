"""Jobs, each a function of a session and the feed folder.

- ``warehouse``: staging views, zone seed and dimension, facts and monthly marts.
- ``build``: the whole warehouse in dependency order, then its data tests.
- ``quality``: the declared data tests and quality questions over the raw feeds.
- ``analytics``: questions about trips, zones, routes and trip times.
- ``lake``: database loads, lake copies, warehouse tables and table layouts.
- ``people``: person-record loads appended with schema evolution or merged by id.

Each ``*_sql`` module beside them holds DuckDB statements stating what the
tests expect of its jobs.
"""
