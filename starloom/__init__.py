"""starloom: Spark-native cleaning, dimensional loading and OLAP for retail data.

The library turns a flat sales feed and a manufacturer worksheet into a star schema
(four dimensions and a sales fact), audits it, and answers cube queries over it; it also
cleans a dirty customer file and a film and TV title catalogue. Everything is expressed
as DataFrame and Column functions, so Catalyst plans each job and Spark runs it at scale.

Subpackages:

- ``functions``: Column expressions (parsing, text normalisation, calendar keys, amounts).
- ``operators``: DataFrame operators (surrogate keys, lookups, measures, checks, cleaning).
- ``sources``: readers and writers (CSV, workbooks, JDBC, the versioned warehouse).
- ``plans``: whole jobs over a folder of source tables, one function per report or load.
- ``streaming``: incremental versions of the feed jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
