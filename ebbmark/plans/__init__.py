"""Ready-made queries, each a function of a session and a folder with one ``NAME.parquet`` per table.

The folder is only read. A query that writes does so in a warehouse of its own in the shared
scratch folder, and returns what it reads back from there.

Beside each module, ``*_sql.py`` states the same results as plain DuckDB SQL, without regard for
scale. The tests compare the two.
"""
