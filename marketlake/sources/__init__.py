"""DataFrame readers and writers for landing tables, vendor files, archives, listings and CSV.

Files are represented as (path, content) rows, whether they come from a directory tree or from a table.
"""
