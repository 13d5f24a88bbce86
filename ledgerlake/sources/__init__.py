"""Readers and writers.

* ``tables``         Parquet tables of a data folder, sorted tables, keyed merges
* ``files``          CSV (including UTF-16 multi-line register files), single-file exports,
                     text report lines, file moves through the cluster's file system
* ``embedded_json``  records embedded as JSON objects in lines of text
* ``text_lists``     dictionaries from ranked name and city lists
* ``jdbc``           database tables over JDBC
"""
