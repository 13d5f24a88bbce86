"""Generic DataFrame operators used by the domain jobs.

* ``cleaning``  typing text columns, completeness, dates, year filters, group means and imputation
* ``joins``     joining a per-key summary to facts, broadcast only below a checked size
* ``ranking``   top-k, dense row numbering and running maxima as distributed prefix scans
* ``latest``    the latest row per key by an explicit order, with partial aggregation
* ``quality``   one-pass load profiles and NULL-rate audits
* ``nulls``     repeatable NULL planting, independent or capped per block of rows
* ``sessions``  gap-based sessions that stay parallel for very busy keys
* ``sketches``  approximate distinct counts, quantiles and heavy hitters in bounded memory
"""
