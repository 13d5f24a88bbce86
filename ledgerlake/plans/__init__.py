"""Domain jobs: each module binds the generic operators to one data set's columns.

* ``housing``       typing and cleaning of the building register and its reports
* ``housing_jobs``  the register jobs that write tables: load, quarantine, upsert, sorted
                    table, CSV round trip, summary tables, the daily run, JDBC round trip
* ``housing_updates``  the six summary tables kept current as deliveries arrive
* ``nearby_houses``    buildings under several ids within 50 metres of each other
* ``synthetic_houses`` an invented register that resembles the real one
* ``clients``          distinct clients of any span of days from daily sketches
* ``error_paths``      pages and redirects that lead visitors to missing or failing pages
* ``weather_shifts``   the day on which a station's temperature level changed most
* ``weblogs``       access-log reports, validation, day-partitioned load, sessions, sketches,
                    late arrivals and a log generator
* ``weather``       station readings: date parsing, gap filling, reports, anomalies, trends
* ``library``       authors joined to books and the catalogue reports
* ``purchases``     purchase records embedded in text files and the purchase report
* ``persons``       name and city dictionaries, synthetic persons, NULL planting, exports
* ``reports``       the traffic, weather and library reports together
* ``words``         keeping long words and upper-casing them

Every module has ``run_*`` functions taking (spark, tables_dir) and DuckDB SQL
constants stating the same results, used by the tests.
"""
