"""Quote lake: turn REST/JSON currency-quote feeds into layered lake tables with Spark.

Subpackages:

* ``functions`` - column expressions (text to number, epoch to instant, pair names, JSON kinds).
* ``operators`` - reusable DataFrame transforms (header fill, ranking, merges, calendars, sketches).
* ``sources``   - response parsing, HTTP fetching, JSON folders and the lake table writer.
* ``plans``     - the named jobs: raw landing, bronze building, checks and reports.
* ``streaming`` - Structured Streaming versions of the landing and bronze jobs.
* ``cli``       - run one job from the command line (``python -m quotelake.cli --help``).
"""

__version__ = "0.1.0"
