"""aerolog: air-quality feed analytics on Spark.

The library lands paged JSON feed responses in an append-only log, types the
records, keeps the newest version of every reading, checks data quality and
builds daily and latest marts plus dashboard queries, all as DataFrame plans.

Layout:

* ``functions`` -- column expressions (JSON field extraction, guarded casts,
  time parsing, record fingerprint, exact means).
* ``operators`` -- general table operators that take column names
  (latest version per key, nearest-rank percentile, checks, runs and gaps,
  banding, approximate sketches).
* ``sources`` -- page scans, the feed data source, database and CSV I/O.
* ``plans`` -- the air-quality models composed from the above.
* ``streaming`` -- Structured Streaming versions of landing and the marts.
"""

from aerolog.session import configure, get_session, work_dir

__all__ = ["configure", "get_session", "work_dir"]
