"""Audit repair and returns records at scale with Spark DataFrames.

The package reads shop-floor extracts (process steps, the current step per
unit, operation codes, measurements) and returns-portal extracts (units,
serials, RMA events, repair-status changes), cleans their identifiers, links
the two systems through the unit key (serial number, RMA number), runs data
quality checks, and keeps the labelled findings between runs so that each run
can report what is new, cleared or reopened.

Layout:

* ``functions``  -- column expressions (identifier cleaning, time parsing).
* ``sources``    -- table contracts, typed extract readers, CSV reports and the
  case store that carries findings from one run to the next.
* ``operators``  -- reusable relational building blocks (null-safe joins,
  latest row per key, sampling, sketches, connected components).
* ``plans``      -- the audit itself: prepared tables, status lookups, checks,
  findings handling, the daily run and reports over its results.
* ``streaming``  -- Structured Streaming forms of the row-local checks and
  status lookups.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
