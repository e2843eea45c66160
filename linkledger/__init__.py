"""Short-link traffic and money as Spark jobs.

Publishers shorten links; every admitted redirect hit becomes a click priced by
the visitor's country, and its gross is split between publisher, platform and
the publisher's referrer.  This package turns the raw request logs into clicks
and ledgers (batch and streaming), produces every report for all publishers and
links at once, and applies bulk changes (imports, edits, payouts, rate updates)
as jobs that read a snapshot plus a table of requests and write a new snapshot.

Layout:

* ``sources``   typed table loading, validation, sinks and the app log reader
* ``functions`` column-expression helpers (periods, JSON bodies, agents, IPs)
* ``operators`` the click pipeline and ledger operators
* ``plans``     reports, listings and bulk-change jobs
* ``streaming`` Structured Streaming versions of ingest, mentions and limits
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
