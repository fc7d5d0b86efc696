"""dropline: dated extract-and-deliver jobs on Spark.

For a business date the library reads relational tables, nested documents and
fixed-width files, writes them as exactly sized delimited or JSON parts with
matching control records, and reconciles what was delivered against what was
read. Everything is expressed with DataFrame operators so Catalyst can prune,
push down and parallelise the work.

Subpackages:
  sources    readers: tables, JDBC, fixed-width lines, documents, delimited read-back, file listings
  functions  column expressions: dates and calendars, value rendering, crypto, masking, JSON
  operators  DataFrame -> DataFrame steps: row ordinals and parts, control records, reconciliation,
             transfer audits, key tables, archives, decryption
  sinks      writers: delimited and JSON parts, rerun-safe publishing, partitioned tables,
             compaction, file delivery, run log
  plans      end-to-end jobs and the named queries, each a function of (spark, data_dir)
  streaming  Structured Streaming jobs: consume-once inbox, live delivery audit, run status
"""

__version__ = "0.1.0"
