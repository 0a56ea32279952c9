"""adfunnel: hourly funnel analytics for job-advert tracking events on Apache Spark.

Events (clicks, conversions, qualified and unqualified applications) arrive as JSON
messages, are stored in a raw table keyed by (event_date, ts, job_id), and are rolled
up into an hourly funnel report per job, publisher, campaign and group, labelled with
the company that owns the job.  Every step is a DataFrame transformation or a Spark
write; nothing runs row by row in Python.

Subpackages:
  functions  column expressions (time parsing, bid parsing, null-safe keys)
  operators  DataFrame -> DataFrame transforms (parsing, keyed state, funnel, audits)
  sources    readers and writers (raw table, report table, CSV, JDBC, messages)
  plans      end-to-end jobs (hourly report, refreshes, rebuild) and folder jobs
  streaming  Structured Streaming ingest and the streaming funnel
"""

__version__ = "0.1.0"
