"""ebbflow: event and log analytics as plain Spark DataFrame jobs.

The package turns raw click-stream, access-log, CDN-log, sensor and word
feeds into typed tables and windowed, running or keyed results. Every job is a
function from DataFrames to a DataFrame, so the same code runs as a batch job
over a table and, where the job has a stream form, under Structured Streaming.

Layout:
    sources/    explicit table schemas and readers, line feeds, growing files
    functions/  column expressions shared by the jobs (tokens, strict times, JSON)
    operators/  reusable DataFrame operators (ordered prefixes, windows, ingest)
    streaming/  stream forms: watermarked windows, stateful processors, upserts
    sinks/      table, callback, key-value and topic sinks
    plans/      the ready-made jobs, each taking (spark, data_dir)
"""

import sys

from pyspark import cloudpickle

# Python functions shipped to executors (pandas batch functions, stateful
# processors) are serialised with their code, so executors need no installed
# copy of this package; ship it with --py-files or a wheel to skip this.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
