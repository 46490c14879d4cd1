"""postflow: stream analytics over short posts, word feeds and follower graphs on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators (``postflow.operators``),
column functions (``postflow.functions``), table and stream readers (``postflow.sources``),
ready-made jobs over a folder of parquet tables (``postflow.plans``) and checkpointed
Structured Streaming jobs (``postflow.streaming``).
"""

import sys as _sys

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _send_code_by_value() -> None:
    """Ship this package's Python functions (pandas UDF bodies, UDTFs, state functions) to the
    Python workers by value, so executors need no separate install of the package."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(_sys.modules[__name__])
    except Exception:  # an older cloudpickle: ship the package with --py-files instead
        pass


_send_code_by_value()
