"""Where jobs put the tables they write when the caller names no location.

Intermediate and output tables go under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage that every
executor and the driver can reach. Each call gets a fresh sub-folder, so a
result that is read back lazily stays valid after the call returns.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When it is unset and Spark runs in local mode, a private folder is created
    and registered as the checkpoint folder; on a cluster an unset checkpoint
    folder is an error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagelake-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/pagelake/{name}-{uuid.uuid4().hex}"
