"""Where jobs keep the tables they write.

Jobs write into the shared folder the cluster names in `spark.checkpoint.dir`
(the same folder Spark uses to cut lineage), so that every executor and a
restarted driver see the same files. Where that setting is absent, a session on a single
machine uses its warehouse folder, which becomes the checkpoint folder too; on a cluster it is an error.
Each input folder gets its own namespace, so jobs over different inputs never
overwrite each other's tables.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

NAMESPACE = "loansentry"
# Version of the layout of written tables and streaming state; a new layout gets
# new folders, so progress written in an older layout is never misread.
LAYOUT_VERSION = "layout-2"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming progress."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{NAMESPACE}-work"
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def input_slug(tables_dir: str) -> str:
    """A readable, collision-safe folder name for an input folder."""
    clean = tables_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", clean.rsplit("/", 1)[-1]) or "input"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def job_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder for the tables one job writes over one input folder."""
    return f"{shared_root(spark)}/{NAMESPACE}/{LAYOUT_VERSION}/{input_slug(tables_dir)}/{name}"
