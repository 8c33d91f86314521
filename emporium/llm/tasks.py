"""Running this package's Python code in Spark tasks."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame

import emporium

ARCHIVE = "emporium.zip"


def _send_package(context: SparkContext) -> None:
    """Give the executors this package, which they need not have installed."""
    if any(sent.endswith("/" + ARCHIVE) for sent in context.listFiles):
        return
    home = Path(emporium.__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="emporium-package-"), ARCHIVE)
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(home.rglob("*.py")):
            archive.write(file, str(file.relative_to(home.parent)))
    context.addPyFile(path)


def map_batches(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """`rows.mapInArrow(task, schema)` on executors that may lack this package."""
    _send_package(rows.sparkSession.sparkContext)
    return rows.mapInArrow(task, schema)


def map_groups(rows: DataFrame, keys: list[str], task: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """`rows.groupBy(keys).applyInArrow(task, schema)` on executors that may lack this package."""
    _send_package(rows.sparkSession.sparkContext)
    return rows.groupBy(*keys).applyInArrow(task, schema)
