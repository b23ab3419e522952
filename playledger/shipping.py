"""Distribute this package to the executors so that their Python workers can import it."""

import io
import threading
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from playledger.sources.folders import (
    to_absolute_uri,
    create_scratch_folder,
    write_file,
)

_PACKAGE_DIR = Path(__file__).parent
_shipped_to = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, once per SparkContext.

    A package that is running from a zip file has already been shipped, so it is skipped.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{create_scratch_folder(spark, 'library')}/playledger-tasks.zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(to_absolute_uri(spark, path))
        _shipped_to.add(spark.sparkContext)
