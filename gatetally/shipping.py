"""Distribute this package to executors for tasks that run Python code."""

import io
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from gatetally.scratch import application_folder
from gatetally.sources.filesystem import FileSystem

_PACKAGE = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Skipped when running from a zip, which ``--py-files`` already ships."""
    sc = spark.sparkContext
    with _ship_lock:
        if _PACKAGE.is_dir() and sc.applicationId not in _shipped_app_ids:
            path = f"{application_folder(spark)}/{_PACKAGE.name}-tasks.zip"
            FileSystem(spark, path).write_bytes(path, _zip_package())
            sc.addPyFile(path)
            _shipped_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
