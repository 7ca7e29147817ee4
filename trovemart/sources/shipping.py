"""Make this library importable in the executors' Python workers, whether or not it is installed there."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from trovemart.sources.filesystem import create_file
from trovemart.sources.scratch import new_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors via the shared folder, once per application."""
    context = spark.sparkContext
    with _shipping_lock:
        # A library imported from an archive was submitted with ``--py-files``, so the executors already have it.
        if context.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
        zip_path = f"{new_folder(spark, 'library')}.zip"
        create_file(spark, zip_path, zip_buffer.getvalue())
        context.addPyFile(zip_path)
        _shipped_app_ids.add(context.applicationId)
