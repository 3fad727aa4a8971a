"""Make the package importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from ordermart.sources.files import Folder
from ordermart.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        archive_name = f"{_PACKAGE_DIR.name}-modules.zip"
        folder.write_bytes(archive_name, buffer.getvalue())
        sc.addPyFile(folder.child(archive_name))
        _shipped_app_ids.add(sc.applicationId)
