"""Make this package importable in the executors' Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from hoplake.paths import StorePath
from hoplake.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        zip_path = (
            StorePath(spark, create_scratch_folder(spark, "code"))
            / "hoplake-source.zip"
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_app_ids.add(app_id)
