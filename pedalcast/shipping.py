"""Distribute this package to the executors so that their Python workers can import it."""

import io
import zipfile
from importlib import resources
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from pedalcast.runtime import new_scratch_folder
from pedalcast.sources.files import HadoopFolder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path, once per application."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            package_dir = new_scratch_folder(spark, "package")
            HadoopFolder(spark, package_dir).publish_bytes(
                "pedalcast-code.zip", _zip_package()
            )
            spark.sparkContext.addPyFile(f"{package_dir}/pedalcast-code.zip")
            _shipped_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("pedalcast", resources.files("pedalcast"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
