"""Scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import io
import re
import shutil
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from twoarm.sources.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).parent
_SESSION_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    shared_dir = tempfile.mkdtemp(prefix="twoarm-")
    atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the shared directory that lasts until the application ends."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused even after executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files immediately so loops don't accumulate them."""
    conf = df.sparkSession.conf
    with _SESSION_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # Spark reads this setting at DataFrame creation, so it only affects this DataFrame.
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_enabled_df)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    zip_name = f"{_PACKAGE_DIR.name}.zip"
    with _SESSION_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(f"/{zip_name}") for path in sc.listFiles
        ):
            path = f"{scratch_folder(spark, 'library')}/{zip_name}"
            fs = FileSystem(spark, path)
            fs.write_bytes(path, _zip_package())
            sc.addPyFile(fs.uri(path))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
