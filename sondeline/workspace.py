"""Scratch storage shared by all executors, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from sondeline.session import is_local
from sondeline.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a new folder that lasts for the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="sondeline-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def unique_name(prefix: str) -> str:
    """Generate a unique name for a folder, namespace or database."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_table_name(name: str) -> str:
    """Return ``namespace.table`` with a unique suffix added to the namespace."""
    namespace, _, table = name.rpartition(".")
    return f"{unique_name(namespace)}.{table}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder and return its path."""
    folder = Folder(spark, get_shared_folder(spark)) / unique_name(prefix)
    folder.create()
    return folder.path


def staging_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[Folder]:
    """Return a context manager for a temporary staging folder inside the shared folder."""
    return Folder(spark, get_shared_folder(spark)).temporary(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def save_pass(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``materialize`` between iterations.

    A checkpoint keeps Spark's size estimate, which every join multiplies, until query planning
    stalls on numbers with millions of digits. Reading from Parquet resets it to the actual size.
    """
    path = f"{get_shared_folder(df.sparkSession)}/{unique_name('pass')}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
