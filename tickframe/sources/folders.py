"""File system utilities and management of the shared folder for intermediate results."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickframe.errors import MissingInputError, OccupiedOutputError
from tickframe.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "tickframe.scratchScope"

# Matches entries created by completed or failed Spark writes, and by the ``partitions`` module.
_TABLE_FILES_GLOB = (
    "{part-*,_SUCCESS,_temporary,__magic*,.spark-staging-*,bucket=*,month=*,_buckets}"
)


def join_path(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, resolved the same way as in Spark readers."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return an absolute URI that ``pyarrow.fs`` resolves to the same location in every task."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, for readers that resolve paths against a different base."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` mentioning ``description`` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(
            f"Cannot find {description} at {path}. Run the job that writes it first."
        )


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)) > 0
    )


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List direct child names in a folder of bounded size, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    hadoop = spark._jvm.org.apache.hadoop.fs
    paths = hadoop.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path, hadoop.GlobFilter(pattern))
    )
    if len(paths) == 0:
        return []
    # Fetching one "{path,path}" string over Py4J is much faster than fetching thousands of objects.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    separator = "," + join_path(paths[0].getParent().toString(), "")
    return sorted(f",{listing[1:-1]}".split(separator)[1:])


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_safe_overwrite(
    spark: SparkSession, folder: str, allowed_glob: str = _TABLE_FILES_GLOB
) -> None:
    """Raise ``OccupiedOutputError`` if any entry in ``folder`` does not match ``allowed_glob``.

    Spark's overwrite mode deletes everything in the target, so this guards against mistyped paths.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        allowed_entries = file_system.listStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(allowed_glob)
        )
        if len(allowed_entries) < len(file_system.listStatus(hadoop_path)):
            raise OccupiedOutputError(
                f"Will not overwrite {folder}: it holds other files."
            )


def overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``folder`` has no unrelated files."""
    require_safe_overwrite(df.sparkSession, folder)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, overwriting any existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_file_atomically(
    file_system: FileSystem, folder: str, name: str, chunks: Iterable[str]
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}.writing"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            stream.writelines(chunk.encode() for chunk in chunks)
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{folder}/{name}")


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the text written by ``write_note``, or an empty string if the file is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder for intermediate data, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    parent = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_shared_folder(
        spark
    )
    folder = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block.

    This limits a pipeline's scratch storage to one step's intermediate tables at a time. Any data
    needed later must be written elsewhere before the block exits.
    """
    sc = spark.sparkContext
    folder = scratch_folder(spark, label)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
