"""Small-file utilities built on the Hadoop FileSystem API, to support any URI Spark can read."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfcast.errors import MissingInputError


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def require_path(spark: SparkSession, location: str, what: str) -> None:
    """Raise ``MissingInputError`` if ``location`` does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"there is no {what} at {location}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted when Spark exits."""
    location = join_path(parent, f"{prefix}-{uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary folder in ``parent`` and delete it when the context exits."""
    location = make_temporary_folder(spark, parent, prefix)
    try:
        yield location
    finally:
        file_system, path = _get_filesystem_and_path(spark, location)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def move_contents(
    spark: SparkSession, folder: str, target: str, prefix: str = ""
) -> None:
    """Move a committed write's data files into ``target``, prepending ``prefix`` to their names.

    Existing files in ``target`` are not overwritten. Retrying an interrupted call resumes the move.
    """
    make_folder(spark, target)
    file_system, path = _get_filesystem_and_path(spark, folder)
    for name in sorted(
        status.getPath().getName() for status in file_system.listStatus(path)
    ):
        if not name.startswith("_"):
            source = join_path(folder, name)
            destination = join_path(target, prefix + name)
            if not file_system.rename(
                _get_filesystem_and_path(spark, source)[1],
                _get_filesystem_and_path(spark, destination)[1],
            ):
                raise OSError(f"{source} could not be moved to {destination}")


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the path, size and modification time of all files at ``location`` without opening them."""
    require_path(spark, location, "file or folder")
    listing = spark.read.format("binaryFile").load(location)
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return listing.selectExpr(f"concat_ws('-', count(*), hex({digest_expr}))").first()[
        0
    ]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, content: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
