"""Helpers for small files and directories on any Hadoop file system Spark is configured for."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str = "Input") -> None:
    """Raise FileNotFoundError unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an escaped URI in the format used by `DataFrame.inputFiles`."""
    filesystem, hadoop_path = locate(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern."""
    filesystem, hadoop_path = locate(spark, f"{literal_glob(folder)}/{pattern}")
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file at or under the path, without a full listing."""
    filesystem, hadoop_path = locate(spark, path)
    depth = filesystem.makeQualified(hadoop_path).toString().count("/")
    files = filesystem.listFiles(hadoop_path, True)
    while files.hasNext():
        parts = files.next().getPath().toString().split("/")
        if not any(part.startswith(("_", ".")) for part in parts[depth + 1 :]):
            return parts[-1]
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent directory."""
    write_chunks(spark, path, [text.encode()])


def write_chunks(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write a file of any size in chunks, creating its parent directory."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to a path that does not exist yet, creating its parent."""
    filesystem, target = locate(spark, new_path)
    filesystem.mkdirs(filesystem.makeQualified(target).getParent())
    if filesystem.exists(target) or not filesystem.rename(
        locate(spark, path)[1], target
    ):
        raise OSError(f"Could not move {path} to {new_path}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only for directories created by this run."""
    filesystem, hadoop_path = locate(spark, own_folder)
    filesystem.delete(hadoop_path, True)


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
