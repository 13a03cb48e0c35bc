"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper that accepts Spark path strings: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether ``path`` exists."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file, as opposed to a directory or glob."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def is_mounted(self, path: str) -> bool:
        """Return whether ``path`` is on the local file system, as opposed to HDFS or an object store."""
        fs, _ = self._resolve(path)
        return fs.getUri().getScheme() == "file"

    def list_names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        fs, hadoop_path = self._resolve(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._resolve(target)[1]):
            raise OSError(f"cannot rename {source} to {target}")

    def discard(self, path: str) -> None:
        """Recursively delete a temporary path. Use only on paths that the caller created in this run."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        parent_dir, _, filename = path.rpartition("/")
        temp_path = f"{parent_dir}/_{filename}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path
