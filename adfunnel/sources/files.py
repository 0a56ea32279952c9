"""Small file-system helpers over the Hadoop FileSystem of the session (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a table that Spark can read (a data file or partition folder)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.isFile(p):
        return True
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


class Note:
    """One line of text in a file, replaced whole; a line that was not written to its end counts as absent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> str | None:
        fs, p = _fs_path(self.spark, self.path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return text[:-1] if text.endswith("\n") else None

    def save(self, text: str) -> None:
        fs, p = _fs_path(self.spark, self.path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(f"{text}\n".encode()))
        finally:
            out.close()


class Mark(Note):
    """A number kept in a file, such as the largest id that a table's writer has handed out."""

    def read(self) -> int | None:
        text = super().read()
        return int(text) if text else None

    def save(self, value: int | None) -> None:
        if value is not None:
            super().save(str(int(value)))

    def raise_to(self, value: int | None) -> None:
        """Save `value` unless a larger number is kept."""
        if value is not None:
            self.save(max(int(value), self.read() or 0))


def notes_folder(table_path: str) -> str:
    """Folder beside a table where its writers keep their notes; overwriting the table leaves it alone."""
    return f"{table_path.rstrip('/')}_notes"


def observed(observation, name: str, default=None):
    """A metric of a finished write's Observation; `default` when the write's plan carried no rows to observe.

    Spark can fold a plan over an empty local relation away, metrics node included.
    """
    from py4j.protocol import Py4JJavaError

    try:
        value = observation.get.get(name)
    except Py4JJavaError:
        return default
    return default if value is None else value
