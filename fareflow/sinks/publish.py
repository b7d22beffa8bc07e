"""Put finished output in its place, so that readers never see a half-written result.

Output is written to a hidden folder first and then moved. Spark's readers skip names that begin with an
underscore. Nothing is deleted: output that is replaced moves to ``_earlier/<run>`` in the same folder,
where it can be cleared by age. All steps go through Hadoop's file systems, so they work wherever Spark writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), spark._jvm.org.apache.hadoop.fs.Path


def _visible(files, folder) -> list[str]:
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(name for name in names if name[0] not in "_.")


def visible_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` that readers see; none if it does not exist."""
    files, at = _open(spark, path)
    return _visible(files, at(path))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file, such as the totals of a run. It takes no Spark job."""
    files, at = _open(spark, path)
    out = files.create(at(path), False)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The text of a small file that ``write_note`` wrote."""
    files, at = _open(spark, path)
    size = files.getFileStatus(at(path)).getLen()
    source = files.open(at(path))
    try:
        return bytes(source.readNBytes(size)).decode()
    finally:
        source.close()


def _move(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Replace what stands at ``path`` by what ``write`` puts into the folder it is given.

    Readers keep the old output until the new one is complete. Returns where the old output went, or None
    if there was none. If moving fails, what had been moved goes back.
    """
    files, at = _open(spark, path)
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    staged, earlier = f"{path}/_staged-{run}", f"{path}/_earlier/{run}"
    write(staged)
    old = _visible(files, at(path))
    if old:
        files.mkdirs(at(earlier))
    moved: list[tuple[str, str]] = []
    try:
        for source, target, names in ((path, earlier, old), (staged, path, _visible(files, at(staged)))):
            for name in names:
                _move(files, at(f"{source}/{name}"), at(f"{target}/{name}"))
                moved.append((f"{source}/{name}", f"{target}/{name}"))
    except Exception:
        for source, target in reversed(moved):
            _move(files, at(target), at(source))
        raise
    files.delete(at(staged), True)  # made by this run; only Spark's success marker is left in it
    return earlier if old else None


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` as the Parquet table at ``path``, in place of any earlier one."""
    replace_output(rows.sparkSession, path, lambda staged: rows.write.partitionBy(*partition_by).parquet(staged))


def publish_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Write the new folder ``path`` as a whole, or leave it as it is if an earlier attempt has finished it.

    ``write`` fills the folder it is given. Returns whether this attempt was the one to finish.
    """
    files, at = _open(spark, path)
    if files.exists(at(path)):
        return False
    parent, name = path.rsplit("/", 1)
    staged = f"{parent}/_staged-{name}-{uuid.uuid4().hex[:8]}"
    write(staged)
    _move(files, at(staged), at(path))
    return True


def publish_parts(spark: SparkSession, staged: str, output: str, name: str) -> None:
    """Move the single file in each subfolder ``<key>=<value>`` of ``staged`` to ``<output>/<value>/<name>``.

    A file that is there already was put there by an earlier attempt at the same rows and stays.
    """
    files, at = _open(spark, staged)
    for folder in _visible(files, at(staged)):
        target = f"{output}/{folder.split('=', 1)[1]}"
        files.mkdirs(at(target))
        for part in _visible(files, at(f"{staged}/{folder}")):
            if not files.exists(at(f"{target}/{name}")):
                _move(files, at(f"{staged}/{folder}/{part}"), at(f"{target}/{name}"))
