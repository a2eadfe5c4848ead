"""Output folders whose contents are replaced atomically on each run.

Every run writes to a new ``run-<number>`` under the output folder and is published with a marker
file on completion. Readers use the latest published run, so they never see a mix of two runs, a
failed run leaves the previous output intact, and a mistyped path overwrites nothing. All readers
in this library accept the output's root path and resolve the published run automatically.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from graphlift.storage import folders

# OUTPUT_MARKER identifies an output folder; RUN_MARKER marks one of its runs as complete.
OUTPUT_MARKER, RUN_MARKER = "_RUNS", "_PUBLISHED"
RUN_NAME = re.compile(r"run-([0-9]{6,})")


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the path for a new run, and publish the run if the block exits without error."""
    run_path = allocate_run_path(spark, output)
    yield run_path
    publish_run(spark, run_path)


def allocate_run_path(spark: SparkSession, output: str) -> str:
    """Return the path for a new run, which readers ignore until :func:`publish_run` is called."""
    folders.make_folder(spark, f"{output}/{OUTPUT_MARKER}")
    return _run_path(output, max(_list_run_numbers(spark, output), default=0) + 1)


def get_latest_run(spark: SparkSession, output: str) -> str:
    """Return the path of the most recently started run, published or not. It may not exist."""
    return _run_path(output, max(_list_run_numbers(spark, output), default=0))


def publish_run(spark: SparkSession, run_path: str) -> None:
    """Write the marker file that makes a run visible to readers of its output."""
    folders.create_text(spark, f"{run_path}/{RUN_MARKER}", "")


def is_published(spark: SparkSession, run_path: str) -> bool:
    """Return whether a run has been published."""
    return folders.exists(spark, f"{run_path}/{RUN_MARKER}")


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Resolve a path at or under an output to its published run. Return other paths unchanged."""
    folder = path.rstrip("/")
    while not folders.exists(spark, folder) and re.search(r"[^:/]/[^/]+$", folder):
        folder = folder.rpartition("/")[0]
    if folders.exists(spark, f"{folder}/{OUTPUT_MARKER}"):
        return resolve_read_path(
            spark, get_current_run(spark, folder) + path[len(folder) :]
        )
    return path


def get_current_run(spark: SparkSession, output: str) -> str:
    """Return the path of the latest published run."""
    return _run_path(output, _get_current_run_number(spark, output))


def list_superseded_runs(spark: SparkSession, output: str) -> list[str]:
    """List the paths of runs older than the current one, which a retention policy may delete."""
    current = _get_current_run_number(spark, output)
    return [
        _run_path(output, run_no)
        for run_no in _list_run_numbers(spark, output)
        if run_no < current
    ]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_current_run_number(spark: SparkSession, output: str) -> int:
    for run_no in reversed(_list_run_numbers(spark, output)):
        if is_published(spark, _run_path(output, run_no)):
            return run_no
    raise FileNotFoundError(f"nothing has been published in {output}")


def _list_run_numbers(spark: SparkSession, output: str) -> list[int]:
    matches = map(RUN_NAME.fullmatch, folders.list_names(spark, output))
    return sorted(int(match[1]) for match in matches if match)


def _run_path(output: str, run_no: int) -> str:
    return f"{output.rstrip('/')}/run-{run_no:06d}"
