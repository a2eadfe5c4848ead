"""Incrementally export and index a chunk archive's new triples without a full scan."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlift.operators.triples import TRIPLE_COLUMNS
from graphlift.plans.rdf_files import ChunkArchive
from graphlift.sources import ntriples
from graphlift.sources.compact import TRIPLES_PER_BUCKET, CompactGraph
from graphlift.storage import folders
from graphlift.storage.outputs import get_current_run, publish

# A compact graph is rebuilt with more buckets once its average triples per bucket exceeds this.
BUCKET_OVERFLOW_THRESHOLD = 4 * TRIPLES_PER_BUCKET

# Name prefix of the watermark file that records the last archive run included in a graph.
_WATERMARK_PREFIX = "_THROUGH-"


def export_additions(
    archive: ChunkArchive,
    base_name: str,
    output: str,
    after_run: int = 0,
    namespaces: Mapping[str, str] | None = None,
) -> int:
    """Write the triples added to a graph after ``after_run`` as N-Triples, for an incremental load.

    Returns the last run exported, to be passed as ``after_run`` to the next export.
    """
    with publish(archive.spark, output) as run_dir:
        ntriples.write(
            _read_additions(archive, base_name, after_run), run_dir, namespaces or {}
        )
    return archive.finished_run


def update_index(archive: ChunkArchive, base_name: str, output: str) -> CompactGraph:
    """Sync the indexed graph in ``output`` with the archive's completed runs.

    If the index was built from this archive, only new triples are encoded and appended, and an
    interrupted update is safe to retry. The index is fully rebuilt if it has a different source,
    if the archive was reset, or if its buckets exceed the overflow threshold.
    """
    spark = archive.spark
    read_since = partial(_read_additions, archive, base_name)
    source_id = f"{archive.identity} {base_name}"
    watermark_file = f"{_WATERMARK_PREFIX}{archive.finished_run:08d}"
    last_indexed_run = _get_last_indexed_run(spark, output, source_id)
    if archive.first_run <= last_indexed_run <= archive.finished_run:
        if last_indexed_run < archive.finished_run:
            CompactGraph.extend(read_since(last_indexed_run), output)
            folders.create_text(
                spark, f"{get_current_run(spark, output)}/{watermark_file}", source_id
            )
        graph = CompactGraph.open(spark, output)
        if graph.sorted_by["s_id"].count() <= BUCKET_OVERFLOW_THRESHOLD * graph.buckets:
            return graph
    with publish(spark, output) as run_dir:
        graph = CompactGraph.write(read_since(0), run_dir, indexed=True)
        folders.create_text(spark, f"{run_dir}/{watermark_file}", source_id)
    return graph


def _read_additions(archive: ChunkArchive, base_name: str, after_run: int) -> DataFrame:
    return (
        archive.additions(after_run)
        .filter(col("base_name") == base_name)
        .select(*TRIPLE_COLUMNS)
    )


def _get_last_indexed_run(spark: SparkSession, output: str, source_id: str) -> int:
    """Return the last run indexed from ``source_id``, or 0 if there is none."""
    try:
        run_dir = get_current_run(spark, output)
    except FileNotFoundError:
        return 0
    watermarks = [
        name
        for name in folders.list_names(spark, run_dir)
        if name.startswith(_WATERMARK_PREFIX)
    ]
    latest = max(
        (name for name in watermarks if name.removeprefix(_WATERMARK_PREFIX).isdigit()),
        default=None,
    )
    is_same_source = (
        latest is not None
        and folders.read_text(spark, f"{run_dir}/{latest}") == source_id
    )
    return int(latest.removeprefix(_WATERMARK_PREFIX)) if is_same_source else 0
