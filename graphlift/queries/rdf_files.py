"""Jobs that validate, repair and merge the exported RDF files in ``rdf_lines``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlift.operators import rdf_files
from graphlift.operators.triples import TRIPLE_COLUMNS
from graphlift.plans import rdf_files as jobs
from graphlift.plans.increments import export_additions, update_index
from graphlift.queries.datasets import NAMESPACES, table
from graphlift.storage.scratch import create_scratch_folder
from graphlift.vocabulary import INSTANCE_GRAPH

FIRST_RUN_AT = datetime(2025, 1, 16)


def _load_rdf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "rdf_lines", spread=True)


def _load_ntriples_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_rdf_lines(spark, data_dir).filter(col("file_path").endswith(".nt"))


def parse_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all N-Triples files into triples by line, writing malformed lines to a report."""
    return jobs.load_ntriples(
        _load_ntriples_lines(spark, data_dir), create_scratch_folder(spark)
    )


def repair_ntriples_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the N-Triples files with absolute IRIs and return each line's repair outcome."""
    return jobs.repair_ntriples(
        _load_ntriples_lines(spark, data_dir), create_scratch_folder(spark)
    )


def validate_rdf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid line count and the invalid lines for each Turtle and N-Triples file."""
    return rdf_files.validate(_load_rdf_lines(spark, data_dir))


def chunk_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing chunk numbers in each export."""
    return rdf_files.sequence_gaps(table(spark, data_dir, "rdf_lines"))


def merge_graph_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge instance chunks into one compact graph, with each triple's source chunk count."""
    return jobs.merge_chunks(
        _load_rdf_lines(spark, data_dir), INSTANCE_GRAPH, create_scratch_folder(spark)
    )


def merge_rdf_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Turtle and N-Triples instance chunks into one graph, with source formats per triple."""
    return jobs.merge_formats(
        _load_rdf_lines(spark, data_dir), INSTANCE_GRAPH, create_scratch_folder(spark)
    )


def resume_chunk_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert chunks in three runs (early January, the rest, a no-op) and return the final log."""
    lines = _load_rdf_lines(spark, data_dir)
    archive_folder = create_scratch_folder(spark)
    for cutoff in (FIRST_RUN_AT, None, None):
        jobs.ChunkArchive(spark, archive_folder).convert(lines, arrived_before=cutoff)
    return jobs.ChunkArchive(spark, archive_folder).read("record")


def export_chunk_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the instance chunks in two runs, exporting each run's new triples as N-Triples.

    Returns every triple with the ``run_no`` of the run that added it.
    """
    archive = jobs.ChunkArchive(spark, create_scratch_folder(spark))
    watermark = 0
    for cutoff in (FIRST_RUN_AT, None):
        archive.convert(_load_rdf_lines(spark, data_dir), [INSTANCE_GRAPH], cutoff)
        output = create_scratch_folder(spark)
        watermark = export_additions(
            archive, INSTANCE_GRAPH, output, watermark, NAMESPACES
        )
    return archive.additions().drop("base_name")


def index_chunks_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the early January instance chunks, append the rest and return the indexed triples."""
    archive = jobs.ChunkArchive(spark, create_scratch_folder(spark))
    output = create_scratch_folder(spark)
    for cutoff in (FIRST_RUN_AT, None):
        archive.convert(_load_rdf_lines(spark, data_dir), [INSTANCE_GRAPH], cutoff)
        index = update_index(archive, INSTANCE_GRAPH, output)
    return index.triples().select(*TRIPLE_COLUMNS)
