"""Incremental ingestion of Turtle chunks and SQL dumps, processing each file exactly once.

New files are detected by name only. Each batch reads its files in splits, regardless of size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from graphlift.concurrency import run_concurrently
from graphlift.functions import sql_text
from graphlift.operators.rdf_files import chunk_base, chunks_of
from graphlift.operators.triples import TRIPLE_SCHEMA
from graphlift.sources import turtle_lines
from graphlift.sources.dumps import Dumps, from_files
from graphlift.sources.pieces import PIECE_BYTES, read_file_lines
from graphlift.storage.bucketed import BucketedSet
from graphlift.storage.scratch import materialize
from graphlift.storage.table_set import TableSet, TableSpec
from graphlift.streaming.runner import PROCESSED_FILES_SPECS, start_folder_stream
from graphlift.vocabulary import CHUNKED_GRAPHS


class MergedChunks(TableSet):
    """Stores triples from valid chunks in :attr:`graph` and lines from invalid ones in ``failed``.

    A batch appends only the triples that are new or have an earlier landing time than recorded.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        failed_schema = (
            "file_path string, line_no bigint, line_text string, first_bad_line bigint"
        )
        super().__init__(
            spark, folder, {"failed": TableSpec(failed_schema), **PROCESSED_FILES_SPECS}
        )
        quad_schema = f"graph_name string, {TRIPLE_SCHEMA}, first_landed timestamp_ntz"
        self.graph = BucketedSet(
            spark, f"{folder}/graph", quad_schema, buckets, least=["first_landed"]
        )

    def follow(
        self,
        input_folder: str,
        base_names: Sequence[str] = CHUNKED_GRAPHS,
        interval: str | None = None,
        piece_bytes: int = PIECE_BYTES,
        landing_times: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start a query that merges the chunks arriving under ``input_folder``.

        A file's landing time defaults to its modification time. If copying has lost those times,
        ``landing_times`` can supply ``landed_at``, keyed by ``file_path`` and optionally ``line_no``.
        """

        def merge_batch(files: DataFrame) -> None:
            lines = read_file_lines(chunks_of(files, base_names), piece_bytes)
            triples, parse_errors = turtle_lines.parse(lines)
            # Join landing times to the triples, which are read once; the lines are read three times.
            if landing_times is not None:
                join_keys = landing_times.drop("landed_at").columns
                triples = triples.drop("landed_at").join(
                    landing_times, join_keys, "left"
                )
            quads = triples.withColumns(
                {"graph_name": chunk_base(base_names), "first_landed": col("landed_at")}
            )
            failed_files = parse_errors.withColumnRenamed("line_no", "first_bad_line")
            run_concurrently(
                self.spark,
                lambda: self.graph.add(quads),
                lambda: self.append("failed", lines.join(failed_files, "file_path")),
            )

        return start_folder_stream(input_folder, self, merge_batch, interval)


class ConvertedDumps(TableSet):
    """Stores each dump's summary ``record``, ``good_lines`` and ``error_lines``.

    Both line tables are written as UTF-8 JSON Lines. Corrupt dumps go to the ``damaged`` table,
    where a large dump is split across several rows ordered by ``part``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        lines_spec = TableSpec(
            "file_path string, line_no bigint, sql_text string", file_format="json"
        )
        record_schema = """
            file_path string, charset string, damaged boolean,
            dropped_lines bigint, error_lines bigint, good_lines bigint
        """
        specs = {
            "record": TableSpec(record_schema),
            "good_lines": lines_spec,
            "error_lines": lines_spec,
            "damaged": TableSpec(
                "file_path string, charset string, part bigint, raw_bytes binary"
            ),
        }
        super().__init__(spark, folder, specs | PROCESSED_FILES_SPECS)

    def follow(
        self,
        input_folder: str,
        schema_name: str,
        interval: str | None = None,
        piece_bytes: int = PIECE_BYTES,
        charset: str | None = None,
    ) -> StreamingQuery:
        """Start a query that converts the dumps arriving under ``input_folder``.

        Lines with unbalanced quotes are left unchanged.
        """

        def convert_batch(files: DataFrame) -> None:
            self._add(from_files(files, charset, piece_bytes), schema_name)

        return start_folder_stream(input_folder, self, convert_batch, interval)

    def _add(self, dumps: Dumps, schema_name: str) -> None:
        line, route = col("line_text"), col("route")
        route_expr = (
            when(sql_text.is_directive(line), "dropped_lines")
            .when(sql_text.has_balanced_quotes(line), "good_lines")
            .otherwise("error_lines")
        )
        converted_sql = when(
            route == "good_lines", sql_text.to_postgres(line, schema_name)
        )
        routed = materialize(
            dumps.lines.withColumn("route", route_expr).select(
                "file_path",
                "line_no",
                route,
                converted_sql.otherwise(line).alias("sql_text"),
            )
        )
        routes = ["dropped_lines", "error_lines", "good_lines"]
        line_counts = routed.groupBy("file_path").pivot("route", routes).count()
        summary = dumps.files.join(line_counts, "file_path", "left")
        count_columns = {
            name: when(~col("damaged"), zeroifnull(name)) for name in routes
        }
        run_concurrently(
            self.spark,
            lambda: self.append("record", summary.withColumns(count_columns)),
            lambda: self.append("good_lines", routed.filter(route == "good_lines")),
            lambda: self.append("error_lines", routed.filter(route == "error_lines")),
            lambda: self.append("damaged", dumps.damaged_pieces),
        )
