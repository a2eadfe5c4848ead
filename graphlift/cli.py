"""The batch jobs as commands. Paths may be on any file system that Spark can reach."""

import argparse
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from graphlift.functions.dump_values import ALL_NUMBERS, MONEY_NUMBERS, STRICT_NUMBERS
from graphlift.functions.sql_functions import register_functions
from graphlift.model import Database, Table
from graphlift.operators.catalog import open_database
from graphlift.operators.frames import create_local_df
from graphlift.operators.triples import TRIPLE_COLUMNS
from graphlift.operators.unique_keys import discover_keys
from graphlift.plans import (
    dumps,
    export,
    graphs,
    publication,
    rdf_files,
    restore,
    store,
)
from graphlift.plans.increments import export_additions, update_index
from graphlift.session import build_session
from graphlift.sources.compact import CompactGraph
from graphlift.sources.dumps import from_folder
from graphlift.sources.jdbc import JdbcSource, LiveDatabase
from graphlift.sources.pieces import read_lines
from graphlift.sources.quad_store import QuadStore
from graphlift.sources.tables import (
    CATALOG_TABLE,
    REPARTITION_TASKS_KEY,
    read_parquet,
    encode_table_name,
)
from graphlift.storage.outputs import publish
from graphlift.vocabulary import DEFAULT_BASE, INSTANCE_GRAPH, common_namespaces

PASSWORD_VARIABLE = "GRAPHLIFT_DB_PASSWORD"

_OUTPUTS_HELP = (
    "one folder for all graphs, or one each for ontology, instances and provenance"
)

Arguments = argparse.Namespace


def _open_source_database(
    spark: SparkSession, args: Arguments
) -> tuple[Database, DataFrame]:
    if args.jdbc_url:
        login = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
        options = {key: value for key, value in login.items() if value}
        live = LiveDatabase(spark, JdbcSource(args.jdbc_url, args.db, options))
        return live.snapshot(), live.catalog

    def read_table(name: str) -> DataFrame:
        return read_parquet(
            spark, f"{args.tables}/{encode_table_name(name)}", spread=True
        )

    catalog = read_table(args.catalog)
    return open_database(catalog, args.db, read_table), catalog


def _namespaces(args: Arguments) -> dict[str, str]:
    return common_namespaces() | dict(args.prefix)


def _graph_outputs(args: Arguments) -> export.GraphOutputs:
    if len(args.outputs) == 1:
        return export.GraphOutputs.below(*args.outputs)
    if len(args.outputs) != len(export.GraphOutputs._fields):
        raise SystemExit(f"expected {_OUTPUTS_HELP}")
    return export.GraphOutputs(*args.outputs)


def _write(rows: DataFrame, output: str) -> None:
    with publish(rows.sparkSession, output) as run:
        rows.write.parquet(run)


def _export_turtle(spark: SparkSession, args: Arguments) -> None:
    """Write a database's ontology, instance graph and provenance as Turtle."""
    outputs = _graph_outputs(args)
    source = _open_source_database(spark, args)
    layout = {"chunk_size": args.chunk_size, "base": args.base, "sparse": args.sparse}
    if args.fragment is None:
        export.export_turtle(*source, outputs, **layout)
    else:
        dangling = f"{outputs.instance.rstrip('/')}-dangling"
        export.export_fragment(*source, outputs, dangling, args.fragment, **layout)


def _export_ntriples(spark: SparkSession, args: Arguments) -> None:
    """Write a database's instance graph as N-Triples."""
    export.export_ntriples(
        _open_source_database(spark, args)[0],
        args.output,
        args.base,
        args.sparse,
        args.gzip,
    )


def _publish_dumps(spark: SparkSession, args: Arguments) -> None:
    """Publish the database in a folder of SQL Server dumps as Turtle and as compact graphs."""
    outputs = _graph_outputs(args)
    source = from_folder(spark, args.input, args.charset)
    layout = args.chunk_size, args.sparse, args.base
    publication.publish_dumps(
        source, args.db, outputs, *layout, args.rules or MONEY_NUMBERS
    )


def _restore_dumps(spark: SparkSession, args: Arguments) -> None:
    """Restore the database in a folder of SQL Server dumps as typed Parquet tables."""
    source = from_folder(spark, args.input, args.charset)
    rules = args.rules or STRICT_NUMBERS
    restore.restore_dumps(source, args.db, args.output, rules).groupBy(
        "status"
    ).count().show()


def _recover_catalog(spark: SparkSession, args: Arguments) -> None:
    """Write the catalog of columns and keys that a folder of SQL Server dumps defines."""
    dumps.recover_catalog(
        from_folder(spark, args.input, args.charset), args.db, args.output
    )


def _split_scripts(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a folder of SQL scripts as whole statements without comments."""
    dumps.split(from_folder(spark, args.input, args.charset), args.output)


def _discover_keys(spark: SparkSession, args: Arguments) -> None:
    """Write the minimal column sets that identify the rows of some Parquet tables."""
    tables = tuple(Table(path, read_parquet(spark, path)) for path in args.tables)
    _write(discover_keys(Database("files", tables), args.max_size), args.output)


def _convert_dumps(spark: SparkSession, args: Arguments) -> None:
    """Convert a folder of SQL Server dumps to PostgreSQL scripts."""
    convert = dumps.convert_light if args.light else dumps.convert
    convert(from_folder(spark, args.input, args.charset), args.output, args.schema_name)


def _transcode(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a folder of files in UTF-8."""
    dumps.transcode(from_folder(spark, args.input, args.charset), args.output)


def _repair_ntriples(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a folder of N-Triples files with absolute IRIs."""
    replacements = dict(args.replace) or rdf_files.LEGACY_PREFIXES
    rdf_files.repair_ntriples(read_lines(spark, args.input), args.output, replacements)


def _merge_chunks(spark: SparkSession, args: Arguments) -> None:
    """Merge numbered Turtle chunks into one compact graph."""
    rdf_files.merge_chunks(read_lines(spark, args.input), args.base_name, args.output)


def _convert_chunks(spark: SparkSession, args: Arguments) -> None:
    """Like merge-chunks, but keep an archive, and next time convert and index only new chunks."""
    archive = rdf_files.ChunkArchive(spark, args.archive)
    archive.convert_folder(args.input, [args.base_name])
    update_index(archive, args.base_name, args.output)


def _export_additions(spark: SparkSession, args: Arguments) -> None:
    """Write as N-Triples what an archive has gained since a run, and print its last run."""
    archive = rdf_files.ChunkArchive(spark, args.archive)
    print(
        export_additions(
            archive, args.base_name, args.output, args.after_run, _namespaces(args)
        )
    )


def _index_graphs(spark: SparkSession, args: Arguments) -> None:
    """Store a Parquet table of triples with their graph_name for lookups in every direction."""
    graphs.compact(
        read_parquet(spark, args.input).select("graph_name", *TRIPLE_COLUMNS),
        args.output,
    )


def _extend_graphs(spark: SparkSession, args: Arguments) -> None:
    """Add to indexed graphs those triples of a Parquet table that they lack."""
    CompactGraph.extend(
        read_parquet(spark, args.input).select("graph_name", *TRIPLE_COLUMNS),
        args.graphs,
    )


def _describe_members(spark: SparkSession, args: Arguments) -> None:
    """Write all that indexed graphs say about each entity of a class to a Parquet table."""
    stored = CompactGraph.open(spark, args.graphs)
    _write(graphs.describe_members(stored, args.class_iri), args.output)


def _look_up(spark: SparkSession, args: Arguments) -> None:
    """Write the triples of indexed graphs that leave or reach some entities to a Parquet table."""
    entities = create_local_df(spark, zip(args.entities), "entity string")
    _write(graphs.look_up(CompactGraph.open(spark, args.graphs), entities), args.output)


def _rebuild_mapped(spark: SparkSession, args: Arguments) -> None:
    """Map a Parquet table of triples to another ontology, store the result and check it."""
    triples = read_parquet(spark, args.input).select(*TRIPLE_COLUMNS)
    axioms = read_parquet(spark, args.axioms).select("s", "p", "o")
    graphs.rebuild_mapped(triples, axioms, args.output, _namespaces(args))


def _sync_store(spark: SparkSession, args: Arguments) -> None:
    """Load a database into the quad store, or commit what has changed since the last time."""
    database, _ = _open_source_database(spark, args)
    store.sync_database(QuadStore(spark, args.store), database, args.graph, args.sparse)


def _apply_calls(spark: SparkSession, args: Arguments) -> None:
    """Apply a Parquet table of insert and delete calls to the quad store."""
    store.apply_calls(
        QuadStore(spark, args.store), read_parquet(spark, args.input), args.batch_id
    )


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Erase one version of one graph from the quad store."""
    effects = store.roll_back(QuadStore(spark, args.store), args.graph, args.version)
    effects.groupBy("effect").count().show()


def _compact_log(spark: SparkSession, args: Arguments) -> None:
    """Fold away the quad store's history before a version."""
    store.compact_log(QuadStore(spark, args.store), args.horizon)


def _index_dictionary(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the quad store's dictionary into few sorted files with Bloom filters."""
    store.index_dictionary(QuadStore(spark, args.store))


def _query_store(spark: SparkSession, args: Arguments) -> None:
    """Write the result of a SQL query on the quad store's views and the term functions."""
    QuadStore(spark, args.store).create_views()
    register_functions(spark, _namespaces(args))
    _write(spark.sql(args.sql), args.output)


def _export_nquads(spark: SparkSession, args: Arguments) -> None:
    """Write the present state of the quad store as N-Quads."""
    store.export_nquads(QuadStore(spark, args.store), args.output, _namespaces(args))


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    parsers = tuple(argparse.ArgumentParser(add_help=False) for _ in range(6))
    source, base, sparse, charset, prefixes, numbers = parsers
    source.add_argument("--db", required=True, help="name of the database")
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument("--tables", help="folder with a <table>.parquet per table")
    origin.add_argument(
        "--jdbc-url", help=f"a running database; password in ${PASSWORD_VARIABLE}"
    )
    source.add_argument(
        "--catalog", default=CATALOG_TABLE, help="the table that holds the catalog"
    )
    source.add_argument("--user", help="user of the running database")
    base.add_argument("--base", default=DEFAULT_BASE, help="start of all minted IRIs")
    prefixes.add_argument(
        "--prefix", nargs=2, action="append", default=[], metavar=("NAME", "IRI")
    )
    sparse.add_argument(
        "--sparse", action="store_true", help="skip zero, false and empty cells"
    )
    charset.add_argument(
        "--charset", help="UTF-8, UTF-16LE or BE, or a code page; else detected"
    )
    numbers.add_argument(
        "--all-numbers",
        dest="rules",
        action="store_const",
        const=ALL_NUMBERS,
        help="take floats, money and decimals of any scale as numbers",
    )
    return parsers


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets ``job`` to the function that runs it."""
    parser = argparse.ArgumentParser(prog="graphlift", description=__doc__)
    parser.add_argument(
        "--spread", type=int, help="deal small Parquet tables over so many tasks"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *positionals: str, options: Sequence = ()) -> Callable:
        name = job.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=options
        )
        own.set_defaults(job=job)
        for positional in positionals:
            own.add_argument(positional)
        return own.add_argument

    source, base, sparse, charset, prefixes, numbers = _build_parent_parsers()
    argument = command(_export_turtle, options=[source, base, sparse])
    argument("outputs", nargs="+", help=_OUTPUTS_HELP)
    argument(
        "--chunk-size", type=int, help="write numbered files of at most so many triples"
    )
    argument("--fragment", type=int, help="start from so many rows per table")
    argument = command(_export_ntriples, "output", options=[source, base, sparse])
    argument("--gzip", action="store_true", help="compress the files")
    argument = command(_discover_keys, "output")
    argument("tables", nargs="+", help="paths of Parquet tables")
    argument("--max-size", type=int, help="leave out keys of more columns")

    argument = command(
        _publish_dumps, "input", options=[base, sparse, charset, numbers]
    )
    argument("outputs", nargs="+", help=_OUTPUTS_HELP)
    argument("--db", required=True, help="name of the database")
    argument(
        "--chunk-size",
        type=int,
        default=1_000_000,
        help="most triples in a Turtle file",
    )
    argument = command(_restore_dumps, "input", "output", options=[charset, numbers])
    argument("--db", required=True, help="name of the database")
    argument = command(_recover_catalog, "input", "output", options=[charset])
    argument("--db", required=True, help="name of the database")
    command(_split_scripts, "input", "output", options=[charset])
    argument = command(
        _convert_dumps, "input", "output", "schema_name", options=[charset]
    )
    argument(
        "--light", action="store_true", help="use only the rules for data-only dumps"
    )
    command(_transcode, "input", "output", options=[charset])

    argument = command(_repair_ntriples, "input", "output")
    argument(
        "--replace", nargs=2, action="append", default=[], metavar=("START", "IRI")
    )
    command(_merge_chunks, "input", "output", "base_name")
    command(_convert_chunks, "input", "archive", "output", "base_name")
    argument = command(
        _export_additions, "archive", "output", "base_name", options=[prefixes]
    )
    argument("--after-run", type=int, default=0, help="what the last export printed")
    command(_index_graphs, "input", "output")
    command(_extend_graphs, "input", "graphs")
    command(_describe_members, "graphs", "class_iri", "output")
    command(_look_up, "graphs", "output")(
        "entities", nargs="+", help="IRIs as they are stored"
    )
    command(_rebuild_mapped, "input", "axioms", "output", options=[prefixes])

    argument = command(_sync_store, "store", options=[source, sparse])
    argument("--graph", default=INSTANCE_GRAPH)
    command(_apply_calls, "store", "input", "batch_id")
    argument = command(_roll_back, "store", "graph")
    argument("version", type=int)
    argument = command(_compact_log, "store")
    argument("horizon", type=int)
    command(_index_dictionary, "store")
    command(_query_store, "store", "sql", "output", options=[prefixes])
    command(_export_nquads, "store", "output", options=[prefixes])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    settings = {REPARTITION_TASKS_KEY: str(args.spread)} if args.spread else {}
    args.job(build_session(settings=settings), args)
