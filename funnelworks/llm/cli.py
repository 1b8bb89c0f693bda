"""Filter, measure and store a text corpus. Each command reads the tables in --data and writes the new folder --out."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from funnelworks.llm import queries
from funnelworks.llm.merkle import Manifest
from funnelworks.llm.sharding import shuffle_into_shards, write_shards
from funnelworks.llm.token_files import write_token_files
from funnelworks.llm.vector_codes import ProductQuantizer, read_codes
from funnelworks.llm.warc import write_archives
from funnelworks.scratch import short_lived_scratch
from funnelworks.session import build_session, session_settings
from funnelworks.sizing import derive_partition_settings

REPORTS = {
    "token-counts": queries.token_counts,
    "token-digests": queries.bpe_round_trip,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "benchmark-leaks": queries.benchmark_leaks,
    "fingerprints": queries.fingerprints,
    "vector-codes": queries.vector_codes,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write what one operator finds, as Parquet with a row per document or embedding."""
    REPORTS[options.name](spark, options.data).write.parquet(options.out)


def shard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the documents in a seeded random order, as Parquet shards of equal row counts."""
    docs = queries.read_table(spark, options.data, "documents")
    write_shards(shuffle_into_shards(docs, options.shards, options.seed), options.out)


def tokenize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the documents' token ids as one compressed stream, in order of their ids."""
    write_token_files(
        queries.read_table(spark, options.data, "documents"),
        options.out,
        options.tokenizer,
        options.end,
    )


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the pages as WARC archives."""
    write_archives(
        queries.read_table(spark, options.data, "pages"),
        options.out,
        file_bytes=options.file_bytes,
    )


def compress(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the embeddings as codes of one byte per part, with the codebooks that decode them."""
    embeddings = queries.read_table(spark, options.data, "embeddings")
    if options.like:
        quantizer = ProductQuantizer.read(spark, options.like)
    else:
        quantizer = ProductQuantizer.fit(embeddings, options.parts, options.entries)
    quantizer.write_codes(embeddings, options.out)


def decompress(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the vectors that the codes stand for. Here --data is a folder that the command compress wrote."""
    read_codes(spark, options.data).drop("code").write.parquet(options.out)


def manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the documents' Merkle manifest, and print its root."""
    built = Manifest.build(queries.read_table(spark, options.data, "documents"))
    built.write(options.out)
    print(built.root)


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the manifest of a corpus that the documents have joined, without reading the others, and print its root."""
    added = queries.read_table(spark, options.data, "documents")
    removed = spark.read.parquet(options.removed) if options.removed else None
    newer = Manifest.read(spark, options.manifest).updated(added, removed)
    newer.write(options.out)
    print(newer.root)


def verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write for each document whether a stored manifest proves it to be under a root that you trust."""
    docs = queries.read_table(spark, options.data, "documents")
    Manifest.read(spark, options.manifest).verify(docs, options.root).write.parquet(
        options.out
    )


def changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the documents that were added, removed or changed since a stored manifest was made."""
    older = Manifest.read(spark, options.manifest)
    newer = Manifest.build(
        queries.read_table(spark, options.data, "documents"), older.arity
    )
    newer.changes_since(older).write.parquet(options.out)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = build_session()
    with session_settings(
        spark, derive_partition_settings(spark, [options.data])
    ), short_lived_scratch():
        options.run(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m funnelworks.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True)

    def add(run: Command) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "--data",
            required=True,
            help="folder that holds each table as <name>.parquet",
        )
        command.add_argument("--out", required=True, help="new folder for the result")
        command.set_defaults(run=run)
        return command

    add(report).add_argument("name", choices=REPORTS)
    command = add(shard)
    command.add_argument("--shards", type=int, default=queries.NUM_SHARDS)
    command.add_argument("--seed", type=int, default=0)
    command = add(tokenize)
    command.add_argument("--tokenizer", required=True, help="the tokenizer's JSON file")
    command.add_argument(
        "--end", type=int, required=True, help="the id that follows each document"
    )
    add(archive).add_argument(
        "--file-bytes",
        type=int,
        default=100_000_000,
        help="compressed size of a full file",
    )
    command = add(compress)
    command.add_argument("--parts", type=int, default=8)
    command.add_argument(
        "--entries", type=int, default=16, help="per codebook, at most 256"
    )
    command.add_argument(
        "--like",
        metavar="FOLDER",
        help="use the codebooks of an earlier run instead of fitting any",
    )
    add(decompress)
    add(manifest)
    add(changes).add_argument(
        "--manifest", required=True, help="the folder that the command manifest wrote"
    )
    command = add(update)
    command.add_argument(
        "--manifest", required=True, help="the folder that the command manifest wrote"
    )
    command.add_argument(
        "--removed",
        help="Parquet table with the doc_id of the documents that go or are replaced",
    )
    command = add(verify)
    command.add_argument(
        "--manifest", required=True, help="the folder that the command manifest wrote"
    )
    command.add_argument("--root", required=True, help="the root that it printed")
    return parser
