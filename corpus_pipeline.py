"""Prepare an LLM training corpus: filter toxic text, remove exact and near duplicates, decontaminate, and tokenize.

Each stage takes `(spark, docs, sf_dir)`, processes all rows of `docs`, and reads only training or reference data from
`sf_dir`. Filter stages return the retained rows with every input column unchanged, regardless of column names or
nulls. In every stage, null text is treated as empty, long text is never truncated, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from funnelworks.llm.contamination import drop_contaminated
from funnelworks.llm.exact_copies import drop_exact_duplicates
from funnelworks.llm.minhash import MinHash
from funnelworks.llm.near_copies import drop_near_duplicates
from funnelworks.llm.queries import (
    THRESHOLD,
    encode_with_digests,
    read_table,
    fit_toxicity_scorer,
)
from funnelworks.scratch import get_checkpoint_dir, short_lived_scratch
from funnelworks.session import build_session
from funnelworks.sources.folders import Folder, TemporaryFolder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the grammar-based toxicity scorer on the labelled documents in `sf_dir` and drop the rows it flags.

    Rows are scored on text alone: empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return fit_toxicity_scorer(spark, sf_dir).drop_toxic(docs, THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the row with the smallest id.

    Empty texts are duplicates of each other. Null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts linked by at least 80% five-word shingle overlap, keeping the smallest id in each cluster.

    Texts with no words are always kept. Otherwise, null ids sort last and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in `sf_dir`.

    Rows are checked on text alone: empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ids, token count, and digests of the ids and the decoded text.

    Returns one row per input row, including duplicates and null ids. Empty text has no tokens. Other columns are dropped.
    """
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to the shared checkpoint directory, read back, and deleted once the next completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), f"corpus-{name}")
        with short_lived_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_dir.child("rows").path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(stage_dir.child("rows").path)
        previous_dir = stage_dir
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, int]:
    """Like `run`, but persist each stage's output to `<out_dir>/<stage>` and return the document count per stage.

    Output is staged and renamed only on completion, and stages with existing output are skipped, so an interrupted run
    resumes at the unfinished stage. Use a different `out_dir` for different input documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = Folder(spark, out_dir)
    counts = {}
    for name, stage in STAGES:
        if not output_root.child(name).exists():
            staging_dir = output_root.child(f"unfinished-{name}-{uuid.uuid4().hex[:8]}")
            with short_lived_scratch():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.rename(name)
        docs = spark.read.parquet(output_root.child(name).path)
        counts[name] = docs.count()
    return counts


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for each stage's result; name it again to resume",
    )
    args = parser.parse_args()
    for name, count in run_resumable(build_session(), args.data, args.out).items():
        print(f"{args.out}/{name}: {count} documents")


if __name__ == "__main__":
    main()
