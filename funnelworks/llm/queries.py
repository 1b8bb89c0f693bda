"""Queries that run each corpus operator on a directory of tables, using the corpus preparation settings.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label), each as `<name>.parquet`. Queries that write
files use scratch space and return the data they read back.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm import bpe
from funnelworks.llm.contamination import find_contamination
from funnelworks.llm.exact_copies import find_exact_duplicates
from funnelworks.llm.fingerprints import Fingerprinter
from funnelworks.llm.groups import with_group_aggregates
from funnelworks.llm.minhash import MinHash
from funnelworks.llm.near_copies import find_near_duplicates
from funnelworks.llm.pretokens import get_tokenizer_path
from funnelworks.llm.quality import QualityClassifier
from funnelworks.llm.sharding import read_shards, shuffle_into_shards, write_shards
from funnelworks.llm.token_counts import count_tokens
from funnelworks.llm.token_files import read_token_files, write_token_files
from funnelworks.llm.toxicity import ToxicityScorer
from funnelworks.llm.training import in_fold
from funnelworks.llm.vector_codes import ProductQuantizer
from funnelworks.llm.warc import read_archives, write_archives
from funnelworks.scratch import materialize, create_scratch_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24

# (number of folds, held-out fold) for each classifier, and the minimum score for predicting label 1.
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)
THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a 512-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER),
        limit=512,
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4, percent=80)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.withColumn(
        "n_tiles", F.coalesce(F.array_size("tiles"), F.lit(0))
    ).drop("tiles")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    path = create_scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, revisit_bytes=100)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained with one fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _select_predictions(
        QualityClassifier.fit(docs, labels.filter(~in_fold(*QUALITY_FOLD))).score(docs),
        QUALITY_FOLD,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and its decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model trained with one quarter of the labels held out."""
    return _select_predictions(
        fit_toxicity_scorer(spark, data_dir).score(
            read_table(spark, data_dir, "documents")
        ),
        TOXICITY_FOLD,
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards with equal row counts and read back each document's position."""
    shuffled = shuffle_into_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    path = f"{create_scratch_dir(spark, 'shards')}/shards"
    write_shards(shuffled, path)
    return read_shards(spark, path, shuffled.schema).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical except for whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's position in the token stream and a checksum of its ids."""
    path = create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(TRAINING_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return (
        read_token_files(spark, path, as_bytes=True)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight indices into 16-entry codebooks, with per-vector and per-label total error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(
        embeddings, parts=8, entries=16, rounds=6, scale=4096
    )
    codes = materialize(quantizer.encode(embeddings, label="string"), "codes")
    labelled = codes.withColumn(
        "label", F.coalesce(F.concat(F.lit("="), "label"), F.lit("none"))
    )
    serialized_codebooks = ",".join(map(str, quantizer.codebooks.flat))
    return with_group_aggregates(
        labelled, "label", spread_by="vec_id", label_error=F.try_sum("error")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's character count and fingerprint."""
    return Fingerprinter().fingerprint_documents(
        read_table(spark, data_dir, "documents")
    )


def fit_toxicity_scorer(spark: SparkSession, data_dir: str) -> ToxicityScorer:
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return ToxicityScorer.fit(read_table(spark, data_dir, "documents"), labels)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the decimal token ids and the decoded text, and `ids`."""
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    return bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "ids",
    )


def _select_predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:],
    )
