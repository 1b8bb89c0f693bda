"""Test that the corpus CLI commands write output that the corresponding readers can load."""

from __future__ import annotations

from collections import Counter

import pytest

from funnelworks.llm.cli import main
from funnelworks.llm.pretokens import get_tokenizer_path
from funnelworks.llm.queries import TRAINING_TOKENIZER
from funnelworks.llm.token_files import read_token_files
from funnelworks.llm.warc import read_archives
from tests.llm.corpus import collect_multiset, documents, generate_prose

ROWS = [(doc_id, generate_prose(30, doc_id % 4)) for doc_id in range(6)]


@pytest.fixture
def run(spark, tmp_path):
    docs_df = documents(spark, ROWS).selectExpr(
        "*", "'web' AS source", "'en' AS lang", "length(text) AS n_chars"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def run_command(*args: str) -> str:
        main([*args, "--data", str(tmp_path), "--out", f"{tmp_path}/out"])
        return f"{tmp_path}/out"

    return run_command


def test_report(spark, run):
    report_df = spark.read.parquet(run("report", "exact-copies"))
    assert collect_multiset(report_df.select("doc_id", "keep_id")) == Counter(
        (doc_id, doc_id % 4) for doc_id, _ in ROWS
    )


def test_shard(spark, run):
    sharded_df = spark.read.parquet(run("shard", "--shards", "2", "--seed", "7"))
    assert collect_multiset(sharded_df.select("doc_id", "text")) == Counter(ROWS)
    assert collect_multiset(sharded_df.select("shard")) == {(0,): 3, (1,): 3}


def test_tokenize(spark, run):
    tokens_df = read_token_files(
        spark,
        run(
            "tokenize",
            "--tokenizer",
            get_tokenizer_path(TRAINING_TOKENIZER),
            "--end",
            "9",
        ),
    )
    assert collect_multiset(
        tokens_df.selectExpr("doc_id", "element_at(ids, -1)")
    ) == Counter((doc_id, 9) for doc_id, _ in ROWS)


def test_archive(spark, run):
    assert collect_multiset(
        read_archives(spark, run("archive")).select("record_type")
    ) == {("response",): 4, ("revisit",): 2}


def test_fingerprints(spark, run):
    assert (
        spark.read.parquet(run("report", "fingerprints"))
        .select("fingerprint")
        .distinct()
        .count()
        == 4
    )


def test_compress_and_decompress(spark, tmp_path):
    vectors = {
        "first": [(1, [0.5, -1.0]), (2, [2.0, 0.25])],
        "later": [(3, [1.9, -0.9])],
    }
    for name, options in (
        ("first", ["--parts", "2"]),
        ("later", ["--like", f"{tmp_path}/first/packed"]),
    ):
        data_dir = f"{tmp_path}/{name}"
        embeddings_df = documents(
            spark, vectors[name], "vec_id long, embedding array<double>"
        )
        embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
        main(["compress", *options, "--data", data_dir, "--out", f"{data_dir}/packed"])
    main(
        ["decompress", "--data", f"{tmp_path}/later/packed", "--out", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").select(
        "vec_id", "embedding"
    ).collect() == [(3, [2.0, -1.0])]


def test_manifest_verify_and_changes(spark, tmp_path, run, capsys):
    manifest_path = run("manifest")
    root = capsys.readouterr().out.strip()
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    delivery_dir = f"{tmp_path}/delivery"
    # Duplicate one row and deliberately modify another.
    delivery_df = docs_df.filter("doc_id = 1").union(
        docs_df.filter("doc_id < 2").replace(ROWS[0][1], "altered")
    )
    delivery_df.write.parquet(f"{delivery_dir}/documents.parquet")
    for trusted_root in (root, "another root"):
        main(
            [
                "verify",
                "--manifest",
                manifest_path,
                "--root",
                trusted_root,
                "--data",
                delivery_dir,
                "--out",
                f"{delivery_dir}/{trusted_root}",
            ]
        )
        assert collect_multiset(
            spark.read.parquet(f"{delivery_dir}/{trusted_root}")
        ) == {(0, False): 1, (1, trusted_root == root): 2}
    main(
        [
            "changes",
            "--manifest",
            manifest_path,
            "--data",
            delivery_dir,
            "--out",
            f"{delivery_dir}/changes",
        ]
    )
    changes_df = spark.read.parquet(f"{delivery_dir}/changes").drop("source")
    assert dict(changes_df.collect()) == {
        0: "changed",
        1: "added",
        **dict.fromkeys(range(2, 6), "removed"),
    }


def test_update(spark, tmp_path, run, capsys):
    manifest_path = run("manifest")
    root = capsys.readouterr().out.strip()
    command = ["update", "--manifest", manifest_path, "--data", str(tmp_path), "--out"]
    main(
        [*command, f"{tmp_path}/replaced", "--removed", f"{tmp_path}/documents.parquet"]
    )
    assert capsys.readouterr().out.strip() == root
    main([*command, f"{tmp_path}/doubled"])
    assert spark.read.parquet(f"{tmp_path}/doubled/leaves").count() == 2 * len(ROWS)
