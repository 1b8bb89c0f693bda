"""Test that task retries and resumed pipeline runs do not change results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

import pytest
from pyspark import TaskContext

import corpus_pipeline
from funnelworks.llm import files, merkle, quality, spanning, token_files, warc
from funnelworks.llm.near_copies import find_near_duplicates
from funnelworks.llm.pretokens import get_tokenizer_path
from funnelworks.llm.queries import TRAINING_TOKENIZER
from tests.llm.corpus import collect_multiset, documents, mutate_text, generate_prose


@pytest.fixture
def die_after(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Iterator[Callable]:
    """Yield a fault injector that kills each task's first attempt, without cleanup, after N calls to a function."""
    crash_marker = tmp_path / "a task died"

    def inject_crash(module: ModuleType, name: str, calls: int) -> None:
        results = []

        def call_and_maybe_crash(*args):
            # This runs in a worker, where the module is unpatched, so getattr returns the original function.
            results.append(getattr(module, name)(*args))
            if TaskContext.get().attemptNumber() == 0 and len(results) == calls:
                crash_marker.touch()
                os._exit(1)
            return results[-1]

        monkeypatch.setattr(module, name, call_and_maybe_crash)

    yield inject_crash
    assert crash_marker.exists()


def read_visible_files(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.glob("[!.]*")}


def test_archives_are_byte_identical_when_tasks_crash_between_files(
    spark, tmp_path, die_after
):
    rows = [
        (page_id, f"https://example.org/{page_id}", generate_prose(60, page_id % 70))
        for page_id in range(100)
    ]
    pages_df = documents(spark, rows, "page_id long, url string, html string")
    warc.write_archives(
        pages_df, str(tmp_path / "calm"), file_bytes=5000, least_ranges=2
    )
    die_after(warc, "_write_file", calls=2)
    warc.write_archives(
        pages_df, str(tmp_path / "troubled"), file_bytes=5000, least_ranges=2
    )
    assert files.MANIFEST in read_visible_files(tmp_path / "troubled")
    assert read_visible_files(tmp_path / "troubled") == read_visible_files(
        tmp_path / "calm"
    )


def test_token_stream_is_unchanged_when_tasks_crash_mid_file(
    spark, tmp_path, die_after
):
    docs_df = documents(
        spark, [(doc_id, generate_prose(60, doc_id)) for doc_id in range(100)]
    )

    def write_and_read_tokens(dir_name: str):
        path = str(tmp_path / dir_name)
        tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
        token_files.write_token_files(
            docs_df, path, tokenizer_path, end_id=1, file_tokens=1000, least_ranges=2
        )
        return collect_multiset(
            token_files.read_token_files(spark, path, as_bytes=True).selectExpr(
                "doc_id", "start", "hex(ids)"
            )
        )

    baseline = write_and_read_tokens("calm")
    die_after(token_files, "_write_file", calls=2)
    assert write_and_read_tokens("troubled") == baseline and len(baseline) == 100


def test_finds_all_near_duplicates_when_tasks_crash_during_linking(spark, die_after):
    rows = [
        (doc_id, mutate_text(generate_prose(300, doc_id % 10), doc_id // 10, doc_id))
        for doc_id in range(30)
    ]
    die_after(spanning, "_lower_roots", calls=1)
    result_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, doc_id % 10) for doc_id in range(30)
    ]


def test_classifier_weights_are_unchanged_when_tasks_crash_during_training(
    spark, die_after
):
    docs_df = documents(
        spark, [(doc_id, generate_prose(30, doc_id)) for doc_id in range(20)]
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS quality")

    def fit_filter_weights() -> list:
        return (
            quality.QualityClassifier.fit(
                docs_df, labels_df, shard_examples=10, steps=5
            )
            .weights["filters"]
            .tolist()
        )

    baseline = fit_filter_weights()
    die_after(quality, "_trained_on", calls=1)
    assert fit_filter_weights() == baseline


def test_merkle_proofs_are_valid_when_tasks_crash_during_proof_generation(
    spark, die_after
):
    rows = [(doc_id, f"site{doc_id % 3}", "en", 1, "text") for doc_id in range(50)]
    manifest = merkle.Manifest.build(
        documents(spark, rows, ", ".join(map(" ".join, merkle.FIELDS.items())))
    )
    die_after(merkle, "_coordinates", calls=1)
    assert collect_multiset(
        manifest.prove().select(merkle.compute_root_from_proof("leaf", "proof"))
    ) == {(manifest.root,): 50}


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    documents(spark, [(doc_id, "text") for doc_id in range(5)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_pipeline(**conditions: str) -> dict[str, int]:
        stages = [
            (
                name,
                lambda spark, docs_df, output_dir, condition=condition: docs_df.filter(
                    condition
                ),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumable(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    failing_condition = "assert_true(doc_id < 4, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(first="doc_id > 0", second=failing_condition)
    assert not (tmp_path / "out" / "second").exists()
    assert run_pipeline(first=failing_condition, second="doc_id != 2") == {
        "first": 4,
        "second": 3,
    }
