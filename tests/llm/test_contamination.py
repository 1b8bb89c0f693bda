"""Test greedy string tiling and benchmark contamination detection against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from funnelworks.llm import contamination
from funnelworks.llm.contamination import drop_contaminated, find_contamination
from funnelworks.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    collect_multiset,
    documents,
    mutate_text,
    collect_ids_and_texts,
    create_edge_case_documents,
    generate_prose,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_tiles(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, "end"], [*text, "stop"], []

    def match_length(i: int, j: int) -> int:
        return next(
            offset
            for offset in range(len(pattern))
            if pattern[i + offset] != text[j + offset]
        )

    while True:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        )
        if (length := -neg_length) < min_length:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = ["end"] * length, [
            "stop"
        ] * length


@pytest.mark.parametrize("shortest", [1, 3, 20])
def test_running_karp_rabin_tiling_matches_brute_force(shortest):
    rng = random.Random(shortest)
    for _ in range(60):
        pattern = rng.choices(range(3), [8, 1, 1], k=rng.randrange(50))
        text = [
            word
            for _ in range(3)
            for word in pattern[rng.randrange(30) :][: rng.randrange(40)]
        ]
        assert find_greedy_tiles(pattern, text, shortest) == brute_force_tiles(
            pattern, text, shortest
        )


@pytest.mark.parametrize("filter_cells", [contamination.MAX_FILTER_CELLS, 1])
def test_contamination_matches_all_pairs_tiling(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(contamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(0)
    boilerplate = "which of the following is the best answer"
    items = [
        (item_id, f"{boilerplate} {generate_prose(4 + 3 * item_id, item_id)}")
        for item_id in range(10)
    ]
    rows = []
    for doc_id in range(150):
        item = rng.choice(items)[1].split()
        excerpts = [
            " ".join(item[rng.randrange(len(item)) :][: rng.randrange(20)])
            for _ in range(3)
        ]
        rows.append((doc_id, " and so ".join([boilerplate * (doc_id % 2), *excerpts])))

    expected = Counter()
    for doc_id, text in rows:
        matches = []
        for item_id, item in items:
            pattern = re.findall(r"\w+", item)
            coverage = sum(
                tile[2]
                for tile in brute_force_tiles(pattern, re.findall(r"\w+", text), 4)
            ) / len(pattern)
            matches += [(item_id, coverage)] * (coverage >= 0.5)
        expected[
            doc_id,
            bool(matches),
            len(matches),
            *max(matches, key=lambda match: match[1], default=(None, None)),
        ] += 1
    assert (
        collect_multiset(
            find_contamination(
                documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
            ).drop("tiles")
        )
        == expected
    )
    assert 20 < sum(row[1] for row in expected) < 130


def test_flags_reordered_recased_and_edited_passages_but_not_short_quotes(spark):
    item = words(40, seed=1)
    rows = [
        (1, f"one two {' '.join(item[25:])} three {' '.join(item[:25])}"),
        (2, " — ".join(item).upper()),
        (3, mutate_text(" ".join(item), 3, seed=2)),
        (4, " ".join(item[:20])),
        (5, " ".join(item[:19] * 3)),
        (6, " ".join(reversed(item))),
    ]
    items_df = documents(spark, [(9, " ".join(item))], ITEMS_SCHEMA)
    results = (
        find_contamination(documents(spark, rows), items_df).orderBy("doc_id").collect()
    )
    assert [row.contaminated for row in results] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]
    assert (results[0].coverage, results[0].tiles) == (1.0, [(2, 25, 15), (18, 0, 25)])


def test_flags_full_matches_of_short_items_and_unsegmented_scripts(spark):
    chinese = "下列哪一项最能说明光合作用在生态系统中的主要作用是什么"
    thai = "ประเทศไทยมีจังหวัดทั้งหมดกี่จังหวัดในปัจจุบัน"
    items = [
        "Who wrote Hamlet?",
        "Mitochondria",
        chinese,
        thai,
        "東京タワーは333mです",
        "北京",
        "?!",
    ]
    expected_item_ids = {
        "who wrote hamlet": 0,
        "Tell me: WHO wrote “Hamlet”, and when?": 0,
        "who wrote macbeth, hamlet": None,
        "The mitochondria.": 1,
        "mitochondrial": None,
        chinese: 2,
        f"请回答{chinese}谢谢": 2,
        f"{chinese[14:]}，{chinese[:14]}": 2,
        "和".join(chinese[start : start + 5] for start in range(0, 27, 5)): None,
        f"คำถาม{thai}ครับ": 3,
        thai[:12]: None,
        "Q1東京タワーは333Mですね": 4,
        "我在北京abc": 5,
        "北方的南京?!": None,
    }
    items_df = documents(spark, list(enumerate(items)), ITEMS_SCHEMA)
    results = (
        find_contamination(
            documents(spark, list(enumerate(expected_item_ids))), items_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(expected_item_ids, (row.item_id for row in results)))
        == expected_item_ids
    )
    assert {row.coverage for row in results} == {1.0, None}


def test_verbatim_copy_of_any_item_containing_a_word_has_full_coverage(spark):
    rows = list(enumerate(generate_edge_case_texts(300)))
    result_df = find_contamination(
        documents(spark, rows), documents(spark, rows, ITEMS_SCHEMA)
    )
    assert all(
        row.coverage == 1
        for row in result_df.collect()
        if any(map(str.isalnum, rows[row.doc_id][1]))
    )


def test_full_benchmark_dump_matches_every_item(spark):
    items = [(item_id, generate_prose(30, item_id)) for item_id in range(2000)]
    dump_df = documents(spark, [(1, "\n".join(text for _, text in items))])
    assert find_contamination(dump_df, documents(spark, items, ITEMS_SCHEMA)).first()[
        :5
    ] == (1, True, 2000, 0, 1.0)


def test_edge_case_documents_and_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one"),
            (None, suffix),
            *[(5, generate_prose(40, 5))] * 2,
        ],
        ITEMS_SCHEMA,
    )
    docs_df = create_edge_case_documents(spark)
    result_df = find_contamination(docs_df, items_df)
    assert result_df.count() == len(EDGE_CASE_ROWS)
    contaminated_df = result_df.filter("contaminated").select(
        "doc_id", "n_items", "item_id"
    )
    assert collect_multiset(contaminated_df) == Counter(
        [(4, 1, 5), (2**63 - 1, 1, None), (-(2**63), 1, 3)]
    )
    clean_df = drop_contaminated(docs_df, items_df)
    dropped_rows = [
        (4, generate_prose(40, 5)),
        (2**63 - 1, LONG_TEXT),
        (-(2**63), "one"),
    ]
    assert clean_df.columns == docs_df.columns and collect_ids_and_texts(
        clean_df
    ) == Counter(EDGE_CASE_ROWS) - Counter(dropped_rows)


def test_empty_tables(spark):
    rows = [(1, generate_prose(30, 1))]
    assert (
        find_contamination(
            documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
    )
    assert [row.contaminated for row in result_df.collect()] == [False]
