"""Benchmark decontamination by greedy string tiling.

A seed is an n-gram of `tile_words` words, or all words of a shorter item. A single pass reduces every document to the
positions of its seeds, for each width in use, that pass a Bloom filter of the benchmark's seeds, so the texts are
never shuffled. These matches are joined to benchmark items on the seed hash. Each candidate pair is then tiled from
its shared seeds only, since no other word can be part of a tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.arrays import list_array, mix64, lengths_to_offsets, concat_ranges
from funnelworks.llm.groups import collect_salt_mask, explode_salts, with_salt
from funnelworks.llm.rows import KeyedRows, select_and_cast
from funnelworks.llm.scripts import ScriptWords
from funnelworks.llm.texts import hash_windows
from funnelworks.llm.tiling import find_greedy_tiles
from funnelworks.llm.workers import map_text
from funnelworks.scratch import materialize

TILE_WORDS = 4
MIN_COVERAGE = 0.5
# The Bloom filter has four 64-bit cells per seed, capped at 32 MiB. A fuller filter only passes more false positives.
FILTER_CELLS_PER_SEED = 4
MAX_FILTER_CELLS = 1 << 22
# Each seed sets three bits in one cell. The bit indices are the 6-bit fields of its hash at these offsets.
FILTER_SHIFTS = (40, 46, 52)

TILES_TYPE = pa.list_(
    pa.struct(
        [("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]
    )
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Flag documents that leak benchmark items.

    Returns one row per input row with `doc_id`, `contaminated`, `n_items`, and the `item_id`, `coverage` and `tiles`
    of the item with the highest coverage. Ties go to the smallest item id; these three are null for a clean document.

    A document leaks an item of `benchmark` (`item_id`, `text`) if tiles of at least `tile_words` words cover
    `min_coverage` of the item's words. A shorter item must appear in full, so a one-word item is leaked by every
    document that contains the word. Texts are tokenized by `scripts`; where tokens are single characters, a tile must
    be longer to match. Each tile gives its zero-based starting word index in both texts.

    Null, empty and wordless texts match nothing. Long texts are not truncated, rows with null or duplicate ids keep
    their own results, duplicate items count once, and other columns are ignored. Empty input returns no rows, and an
    empty benchmark leaves all documents clean.
    """
    doc_matches, leaks = _find_leaks(
        KeyedRows(docs), benchmark, min_coverage, tile_words
    )
    worst_leak = F.expr(
        "min(struct(-coverage, item_id IS NULL, item_id, coverage, tiles))"
    )
    leaks_per_doc = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"), worst_leak.alias("worst")
    )
    return doc_matches.join(leaks_per_doc, "key", "left").selectExpr(
        "key.id AS doc_id",
        "worst IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.item_id",
        "worst.coverage",
        "worst.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return the rows that `find_contamination` reports as clean, with all columns unchanged."""
    keyed = KeyedRows(docs)
    return keyed.without(_find_leaks(keyed, benchmark, min_coverage, tile_words)[1])


def _find_leaks(
    keyed: KeyedRows, benchmark: DataFrame, min_coverage: float, tile_words: int
) -> tuple[DataFrame, ...]:
    """Return every document's seed matches, and the document-item pairs that reach `min_coverage`."""
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    items = _prepare_benchmark_items(benchmark, tile_words)
    widths, n_seeds = items.agg(F.collect_set("width"), F.sum(F.size("seeds"))).first()
    item_seeds = items.selectExpr(
        "item",
        "width",
        "size(item_words) AS n_words",
        "posexplode(seeds) AS (place, seed)",
    )
    seed_filter = _build_seed_filter(item_seeds, n_seeds or 0)
    doc_matches = with_salt(
        _extract_matching_seeds(keyed.texts(), seed_filter, widths or [tile_words]),
        spread_by="key",
    )

    doc_seeds = doc_matches.selectExpr("key", "salt", "inline(found)")
    doc_frequencies = doc_seeds.groupBy("seed").agg(
        F.count("*").alias("documents"), collect_salt_mask()
    )
    prefix_seeds = _prefix_filter_seeds(
        item_seeds.join(doc_frequencies, "seed"), min_coverage
    )
    # Force a sort-merge join: the matches compress so well that Spark would underestimate and broadcast them.
    doc_seeds = doc_seeds.hint("merge")
    candidates = (
        doc_seeds.join(explode_salts(prefix_seeds), ["seed", "salt"])
        .select("key", "salt", "item")
        .distinct()
    )

    salted_items = explode_salts(
        items.join(
            prefix_seeds.groupBy("item").agg(F.bit_or("salts").alias("salts")), "item"
        )
    )
    pairs = _shared_seeds(candidates.join(salted_items, ["item", "salt"]), doc_seeds)

    def tile_pairs(pairs: pa.Array) -> pa.Array:
        return pa.array([_compute_tiles(**pair.as_py()) for pair in pairs], TILES_TYPE)

    # Marked non-deterministic so that Spark does not evaluate the UDF twice, for the filter and for the projection.
    tiles_udf = F.arrow_udf(
        tile_pairs, "array<struct<doc_word: long, item_word: long, words: long>>"
    ).asNondeterministic()
    return doc_matches, (
        pairs.join(salted_items, ["item", "salt"])
        .withColumn(
            "tiles",
            tiles_udf(F.struct("item_words", "width", "shortest_tile", "shared")),
        )
        .withColumn(
            "coverage",
            F.expr(
                "aggregate(tiles, 0L, (sum, tile) -> sum + tile.words) / size(item_words)"
            ),
        )
        .filter(F.col("coverage") >= min_coverage)
        .select("key", "item_id", "coverage", "tiles")
    )


def _shared_seeds(candidates: DataFrame, doc_seeds: DataFrame) -> DataFrame:
    """Collect each candidate pair's `shared` seeds, with their first item position and all their document positions."""
    return (
        candidates.selectExpr(
            "key", "salt", "item", "posexplode(seeds) AS (place, seed)"
        )
        .groupBy("key", "salt", "item", "seed")
        .agg(F.min("place").alias("place"))
        .join(doc_seeds, ["key", "salt", "seed"])
        .groupBy("key", "salt", "item")
        .agg(F.collect_list(F.struct("place", "starts")).alias("shared"))
    )


def _hash_seeds(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram starting at each word, including n-grams that cross into the next text."""
    return mix64(hash_windows(words, width)).view(np.int64)


def _prepare_benchmark_items(benchmark: DataFrame, tile_words: int) -> DataFrame:
    """Deduplicate and tokenize the benchmark items, dropping those with no words.

    Each row has a surrogate key `item`, its `item_words`, its ordered `seeds`, their `width`, and its `shortest_tile`.
    """

    def tokenize_and_hash(texts: pa.Array) -> pa.Array:
        tokens = ScriptWords(texts)
        n_words = np.diff(tokens.bounds)
        widths = np.clip(n_words, 1, tile_words)
        seed_counts = n_words - widths + 1
        offsets = lengths_to_offsets(seed_counts)
        seeds = np.empty(offsets[-1], np.int64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            hashes = _hash_seeds(tokens.words, width)[
                concat_ranges(tokens.bounds[rows], seed_counts[rows])
            ]
            seeds[concat_ranges(offsets[rows], seed_counts[rows])] = hashes
        min_tile_lengths = np.minimum(n_words, tile_words * tokens.pieces_per_word())
        columns = [
            list_array(tokens.words.view(np.int64), tokens.bounds),
            list_array(seeds, offsets),
            widths,
            min_tile_lengths,
        ]
        return pa.StructArray.from_arrays(
            columns, ["item_words", "seeds", "width", "shortest_tile"]
        )

    schema = "struct<item_words: array<long>, seeds: array<long>, width: long, shortest_tile: long>"
    items = (
        select_and_cast(benchmark, item_id="long", text="string")
        .distinct()
        .withColumn("cut", map_text("text", tokenize_and_hash, schema))
    )
    items = items.select(
        F.monotonically_increasing_id().alias("item"), "item_id", "cut.*"
    )
    return materialize(items, "items").filter("shortest_tile > 0")


def _build_seed_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    cells = np.zeros(
        min(1 << (FILTER_CELLS_PER_SEED * n_seeds).bit_length(), MAX_FILTER_CELLS),
        np.int64,
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_SHIFTS
    )
    cell_masks = (
        item_seeds.groupBy(F.expr(f"seed & {len(cells) - 1}"))
        .agg(F.expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _extract_matching_seeds(
    texts: DataFrame, seed_filter: np.ndarray, widths: list[int]
) -> DataFrame:
    """Return a `found` array per document: each `seed` that passes the Bloom filter, with its word offsets `starts`."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(seed_filter)

    def probe_filter(
        tokens: ScriptWords, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seeds = _hash_seeds(tokens.words, width)
        cells = broadcast_filter.value[seeds & (len(broadcast_filter.value) - 1)]
        starts = np.flatnonzero(cells != 0)
        for shift in FILTER_SHIFTS:
            starts = starts[cells[starts] >> (seeds[starts] >> shift & 63) & 1 == 1]
        doc_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
        in_bounds = starts + width <= tokens.bounds[doc_indices + 1]
        return starts[in_bounds], doc_indices[in_bounds], seeds[starts[in_bounds]]

    def extract_matches(batch: pa.Array) -> pa.Array:
        tokens = ScriptWords(batch)
        starts, doc_indices, seeds = map(
            np.concatenate, zip(*(probe_filter(tokens, width) for width in widths))
        )
        order = np.lexsort((seeds, doc_indices))
        starts = starts[order]
        doc_indices = doc_indices[order]
        seeds = seeds[order]
        group_starts = np.flatnonzero(
            (np.diff(doc_indices, prepend=-1) != 0) | (seeds != np.roll(seeds, 1))
        )
        positions = list_array(
            starts - tokens.bounds[doc_indices], np.append(group_starts, len(starts))
        )
        entries = pa.StructArray.from_arrays(
            [seeds[group_starts], positions], ["seed", "starts"]
        )
        return list_array(
            entries,
            np.searchsorted(doc_indices[group_starts], np.arange(len(batch) + 1)),
        )

    matches = map_text(
        "text", extract_matches, "array<struct<seed: long, starts: array<long>>>"
    )
    return materialize(texts.select("key", matches.alias("found")), "excerpts")


def _prefix_filter_seeds(item_seeds: DataFrame, min_coverage: float) -> DataFrame:
    """Drop each item's seeds with the highest document frequency, as long as they alone cannot reach `min_coverage`.

    Every leak must still share a remaining seed, so boilerplate common to many items and documents can be skipped
    during candidate generation.
    """
    word_frequencies = (
        item_seeds.withColumn(
            "word", F.expr("explode(sequence(place, place + width - 1))")
        )
        .groupBy("item", "n_words", "word")
        .agg(F.max("documents").alias("documents"))
        .withColumn(
            "as_common",
            F.count("*").over(Window.partitionBy("item").orderBy(F.desc("documents"))),
        )
    )
    reaching_coverage = word_frequencies.filter(
        F.col("as_common") / F.col("n_words") >= min_coverage
    )
    cutoffs = reaching_coverage.groupBy("item").agg(F.max("documents").alias("cutoff"))
    prefix_seeds = item_seeds.join(cutoffs, "item").filter("documents <= cutoff")
    return materialize(prefix_seeds.select("item", "seed", "salts").distinct(), "seeds")


def _compute_tiles(
    item_words: list[int], width: int, shortest_tile: int, shared: list[dict]
) -> list[tuple[int, int, int]]:
    """Tile an item against the document words in the shared seeds, with a None sentinel for each run of other words."""
    doc_words = {}
    for seed in shared:
        for start in seed["starts"]:
            doc_words.update(
                enumerate(item_words[seed["place"] : seed["place"] + width], start)
            )
    positions = sorted({*doc_words, *(position + 1 for position in doc_words)})
    tiles = find_greedy_tiles(
        item_words, [doc_words.get(position) for position in positions], shortest_tile
    )
    return sorted(
        (positions[tile.in_text], tile.in_pattern, tile.length) for tile in tiles
    )
