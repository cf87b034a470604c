"""Finding benchmark items in documents by greedy string tiling, even if their parts are reordered.

Every tile is made of seeds, runs of ``min_tile`` words. Documents are read once and give up only
the seeds that pass a Bloom filter of the benchmark's, so no text is shuffled and a clean document
costs next to nothing. Seeds are joined with the benchmark, pairs that could reach the threshold are
tiled, and an item has leaked if its tiles cover enough of it. The filter has a fixed largest size,
and a benchmark that overfills it makes the join larger but not the result different.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.frames import (
    row_identity,
    salted_join,
    materialize_with_row_keys,
    unique_column_name,
)
from bounceback.llm.ragged import to_list_array, to_struct_array, lengths_to_offsets
from bounceback.llm.tasks import map_texts
from bounceback.llm.tiling import (
    folding_table,
    find_greedy_tiles,
    hash_windows,
    hash_words,
)
from bounceback.workspace import materialize

_MAX_FILTER_SLOTS = 2**22
# A seed's high bits select a 64-bit Bloom filter slot; the bits at _BIT_SHIFTS select 3 bits in it.
_SLOT_SHIFT = 40
_BIT_SHIFTS = (16, 22, 28)
_SLICE_BYTES = 2**18
_SEEDS_TYPE = "array<struct<seed: long, position: int, words: array<long>>>"
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``coverage`` is at least ``min_coverage``.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Words are case-insensitive
    alphanumeric sequences. ``tiles`` use word offsets, and ``coverage`` is the fraction of the
    item's words they cover. Texts are never truncated. Null texts and texts shorter than
    ``min_tile`` words never match. Duplicate documents are reported separately, benchmark items
    are deduplicated, and ids may be null. Other input columns are ignored.
    """
    keys_df, leaks_df = _find_leaks_by_row(
        docs_df, benchmark_df, min_tile, min_coverage
    )
    return leaks_df.join(keys_df, "row").select(
        "identity.doc_id", "item_id", "coverage", "tiles"
    )


def build_contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Aggregate ``find_leaks`` per input row into ``doc_id``, ``contaminated`` and ``n_items``.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. For a clean document they are null, 0 and 0.
    """
    keys_df, leaks_df = _find_leaks_by_row(
        docs_df, benchmark_df, min_tile, min_coverage
    )
    top_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", F.size("tiles").alias("n"))
    )
    summary_df = leaks_df.groupBy("row").agg(
        F.count("*").alias("n_items"), top_match.alias("worst")
    )
    return keys_df.join(summary_df, "row", "left").select(
        "identity.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "worst.item_id",
        F.zeroifnull("worst.coverage").alias("coverage"),
        F.zeroifnull("worst.n").alias("n_tiles"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all input columns."""
    keys_df, leaks_df = _find_leaks_by_row(
        docs_df, benchmark_df, min_tile, min_coverage
    )
    join_key = unique_column_name()
    leaked_df = keys_df.join(leaks_df, "row", "left_semi").select(
        F.col("identity").alias(join_key)
    )
    keyed_df = docs_df.withColumn(join_key, row_identity())
    return keyed_df.join(materialize(leaked_df.distinct()), join_key, "left_anti").drop(
        join_key
    )


def _find_leaks_by_row(
    docs_df: DataFrame, benchmark_df: DataFrame, min_tile: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return the document keys (``row`` and ``identity``) and the leaks keyed by ``row``."""
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be 1 or more, and min_coverage above 0 and at most 1"
        )
    index_df = _index_items(benchmark_df, min_tile, min_coverage)
    seeds = _extract_seeds("text", min_tile, _build_bloom_filter(index_df)).alias(
        "seeds"
    )
    scanned_df = materialize_with_row_keys(
        docs_df.select(row_identity().alias("identity"), seeds)
    )
    hits_df = materialize(
        scanned_df.select("row", F.inline("seeds"))
        .groupBy("row", "seed")
        .agg(F.collect_list("position").alias("doc_positions"))
    )

    candidates_df = materialize(
        salted_join(
            hits_df.select("row", "seed"),
            _select_probe_seeds(index_df, min_tile),
            "seed",
            "row",
        )
        .groupBy("row", "item", "shortfall")
        .agg(F.sum(F.size("item_positions") * min_tile).alias("most_covered"))
        .where("most_covered >= shortfall")
        .select("row", "item")
    )
    shared_seeds = F.collect_list(F.struct("words", "item_positions", "doc_positions"))
    tiled_df = materialize(
        salted_join(candidates_df, index_df, "item", "row")
        .join(hits_df, ["row", "seed"])
        .groupBy("row", "item", "item_id", "n_words", "needed")
        .agg(shared_seeds.alias("shared"))
        .select(
            "row",
            "item_id",
            "n_words",
            "needed",
            _compute_tiles("shared", min_tile).alias("tiles"),
        )
    )
    n_covered = F.aggregate("tiles.length", F.lit(0), lambda acc, length: acc + length)
    coverage = (n_covered / F.col("n_words")).alias("coverage")
    leaks_df = tiled_df.where(n_covered >= F.col("needed")).select(
        "row", "item_id", coverage, "tiles"
    )
    return scanned_df.select("row", "identity"), leaks_df


def _index_items(
    benchmark_df: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Build one row per item and distinct seed, with the leak threshold in words as ``needed``."""
    deduped_df = benchmark_df.select("item_id", "text").distinct()
    items_df = materialize_with_row_keys(
        deduped_df.select("item_id", _extract_seeds("text", min_tile).alias("seeds"))
    )
    n_words = F.size("seeds") + min_tile - 1
    min_words = F.greatest(F.ceil(F.round(n_words * min_coverage, 9)), F.lit(1)).cast(
        "int"
    )
    return materialize(
        items_df.select(
            F.col("row").alias("item"),
            "item_id",
            n_words.alias("n_words"),
            min_words.alias("needed"),
            F.inline("seeds"),
        )
        .groupBy("item", "item_id", "n_words", "needed", "seed", "words")
        .agg(F.collect_list("position").alias("item_positions"))
    )


def _select_probe_seeds(index_df: DataFrame, min_tile: int) -> DataFrame:
    """Select each item's probe seeds and the number of words they must cover (``shortfall``).

    Joining on a common phrase would pair every item and document containing it. To avoid this, drop
    each item's most frequent seeds, provided they cannot reach the coverage threshold on their own.
    """
    seed_counts_df = index_df.groupBy("seed").agg(F.count("*").alias("sharers"))
    seeds_df = materialize(
        salted_join(index_df.drop("words"), seed_counts_df, "seed", "item")
    )
    spans = F.transform(
        "item_positions", lambda start: F.sequence(start, start + min_tile - 1)
    )
    cutoff = F.element_at("levels", F.col("needed"))
    n_frequent = F.size(F.filter("levels", lambda frequency: frequency > cutoff))
    cutoffs_df = (
        seeds_df.select(
            "item", "needed", "sharers", F.explode(F.flatten(spans)).alias("word")
        )
        .groupBy("item", "needed", "word")
        .agg(F.max("sharers").alias("level"))
        .groupBy("item", "needed")
        .agg(F.sort_array(F.collect_list("level"), asc=False).alias("levels"))
        .select(
            "item",
            cutoff.alias("cutoff"),
            (F.col("needed") - n_frequent).alias("shortfall"),
        )
    )
    probes_df = seeds_df.join(cutoffs_df, "item").where("sharers <= cutoff")
    return probes_df.select("seed", "item", "item_positions", "shortfall")


def _build_bloom_filter(index_df: DataFrame) -> np.ndarray:
    n_slots = min(4 << index_df.count().bit_length(), _MAX_FILTER_SLOTS)
    slot = F.shiftrightunsigned("seed", _SLOT_SHIFT).bitwiseAND(n_slots - 1)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    slot_masks = (
        index_df.groupBy(slot.alias("slot"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def _extract_seeds(
    text: Column | str, min_tile: int, bloom_filter: np.ndarray | None = None
) -> Column:
    """Extract each seed's hash, position and word hashes, applying ``bloom_filter`` if given."""
    case_folding = folding_table()

    def extract_batch(texts: pa.Array) -> pa.Array:
        word_hashes, n_words = hash_words(texts, case_folding)
        seeds = hash_windows(word_hashes, min_tile).view(np.int64)
        passes_filter = np.ones(len(seeds), np.int64)
        if bloom_filter is not None:
            slots = bloom_filter[(seeds >> _SLOT_SHIFT) & (len(bloom_filter) - 1)]
            for shift in _BIT_SHIFTS:
                passes_filter &= slots >> ((seeds >> shift) & 63)
        starts = np.flatnonzero(passes_filter)
        offsets = lengths_to_offsets(n_words)
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + min_tile <= offsets[row_indices + 1]
        starts = starts[in_bounds]
        row_indices = row_indices[in_bounds]
        seed_words = (
            word_hashes[starts[:, None] + np.arange(min_tile)].ravel().view(np.int64)
        )
        seed_structs = to_struct_array(
            seed=seeds[starts],
            position=(starts - offsets[row_indices]).astype(np.int32),
            words=to_list_array(seed_words, np.full(len(starts), min_tile)),
        )
        return to_list_array(
            seed_structs, np.bincount(row_indices, minlength=len(texts))
        )

    return map_texts(text, extract_batch, _SEEDS_TYPE, _SLICE_BYTES)


def _compute_tiles(shared_seeds: Column | str, min_tile: int) -> Column:
    """Tile a document-item pair using only its shared seeds, as no other words can be in a tile."""

    def tile_pair(seeds: list[dict]) -> list[tuple[int, int, int]]:
        item_words, item_positions = _build_excerpt(seeds, "item_positions", gap=0)
        doc_words, doc_positions = _build_excerpt(seeds, "doc_positions", gap=1)
        tiles = find_greedy_tiles(item_words, doc_words, min_tile)
        return sorted(
            (item_positions[i], doc_positions[j], length) for i, j, length in tiles
        )

    def tile_batch(pairs: pa.Array) -> pa.Array:
        tile_type = pa.struct(
            dict.fromkeys(["item_start", "doc_start", "length"], pa.int32())
        )
        return pa.array(
            [tile_pair(seeds.as_py()) for seeds in pairs], pa.list_(tile_type)
        )

    return F.arrow_udf(tile_batch, _TILES_TYPE)(shared_seeds)


def _build_excerpt(
    seeds: list[dict], positions_key: str, gap: int
) -> tuple[np.ndarray, list[int]]:
    """Return one text's seed word hashes and positions, with a ``gap`` sentinel between spans."""
    hash_by_position = {}
    for seed in seeds:
        for start in seed[positions_key]:
            hash_by_position.update(enumerate(seed["words"], start))
            hash_by_position.setdefault(start + len(seed["words"]), gap)
    positions, hashes = zip(*sorted(hash_by_position.items())[:-1], strict=True)
    return np.array(hashes, np.int64).view(np.uint64), list(positions)
