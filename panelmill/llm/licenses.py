"""Detect licence notices at any position in a document, using only Spark SQL.

Documents are split into overlapping windows of word-bigram shingles, and templates into chunks short enough to fit in
one window at any alignment. MinHash LSH retrieves candidate chunks for each window. The text around each candidate is
then verified exactly against the chunk's full template. Only those short regions are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    posexplode,
    split,
    xxhash64,
)

from panelmill.llm.identity import ROW_KEY
from panelmill.llm.license_templates import TEMPLATES, LicenseTemplate

WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
ROWS_PER_BAND = 2
PIECE_SHINGLES = WINDOW_SHINGLES - WINDOW_STRIDE + 1

# Templates are broadcast, and their LSH bands take about 300 bytes per word.
MAX_TEMPLATE_CHARACTERS = 1_000_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Return one row per document and detected licence.

    The output columns are ``doc_id``, ``license``, ``category``, ``containment`` and ``start_word``.

    A template matches when a region of similar length contains at least ``min_containment`` of its distinct word
    bigrams. Words are lowercased runs of letters and digits. A match that overlaps a higher-scoring one is dropped, so
    that one version of a licence isn't also reported as another; ties are kept. The number of LSH bands is chosen so
    that every template, even the shortest, is retrieved with at least ``collision_probability``.

    Documents without a notice, including null and empty ones, produce no rows. Duplicate rows are reported once, and
    null ids are preserved. Other input columns are ignored.
    """
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    template_df = _build_template_df(documents.sparkSession, templates)
    chunks = _split_templates(template_df, min_containment)
    chunk_specs = chunks.selectExpr("size(piece)", "needed").distinct().collect()
    if min(size for size, _ in chunk_specs) < 1:
        raise ValueError("Every template needs at least two words.")
    num_bands = max(
        bands_needed(size, min_overlap, collision_probability)
        for size, min_overlap in chunk_specs
    )

    lsh_index = _explode_lsh_bands(
        chunks, [expr(f"get(piece, {i})") for i in range(PIECE_SHINGLES)], num_bands
    )
    shingles = [col(f"shingle_{i}") for i in range(WINDOW_SHINGLES)]
    candidates = _explode_lsh_bands(
        _build_shingle_windows(documents), shingles, num_bands
    ).join(broadcast(lsh_index), "band_key")
    overlap = sum(
        coalesce(array_contains("piece", shingle), lit(False)).cast("int")
        for shingle in shingles
    )
    regions = _candidate_regions(candidates.filter(overlap >= col("needed"))).join(
        broadcast(template_df), "template"
    )
    return _select_best_matches(_verify_regions(regions, min_containment))


def bands_needed(chunk_size: int, overlap: int, probability: float) -> int:
    """Return the fewest bands for a window and chunk sharing ``overlap`` shingles to collide with ``probability``."""
    jaccard = overlap / (WINDOW_SHINGLES + chunk_size - overlap)
    return math.ceil(math.log1p(-probability) / math.log1p(-(jaccard**ROWS_PER_BAND)))


def _words_expr(text_col: str) -> str:
    return rf"regexp_extract_all(lower({text_col}), '[\\p{{L}}\\p{{N}}]+', 0)"


def _shingles_expr(words_col: str) -> str:
    return f"transform(slice({words_col}, 2, size({words_col})), (word, place) -> xxhash64({words_col}[place], word))"


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    fields = [
        lit(list(column)).alias(name)
        for name, column in zip(LicenseTemplate._fields, zip(*templates))
    ]
    df = spark.range(1, numPartitions=1).select(
        posexplode(arrays_zip(*fields)).alias("template", "row")
    )
    tokenized = df.selectExpr(
        "template", "row.license", "row.category", f"{_words_expr('row.text')} AS words"
    )
    return tokenized.withColumn("shingles", expr(_shingles_expr("words"))).drop("words")


def _split_templates(template_df: DataFrame, min_containment: float) -> DataFrame:
    """Split each template into disjoint chunks (``piece``), so that a missing shingle affects only one chunk.

    A match that contains some fraction of all the shingles must contain that fraction of at least one chunk, which
    gives the minimum overlap, ``needed``. Single-shingle chunks would require many bands, so they are ``skipped``
    unless they could reach the containment threshold on their own.
    """
    offsets_expr = f"sequence(0, greatest(size(shingles) - 1, 0), {PIECE_SHINGLES})"
    chunk_expr = f"array_except(slice(shingles, at + 1, {PIECE_SHINGLES}), slice(shingles, 1, at))"
    chunked_templates = template_df.selectExpr(
        "template",
        "size(shingles) + 1 AS template_words",
        f"transform({offsets_expr}, at -> struct(at AS offset, {chunk_expr} AS piece)) AS tiles",
        "size(array_distinct(shingles)) AS total",
        f"ceil(total * {min_containment}) AS required",
        "size(filter(tiles, tile -> size(tile.piece) = 1)) AS singles",
        "if(singles < required, singles, 0) AS skipped",
    )
    chunks = chunked_templates.selectExpr("*", "inline(tiles)").filter(
        "size(piece) > least(skipped, 1) OR total = 0"
    )
    min_overlap_expr = "int(ceil(try_divide(size(piece) * (required - skipped), total - skipped))) AS needed"
    return chunks.selectExpr(
        "template", "offset", "template_words", "piece", min_overlap_expr
    )


def _build_shingle_windows(documents: DataFrame) -> DataFrame:
    """Return one row per sliding window, with shingles as scalar columns to keep hashing in whole-stage codegen."""
    tokenized = documents.selectExpr(
        "doc_id", f"{ROW_KEY} AS row_key", f"{_words_expr('text')} AS words"
    )
    starts_expr = f"explode(sequence(0, greatest(size(words) - {PIECE_SHINGLES + 1}, 0), {WINDOW_STRIDE})) AS start"
    # A window that runs past the end repeats the last shingle, which leaves its shingle set unchanged.
    positions = [f"least(start + {i}, size(words) - 2)" for i in range(WINDOW_SHINGLES)]
    shingles = [
        f"xxhash64(get(words, {pos}), get(words, {pos} + 1)) AS shingle_{n}"
        for n, pos in enumerate(positions)
    ]
    return tokenized.selectExpr("*", starts_expr).selectExpr("*", *shingles)


def _explode_lsh_bands(
    df: DataFrame, shingles: Sequence[Column], num_bands: int
) -> DataFrame:
    """Explode to one row per LSH band, whose ``band_key`` hashes ``ROWS_PER_BAND`` MinHash values of the shingles."""
    seeds = [f"seed_{row}" for row in range(ROWS_PER_BAND)]
    seed_exprs = (
        ", ".join(f"xxhash64({band}, '{seed}') AS {seed}" for seed in seeds)
        for band in range(num_bands)
    )
    seeded = df.select(
        "*", inline(array(*(expr(f"struct({band})") for band in seed_exprs)))
    )
    filled_shingles = [coalesce(shingle, shingles[0]) for shingle in shingles]
    minhashes = [
        least(*(xxhash64(shingle.bitwiseXOR(col(seed))) for shingle in filled_shingles))
        for seed in seeds
    ]
    return seeded.withColumn("band_key", xxhash64(*minhashes)).drop(*seeds)


def _candidate_regions(candidates: DataFrame) -> DataFrame:
    """Extract the text aligned with each candidate's template, padded on both sides for inserted or deleted words."""
    padding_expr = f"({WINDOW_SHINGLES} + template_words DIV 4)"
    aligned = candidates.selectExpr(
        "*", f"int(greatest(start - offset - {padding_expr}, 0)) AS region_start"
    )
    region_expr = f"array_join(slice(words, region_start + 1, int(template_words + 2 * {padding_expr})), ' ') AS region"
    return aligned.selectExpr(
        "doc_id", "row_key", "template", "region_start", region_expr
    ).distinct()


def _verify_regions(regions: DataFrame, min_containment: float) -> DataFrame:
    shingled = regions.withColumn("words", split("region", " ")).withColumn(
        "seen", expr(_shingles_expr("words"))
    )
    positions_expr = "filter(transform(seen, (one, at) -> if(array_contains(shingles, one), at, -1)), at -> at >= 0)"
    scored = shingled.selectExpr(
        "*",
        "size(array_intersect(shingles, seen)) / size(array_distinct(shingles)) AS containment",
        f"region_start + array_min({positions_expr}) AS start_word",
        f"region_start + array_max({positions_expr}) + 2 AS end_word",
    )
    return scored.filter(col("containment") >= min_containment)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return the best match per document and licence, excluding matches that overlap a higher-scoring one.

    Overlaps are detected per word position, which avoids pairwise comparisons in documents with many notices.
    """
    key_cols = ["doc_id", "row_key", "license", "category"]
    match_cols = ["containment", "start_word", "end_word"]
    exploded = matches.selectExpr(
        *key_cols, *match_cols, "explode(sequence(start_word, end_word - 1)) AS word"
    )
    with_max_containment = exploded.withColumn(
        "rival",
        F.max("containment").over(Window.partitionBy("doc_id", "row_key", "word")),
    )
    local_maxima = (
        with_max_containment.groupBy(*key_cols, *match_cols)
        .agg(F.max("rival").alias("rival"))
        .filter("rival <= containment")
    )
    best_matches = local_maxima.groupBy(*key_cols).agg(
        expr("max(struct(containment, -start_word AS earliness, start_word)) AS best")
    )
    return best_matches.select(
        "doc_id", "license", "category", "best.containment", "best.start_word"
    )
