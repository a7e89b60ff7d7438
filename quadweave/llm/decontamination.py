"""Detect benchmark contamination with a prefix-filtered set join, without Python UDFs.

Each benchmark item is split into sliding windows, and each window is a set of shingles. A document
that contains a window contains all of its shingles, so with shingles ordered by corpus frequency,
the prefix filter only needs the rarest one. The first scan counts shingles. The second joins only
the prefixes to documents, and candidates that pass the length and position filters are verified
word for word. A common phrase inside a rare window therefore never generates a candidate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadweave.llm.documents import ROW_KEY, to_keyed_rows
from quadweave.llm.shingles import (
    SHINGLES_PER_PASS,
    count_shingles,
    find_shingles,
    tokenize_words,
    with_shingles,
)
from quadweave.plans.joins import join
from quadweave.plans.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATION_THRESHOLD_PERCENT = 5


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (item_id, window) rows, with each window as a space-separated string."""
    items = benchmark.select(
        F.col("item_id").cast("string"), tokenize_words(F.col("text")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.where(F.size("words") > 0).withColumn("start", F.explode(starts))
    window = F.array_join(F.slice("words", "start", window_words), " ")
    return exploded.select("item_id", window.alias("window")).distinct()


def _shingle_windows(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return (window, length, size, offset, shingle) for each shingle of each distinct window."""
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
    )
    length = F.size("words")
    with_sizes = windows.withColumns(
        {"length": length, "size": F.least(length, F.lit(shingle_words))}
    )
    return with_shingles(with_sizes, "offset").drop("words")


def _select_rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each window's rarest shingle, dropping windows with a shingle not in the corpus."""
    with_counts = join(shingles, counts, "shingle", "left")
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    rarest = with_counts.groupBy("window", "length", "size").agg(
        F.min(sort_key).alias("rarest")
    )
    in_corpus = rarest.where("rarest.count > 0")
    return in_corpus.select(
        "window", "length", "size", "rarest.shingle", "rarest.offset"
    )


def _find_window_occurrences(
    shingle_matches: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return (`ROW_KEY`, window, start, end) for each occurrence of a window in a document."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    is_long_enough = F.col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidate_words = F.slice(
        F.split("context", " "), start - F.col("context_start") + 1, length
    )
    is_match = F.when(
        is_long_enough & in_bounds,
        F.array_join(candidate_words, " ") == F.col("window"),
    )
    verified = join(shingle_matches, prefixes, "shingle").where(is_match)
    return verified.select(
        *ROW_KEY, "window", start.alias("start"), (start + length).alias("end")
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences and return (`ROW_KEY`, spans, n_hit)."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = occurrences.select(*ROW_KEY, "start", "end").distinct()
    with_start_flags = intervals.withColumn("opens", F.col("start") > prev_max_end)
    with_span_ids = with_start_flags.withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
    )


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    shingles_per_pass: int = SHINGLES_PER_PASS,
) -> DataFrame:
    item_windows = materialize(_extract_benchmark_windows(benchmark, window_words))
    shingles = _shingle_windows(item_windows, shingle_words)
    prefixes = materialize(
        _select_rarest_shingles(
            shingles, count_shingles(docs, shingles, shingles_per_pass)
        )
    )
    context_margin = max(window_words - shingle_words, 0)
    documents, shingle_matches = find_shingles(
        docs, prefixes, context_margin, shingles_per_pass
    )
    occurrences = materialize(_find_window_occurrences(shingle_matches, prefixes))

    item_matches = join(
        occurrences.select(*ROW_KEY, "window").distinct(), item_windows, "window"
    )
    item_ids = item_matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    with_hits = join(
        documents,
        _merge_hit_spans(occurrences).join(item_ids, ROW_KEY),
        ROW_KEY,
        "left",
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return with_hits.select(
        *ROW_KEY,
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Check each document for overlap with `benchmark` (item_id, text).

    Returns (doc_id, n_words, n_hit, spans, item_ids, contaminated).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Words inside a matched window count as hits, and `spans` lists them as zero-based, half-open
    (start, end) ranges. A document is contaminated if it has hits and they make up at least
    `percent` percent of its words. The other settings, `shingle_words` and `shingles_per_pass`,
    affect the query plan but not the result.

    `item_ids` are deduplicated and sorted as strings. An item with no words matches nothing. An
    item with a null id produces hits but is not listed. A document with no words is never
    contaminated.
    """
    return _compute_contamination(docs, benchmark, **settings).drop(*ROW_KEY)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    report = _compute_contamination(docs, benchmark, **settings)
    contaminated_keys = materialize(report.where("contaminated").select(ROW_KEY))
    return join(to_keyed_rows(docs), contaminated_keys, ROW_KEY, "left_anti").select(
        "row.*"
    )
