"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to its offsets in the templates. Each joined pair votes for
a diagonal: the document position where the template would start. An exact match puts all its votes
on one diagonal, while each inserted or deleted word shifts later votes to an adjacent diagonal.
Diagonals that a single match could span are merged into bands, and each band's spans are verified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quadweave.llm.documents import ROW_KEY
from quadweave.llm.license_templates import TEMPLATES, LicenseTemplate
from quadweave.llm.shingles import find_shingles, tokenize_words, with_shingles
from quadweave.plans.joins import join, semi_join
from quadweave.plans.scratch import materialize

_TEMPLATE_COLUMNS = ["template", "label", "length", "size", "min_score"]
_MATCH_KEY = [*ROW_KEY, *_TEMPLATE_COLUMNS]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return (`_TEMPLATE_COLUMNS`, offset, shingle, gram) for each template n-gram.

    A template shorter than `ngram_size` words produces a single n-gram.
    """
    rows = [F.struct(*map(F.lit, template)) for template in dict.fromkeys(templates)]
    schema = "array<struct<template: string, label: string, text: string, min_score: double>>"
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*rows).cast(schema))
    )
    tokenized_df = templates_df.withColumn(
        "words", tokenize_words(F.col("text"))
    ).where(F.size("words") > 0)
    length = F.size("words")
    sized_df = tokenized_df.withColumns(
        {"length": length, "size": F.least(length, F.lit(ngram_size))}
    )
    ngram = F.array_join(F.slice("words", F.col("offset") + 1, "size"), " ").alias(
        "gram"
    )
    return with_shingles(sized_df, "offset").select(
        *_TEMPLATE_COLUMNS, "offset", "shingle", ngram
    )


def _find_match_runs(positions: Column) -> Column:
    """Return (position, offset, words) for each run of consecutive n-gram matches on a diagonal."""

    def find_boundaries(step: int) -> Column:
        return F.sort_array(
            F.array_except(positions, F.transform(positions, lambda pos: pos + step))
        )

    def build_run(first: Column, last: Column) -> Column:
        offset = first - F.col("diagonal")
        n_words = last - first + F.col("size")
        return F.struct(
            first.alias("position"), offset.alias("offset"), n_words.alias("words")
        )

    return F.zip_with(find_boundaries(1), find_boundaries(-1), build_run)


def _group_into_diagonal_bands(
    occurrences_df: DataFrame, ngrams_df: DataFrame
) -> DataFrame:
    """Return one row per `run`, with the `band` of nearby diagonals it belongs to.

    A document-template pair is pruned if it shares too few n-grams to reach `min_score`.
    """
    votes_df = join(occurrences_df, ngrams_df, "shingle").where("context = gram")
    votes_df = materialize(votes_df.select(*_MATCH_KEY, "position", "offset"))
    ngram_counts_df = votes_df.groupBy(_MATCH_KEY).agg(
        F.count_distinct("offset").alias("n_grams")
    )
    votes_df = semi_join(
        votes_df,
        ngram_counts_df.where("n_grams * size / length >= min_score"),
        _MATCH_KEY,
    )
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    diagonals_df = votes_df.groupBy(*_MATCH_KEY, diagonal).agg(
        F.collect_set("position").alias("votes")
    )
    diagonal_window = Window.partitionBy(_MATCH_KEY).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    # The best possible match across a gap is the full template with `gap` words inserted.
    is_band_start = F.col("length") / (F.col("length") + gap) < F.col("min_score")
    band = F.count_if("opens").over(diagonal_window)
    banded_df = diagonals_df.withColumn("opens", is_band_start).withColumn("band", band)
    return banded_df.select(
        *_MATCH_KEY, "band", F.explode(_find_match_runs(F.col("votes"))).alias("run")
    )


def _band_window() -> WindowSpec:
    """Return a per-band window ordered by text position, scaled so a match spans at most 1."""
    scaled_position = F.col("run.position") * F.col("min_score") / (F.col("length") + 1)
    return Window.partitionBy(*_MATCH_KEY, "band").orderBy(scaled_position)


def _has_min_coverage(runs: Column) -> Column:
    """Check whether the runs cover at least `min_score` of the template, ignoring order."""

    def get_word_offsets(run: Column) -> Column:
        return F.sequence(run["offset"], run["offset"] + run["words"] - 1)

    template_ranges = F.array_distinct(
        F.transform(runs, lambda run: run.dropFields("position"))
    )
    n_covered = F.size(
        F.array_distinct(F.flatten(F.transform(template_ranges, get_word_offsets)))
    )
    return n_covered / F.col("length") >= F.col("min_score")


def _best_span(first_run: Column) -> Column:
    """Return (score, start, end) for the best chain of runs starting at `first_run`.

    Each run in a chain must advance in both the document and the template.
    """
    start = first_run["position"]
    length = F.col("length")

    def build_chain(run: Column, n_matched: Column) -> Column:
        end = run["position"] + run["words"]
        template_end = run["offset"] + run["words"]
        fields = (
            n_matched.alias("matched"),
            end.alias("end"),
            template_end.alias("template_end"),
        )
        return F.struct(*fields)

    def extend_chains(chains: Column, run: Column) -> Column:
        def count_matched_words(chain: Column) -> Column:
            overlaps = (
                chain["end"] - run["position"],
                chain["template_end"] - run["offset"],
            )
            gain = run["words"] - F.greatest(*overlaps, F.lit(0))
            return F.when(gain > 0, chain["matched"] + gain)

        return F.array_append(
            chains,
            build_chain(run, F.array_max(F.transform(chains, count_matched_words))),
        )

    def is_in_range(run: Column) -> Column:
        distance = run["position"] - start
        return (distance > 0) & (distance * F.col("min_score") < length)

    def to_span(chain: Column) -> Column:
        score = chain["matched"] / F.greatest(length, chain["end"] - start)
        return F.struct(
            score.alias("score"), start.alias("start"), chain["end"].alias("end")
        )

    initial_chains = F.array(build_chain(first_run, first_run["words"]))
    chains = F.aggregate(F.filter("runs", is_in_range), initial_chains, extend_chains)
    return F.array_max(F.transform(chains, to_span))


def _verify_spans(runs_df: DataFrame) -> DataFrame:
    """Return each `span` whose in-order matches cover `min_score` of both template and span.

    Each span starts at a run, and lookahead is limited to the maximum match length.
    """
    lookahead_runs = F.sort_array(
        F.collect_list("run").over(_band_window().rangeBetween(0, 1))
    )
    span = F.when(_has_min_coverage(F.col("runs")), _best_span(F.col("run")))
    verified_spans = F.filter(
        F.array(span), lambda candidate: candidate["score"] >= F.col("min_score")
    )
    return (
        runs_df.withColumn("runs", lookahead_runs)
        .withColumn("span", F.explode(verified_spans))
        .drop("runs")
    )


def _spans_overlap(left: Column, right: Column) -> Column:
    return (right["start"] < left["end"]) & (left["start"] < right["end"])


def _suppress_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Greedily select non-overlapping spans in each band, best first (non-maximum suppression).

    A span that outranks every span it overlaps is always selected. Dropping the spans it suppresses
    up front splits a long series of matches into small clusters that are resolved independently.
    """
    span = F.col("span")
    neighbor_window = _band_window().rangeBetween(-1, 1)

    def is_suppressed(neighbors: Column) -> Column:
        return F.exists(
            neighbors,
            lambda neighbor: _spans_overlap(span, neighbor) & (neighbor > span),
        )

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        has_overlap = F.exists(selected, lambda other: _spans_overlap(candidate, other))
        return F.when(has_overlap, selected).otherwise(
            F.array_append(selected, candidate)
        )

    spans_df = spans_df.withColumn("rivals", F.collect_list(span).over(neighbor_window))
    spans_df = spans_df.withColumn(
        "sure", F.when(~is_suppressed(F.col("rivals")), span)
    )
    spans_df = spans_df.withColumn(
        "rivals", F.collect_list("sure").over(neighbor_window)
    )
    preceding_window = _band_window().rowsBetween(Window.unboundedPreceding, -1)
    is_cluster_start = span["start"] >= F.max(span["end"]).over(preceding_window)
    spans_df = spans_df.where(~is_suppressed(F.col("rivals"))).withColumn(
        "opens", is_cluster_start
    )
    spans_df = spans_df.withColumn("cluster", F.count_if("opens").over(_band_window()))
    ranked_spans = F.sort_array(F.collect_list(span), asc=False).alias("spans")
    clusters_df = spans_df.groupBy(*_MATCH_KEY, "band", "cluster").agg(ranked_spans)
    selected_spans = F.aggregate("spans", F.slice("spans", 1, 0), append_if_disjoint)
    return clusters_df.select(*_MATCH_KEY, F.inline(selected_spans))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return (doc_id, n_words, matches), where each match is (start, end, template, label, score).

    Matches are sorted by position and may overlap. Positions are zero-based word offsets with an
    exclusive end. Matching ignores ASCII case and punctuation, and tolerates any number of inserted
    or deleted words as long as the score reaches the template's `min_score`.
    Texts and templates without words produce no matches. Every repetition of a phrase or notice is
    reported, and the cost stays linear in the text length even for very long texts.
    """
    ngrams_df = materialize(
        _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    )
    documents_df, occurrences_df = find_shingles(docs, ngrams_df, margin=0)
    spans_df = _suppress_overlapping_spans(
        _verify_spans(_group_into_diagonal_bands(occurrences_df, ngrams_df))
    )
    match = F.struct("start", "end", "template", "label", "score")
    matches_df = spans_df.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    joined_df = join(documents_df, matches_df, ROW_KEY, "left")
    return joined_df.select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )
