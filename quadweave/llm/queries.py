"""Predefined queries that each run an operator over a full table in a dataset folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.llm.decontamination import find_contamination
from quadweave.llm.documents import is_in_fold
from quadweave.llm.hard_negatives import mine_hard_negatives
from quadweave.llm.language_id import identify_languages, train_language_profiles
from quadweave.llm.language_model import train_language_model
from quadweave.llm.license_templates import KEY_PHRASE_TEMPLATES
from quadweave.llm.licenses import scan_licenses
from quadweave.llm.likelihood import score_texts
from quadweave.llm.mixing import mix_sources
from quadweave.llm.periodic_runs import collapse_runs
from quadweave.llm.quality import learn_quality, score_quality
from quadweave.llm.simhash import find_near_duplicates
from quadweave.llm.substrings import remove_repeats
from quadweave.llm.tokenization import encode_texts
from quadweave.llm.top_k import top_k
from quadweave.llm.toxicity import learn_toxicity, score_toxicity
from quadweave.llm.vectors import quantise
from quadweave.plans.ordering import with_global_row_number
from quadweave.sources.tables import read_table

# Weight schedules (start, middle and end of training), assigned to sources round-robin. The first
# decays, the second peaks midway and the third ramps up late; their mean weights are 5, 2 and 1.
CURRICULUM = [[7.0, 5.0, 3.0], [1.0, 3.0, 1.0], [0.0, 0.5, 3.0]]


def _is_held_out() -> Column:
    """Flag the third of the documents that is held out from classifier training."""
    return is_in_fold(1, 3).alias("held_out")


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)


def _words_digest() -> Column:
    """Return the SHA-256 of the words in `text`, joined by single spaces."""
    normalised = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return F.sha2(F.trim(normalised), 256)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the default SentencePiece model, with a round-trip check."""
    encoded = encode_texts(read_table(spark, folder, "documents"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    model = learn_toxicity(docs, _read_training_labels(spark, folder, "toxic"))
    return _to_predictions(score_toxicity(docs, model), 0.7)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the documents."""
    docs = read_table(spark, folder, "documents")
    is_held_out = is_in_fold(0, 10)
    model = train_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, _read_training_labels(spark, folder, "quality"))
    return _to_predictions(score_quality(docs, model), 0.5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vector = quantise(F.col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document mentions, with key phrase counts and positions."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    template_names = [template.name for template in KEY_PHRASE_TEMPLATES]
    phrase_matches = F.filter(
        matches, lambda match: match["template"].isin(template_names)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(phrase_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    deduplicated = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using profiles trained on two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_profiles(docs.where(~_is_held_out()))
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives for every 100th row of (vec_id, embedding, label)."""
    vector = quantise(F.col("embedding"), 256).alias("vector")
    vectors = embeddings.select("vec_id", "label", vector)
    return mine_hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document a 1.5-epoch curriculum uses, and its start position."""
    docs = read_table(spark, folder, "documents")
    sources = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    schedule_index = ((F.col("place") - 1) % len(CURRICULUM)).cast("int")
    schedules = sources.withColumn("schedule", F.get(F.lit(CURRICULUM), schedule_index))
    return mix_sources(docs, schedules, corpus_epochs=1.5, max_epochs=2).documents.drop(
        "source"
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repetitive run, and run and collapsed-text digests."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        is_more_repetitive = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(is_more_repetitive, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    top_run = F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    return (
        collapse_runs(docs)
        .withColumn("top", top_run)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "top.*",
            F.expr("1000 * top.length DIV top.period AS exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            _words_digest().alias("collapsed_sha256"),
        )
    )
