"""Five-stage pipeline that turns raw documents into token ids for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the
last return the `documents` schema and drop any extra columns. Empty input produces empty output,
and texts are never truncated. Nulls in `doc_id`, `lang`, `source` and `n_chars` do not affect
filtering and are preserved.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadweave.llm.decontamination import drop_contaminated
from quadweave.llm.language_id import filter_by_language, train_language_profiles
from quadweave.llm.simhash import drop_near_duplicates
from quadweave.llm.substrings import remove_repeats
from quadweave.llm.tokenization import encode_texts
from quadweave.plans.scratch import LoopState, scratch_scope
from quadweave.session import build_session
from quadweave.sources.snapshots import publish_output
from quadweave.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match one of the corpus languages with probability above 0.5.

    Language profiles are trained on rows with a non-null `lang`. Texts that are null, contain no
    letters or match no language are dropped. If no row has a `lang`, all rows are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs.select(COLUMNS), train_language_profiles(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Identical rows count as duplicates. Texts that are null or have no words form one cluster.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and update `n_chars` for modified texts.

    Documents with no words left are dropped, including duplicate rows that meet the minimum passage
    length. Documents that had no words to begin with are unchanged.
    """
    deduped_docs = remove_repeats(docs.select(COLUMNS)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_docs.withColumn("n_chars", n_chars).select(COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table.

    Texts that are null or have no words are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, parity, round_trip, n_tokens) per row. Null texts have no ids."""
    return encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Each stage's output is written as Parquet to the shared directory and read by the next stage.
    Once it is written, the stage's intermediate tables and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_state = LoopState(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs, _ = stage_state.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, publish the result as the `tokens` table, and print its paths."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="location to publish to")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        published = publish_output(args.output, {"tokens": run(spark, args.tables)})
    print(*published.tables["tokens"].paths)


if __name__ == "__main__":
    main()
