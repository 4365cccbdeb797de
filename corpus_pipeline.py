"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve the input columns, regardless of their names.

Null or empty input text passes through every stage and produces no tokens. Text is never truncated.
Ties are broken by the smallest id, with nulls last. Rows with the same id and text are treated
identically until near-deduplication keeps one of them. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from obralens.llm.bpe import BytePairCodec
from obralens.llm.corpus import (
    read_corpus,
    load_or_build_table,
    fingerprint_tables,
    resolve_tokenizer_path,
)
from obralens.llm.decontamination import find_contamination
from obralens.llm.line_dedup import remove_repeated_lines
from obralens.llm.near_duplicates import drop_near_duplicates
from obralens.llm.queries import RANKS_FILE
from obralens.llm.toxicity import fit_to_flags
from obralens.session import build_session
from obralens.sources.storage import exists, new_work_folder

TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a severity model trained on the labels in `sf_dir`."""
    model = fit_to_flags(
        *(read_corpus(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return model.score(_wrap_documents(docs)).where("NOT toxic").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, update `n_chars`, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(_wrap_documents(docs, without_text=True))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed_lines") > 0, length("text"))
        n_chars = n_chars.cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", coalesce(n_chars, "document.n_chars"))
    has_text_left = (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    return (
        deduped_df.where(has_text_left)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in `sf_dir`."""
    flagged_df = find_contamination(
        _wrap_documents(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document; `lossless` flags whether `token_ids` decode to the original text."""
    encoded_df = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE)).round_trip(
        docs
    )
    lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to shared storage."""
    *_, encoded_df = run_stages(spark, sf_dir).values()
    return encoded_df


def run_stages(
    spark: SparkSession, sf_dir: str, work: str | None = None
) -> dict[str, DataFrame]:
    """Return each stage's output, materialized under `work` (default: a new shared directory).

    Rerunning with the same `work` resumes after the last completed stage, unless any file in
    `TABLES` has changed. Use a new directory after modifying the stages.
    """
    if work:
        work_dir = f"{work}/{fingerprint_tables(spark, sf_dir, TABLES)}"
    else:
        work_dir = new_work_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    stage_outputs = {}
    for name, stage in STAGES:
        docs = load_or_build_table(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        stage_outputs[name] = docs
    return stage_outputs


def main() -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder to store the token ids in, as Parquet"
    )
    parser.add_argument(
        "--work", help="shared folder for the stages, from which a rerun resumes"
    )
    options = parser.parse_args()
    spark = build_session()
    if exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    stage_outputs = run_stages(spark, options.tables, options.work)
    *_, encoded_df = stage_outputs.values()
    encoded_df.write.parquet(options.output)
    for name, docs in stage_outputs.items():
        print(f"{name} kept {docs.count():,} documents")


def _wrap_documents(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Select id and text, nesting the full row in `document` to avoid column name collisions."""
    document = struct("*")
    if without_text:
        document = document.withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", document.alias("document"))


if __name__ == "__main__":
    main()
