"""Queries that run each operator with production settings on a directory of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from obralens.llm.bpe import BytePairCodec
from obralens.llm.corpus import read_corpus, resolve_tokenizer_path
from obralens.llm.decontamination import find_contamination
from obralens.llm.language_model import fit_language_model
from obralens.llm.line_dedup import remove_repeated_lines
from obralens.llm.near_duplicates import find_near_duplicate_groups
from obralens.llm.pages.extraction import extract_main_text, fit_general_extractor
from obralens.llm.token_files import TokenFileLayout, read_documents, write_token_files
from obralens.llm.top_k import SearchConfig, exact_top_k, quantise
from obralens.llm.toxicity import fit_to_flags
from obralens.sources.storage import new_work_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a suffix tree trained on an 80% split."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_language_model(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return exact_top_k(
        vectors.where(col("vec_id") % 50 == 0), vectors, SearchConfig(k=5)
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE))
    return codec.round_trip(
        read_corpus(spark, data_dir, "documents"), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_corpus(spark, data_dir, "pages"), fit_general_extractor()
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines, keeping the first occurrence."""
    documents = remove_repeated_lines(
        read_corpus(spark, data_dir, "documents")["doc_id", "text"]
    )
    return documents.select("doc_id", "text", "n_lines", "n_removed_lines")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity (0 to 2) and whether to reject it."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_to_flags(documents, read_corpus(spark, data_dir, "labels"))
    return model.score(documents).select(
        "doc_id", "toxic", "expected_severity", "toxic_probability", "grade"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files and read back each document's location."""
    output_dir = new_work_folder(spark, "token-files")
    documents = read_corpus(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        TokenFileLayout(end_id=0),
    )
    return read_documents(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
