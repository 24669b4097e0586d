"""Jobs that run each corpus operator on a full table and return one row of metrics and checksums per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.bpe import BytePairCodec
from clicklens.llm.decontamination import with_benchmark_overlap
from clicklens.llm.exact_dedup import collapse_white_space, group_exact_copies
from clicklens.llm.html_extraction import extract_main_text
from clicklens.llm.language_id import fit_language_identifier
from clicklens.llm.lm_scoring import fit_ngram_model
from clicklens.llm.pretokenizing import resolve_tokenizer_file
from clicklens.llm.simhash import group_near_copies
from clicklens.llm.substring_dedup import remove_repeated_passages
from clicklens.llm.token_store import read_documents, write_token_store
from clicklens.llm.toxicity import fit_toxicity_model
from clicklens.llm.training import assign_fold
from clicklens.sources.tables import Tables
from clicklens.storage import Scratch, resolve_output_dir

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def _array_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out the rest for evaluation."""
    docs = (
        Tables(spark, data_dir)
        .whole("documents")
        .select("doc_id", "text", "lang", (assign_fold(5) == 0).alias("held_out"))
    )
    identifier = fit_language_identifier(docs.where("NOT held_out"))
    return docs.withColumn("found", identifier.identify("text")).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.cross_entropy",
        "found.rejected",
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the multilingual byte-level BPE codec and hash the token ids and decoded text."""
    codec = BytePairCodec(
        spark, resolve_tokenizer_file(MULTILINGUAL_RANKS_FILE, tokenizer_dir)
    )
    round_trips = (
        Tables(spark, data_dir)
        .whole("documents")
        .select("doc_id", codec.round_trip("text").alias("coded"))
    )
    return round_trips.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        _array_sha256(F.col("coded.ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_copies(Tables(spark, data_dir).whole("documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained on 6/7 of the documents."""
    docs = Tables(spark, data_dir).whole("documents")
    held_out = assign_fold(7) == 2
    with Scratch() as scratch:
        model = fit_ngram_model(docs.where(~held_out), scratch)
        scored_docs = model.score(docs)
    annotated_docs = scored_docs.withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("bigint")}
    )
    return annotated_docs.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document, using 10-gram overlap."""
    docs, benchmark = (
        Tables(spark, data_dir).whole(name) for name in ("documents", "benchmark")
    )
    hit_count = F.size("overlap.hit_words").cast("bigint")
    return with_benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "overlap.n_words",
        hit_count.alias("n_hit"),
        F.size("overlap.item_ids").cast("bigint").alias("n_items"),
        _array_sha256(
            F.sort_array(F.col("overlap.item_ids").cast("array<string>"))
        ).alias("items_sha256"),
        (hit_count > 0).alias("contaminated"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep in each group."""
    groups = group_exact_copies(
        Tables(spark, data_dir).whole("documents"),
        F.sha2(collapse_white_space("text"), 256),
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("payload").alias("text_sha256")
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and hash each document's remaining text."""
    deduplicated_docs = remove_repeated_passages(
        Tables(spark, data_dir).whole("documents")
    )
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 80% of the labeled documents."""
    docs = Tables(spark, data_dir).whole("documents").select("doc_id", "text")
    held_out = assign_fold(5) == 0
    labels = (
        Tables(spark, data_dir)
        .whole("labels")
        .where(~held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    model = fit_toxicity_model(docs, labels)
    scored_docs = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = (
        Tables(spark, data_dir)
        .whole("pages")
        .select("page_id", "url", extract_main_text("html").alias("text"))
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as one compressed token id stream and return each document's offset, length and checksum."""
    path = resolve_output_dir(spark, output_dir)
    tokenizer_path = resolve_tokenizer_file(TRAINING_TOKENIZER_FILE, tokenizer_dir)
    write_token_store(
        Tables(spark, data_dir).whole("documents"),
        path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
