"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the last
return a subset of their input rows and preserve every column, whatever its name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.bpe import BytePairCodec
from clicklens.llm.decontamination import with_benchmark_overlap
from clicklens.llm.exact_dedup import group_exact_copies
from clicklens.llm.jobs import MULTILINGUAL_RANKS_FILE
from clicklens.llm.language_id import fit_language_identifier
from clicklens.llm.pretokenizing import resolve_tokenizer_file
from clicklens.llm.simhash import group_near_copies
from clicklens.llm.survivors import deduplicate_by_group
from clicklens.llm.texts import to_utf8_bytes
from clicklens.sources.tables import Tables
from clicklens.storage import Scratch, materialize


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages in ``lang``."""
    return docs.where(~fit_language_identifier(docs).identify("text")["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null is treated as empty."""
    return deduplicate_by_group(docs, group_exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster. Texts without words are duplicates."""
    return deduplicate_by_group(docs, group_near_copies)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    nested_docs = docs.select("text", F.struct("*").alias("row"))
    docs_with_overlap = with_benchmark_overlap(
        nested_docs, Tables(spark, sf_dir).whole("benchmark")
    )
    return docs_with_overlap.where(F.size("overlap.hit_words") == 0).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens`` and round-trip check. Null text has no tokens."""
    codec = BytePairCodec(spark, resolve_tokenizer_file(MULTILINGUAL_RANKS_FILE))
    return docs.select(
        "doc_id", "text", codec.round_trip("text").alias("coded")
    ).select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        (F.col("coded.decoded") == to_utf8_bytes("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet and deleted once the next one is written."""
    docs = raw_docs = Tables(spark, sf_dir).whole("documents")
    *filter_stages, (_, last_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in filter_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous_docs is not raw_docs:
                scratch.free(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))
