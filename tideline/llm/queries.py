"""The operators over a folder of tables, with their production settings; each returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import mixing, packing, token_counts, token_files
from tideline.llm.fertility import judge_texts
from tideline.llm.licenses import scan_licenses
from tideline.llm.near_copies import near_copy_classes
from tideline.llm.repeats import remove_repeats
from tideline.llm.toxicity import held_out, learn_grammar, score_toxicity
from tideline.llm.vector_search import nearest
from tideline.llm.vectors import link_vectors
from tideline.session import scratch_dir
from tideline.sources.tables import load


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to a token folder, read it back, and give each document's place and checksum."""
    uri = scratch_dir(spark, "tokens")
    token_files.write_token_files(load(spark, data_dir, "documents"), uri, end_id=0)
    return token_files.read_token_files(spark, uri).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 ids."""
    return packing.pack_documents(load(spark, data_dir, "documents"), capacity=1024, end_id=2).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it passes 512."""
    return token_counts.count_tokens(load(spark, data_dir, "documents"), limit=512)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(load(spark, data_dir, "documents"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return link_vectors(load(spark, data_dir, "embeddings"), cosine=0.95)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every 50th id."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256.0)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur more than once."""
    rows = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"), length=400)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a grammar fitted on four fifths of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_grammar(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document names, if any."""
    return scan_licenses(load(spark, data_dir, "documents"))


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rules and need the tokens that their language usually needs."""
    return judge_texts(load(spark, data_dir, "documents")).drop("chars_per_token", "byte_share", "token_entropy")
