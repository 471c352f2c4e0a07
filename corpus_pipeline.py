"""Corpus pipeline: reject toxic texts, drop near copies and repeated strings, mix the sources, pack sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.mixing import mix_sources, repeat_documents
from tideline.llm.near_copies import near_copy_classes
from tideline.llm.packing import pack_documents
from tideline.llm.repeats import remove_repeats
from tideline.llm.store import stored
from tideline.llm.toxicity import learn_grammar, score_toxicity
from tideline.sources.tables import load


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    scored = score_toxicity(docs, learn_grammar(docs, load(spark, sf_dir, "labels")))
    return scored.filter("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-copy class, that with the smallest id; documents without an id stay.

    Different texts may carry the same id, so documents are told apart by id and text together.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    classes = near_copy_classes(docs.filter("doc_id is not null").select(key.alias("doc_id"), "text"))
    kept = classes.filter("doc_id = class_id").select(F.col("doc_id").alias("key")).distinct()
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    once = docs.select(key.alias("key"), whole.alias("doc")).join(kept, "key", "left_semi").dropDuplicates(["key"])
    return once.select("doc.*").union(docs.filter("doc_id is null"))


def beside_text(docs: DataFrame) -> DataFrame:
    """Documents with all columns but the text in ``doc``, where no name can clash with those that an operator adds."""
    return docs.select("doc_id", "source", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"))


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with their ``columns`` again and their new ``text``, which ``n_chars`` follows."""
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.select("doc.n_chars").schema[0].dataType).alias("n_chars")}
    return docs.select(*(own.get(c, F.col(f"doc.`{c}`")) for c in columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that the corpus repeats; those left without text go.

    That is about 50 tokens.  A cut may split a character; its remaining bytes are dropped.
    """
    cut = remove_repeats(beside_text(docs), length=200)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    return with_text(cut.filter((F.col("n_removed") < F.col("n_bytes")) | (F.col("n_bytes") == 0)).withColumn("text", text), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as the target weights of their sources ask."""
    return with_text(repeat_documents(mix_sources(beside_text(docs))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece in sequences of 1024 ids."""
    return pack_documents(docs, capacity=1024, end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("reject_toxic", reject_toxic),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeats", cut_repeats),
    ("mix_sources", mix),
    ("pack_sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each but the last is stored before the next begins."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
