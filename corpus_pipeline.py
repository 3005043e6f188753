"""Prepare a corpus of documents for language-model training.

``run`` takes the ``documents`` table of a data folder through five stages. Each stage
works on all that the one before it kept, and its result is written before the next one
reads it, so a lost executor never sends a run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.language import with_languages
from aerolag.llm.mixing import mix_sources, mixed_rows, word_count
from aerolag.llm.repeated_text import whole_characters, without_repeats
from aerolag.llm.shingle_join import document_groups, row_key
from aerolag.llm.staging import packed, staged, unpacked, written_position
from aerolag.llm.token_merge import TOKENIZER_FILE, encoded_and_decoded
from aerolag.llm.piece_encoder import tokenizer_json
from aerolag.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that no language model accepts, and those without a letter."""
    rows = packed(docs, doc_id=F.col("doc_id"), text=F.col("text"), lang=F.col("lang"))
    return unpacked(with_languages(rows).where(~F.col("language.rejected")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id, once.

    Ids only choose within a group: a group without ids keeps one document as well, and
    different texts that share an id are all kept. Rows equal in id and text count once.
    """
    groups = document_groups(docs.select("doc_id", "text"))
    first = groups.where("doc_id <=> component_id").groupBy("group_key").agg(F.min("row_key").alias("row_key")).select("row_key")
    rows = packed(docs, doc_id=F.col("doc_id"), row_key=row_key(F.col("doc_id"), F.col("text")))
    return unpacked(rows.join(first, "row_key", "left_semi").dropDuplicates(["doc_id", "row_key"]))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that the corpus repeats out of every text; no document is dropped."""
    rows = without_repeats(packed(docs, text=F.col("text")))
    text = F.when(F.col("text").isNotNull(), whole_characters("cleaned.kept"))
    changed = rows.select("row", text.alias("text")).withColumn("row", F.col("row").withField("text", F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("row", F.col("row").withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))
    return unpacked(changed)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources by weight; small sources repeat, large ones are cut short.

    The rows are sorted, so that files and rows in them are written in the order of the mix.
    """
    return mixed_rows(mix_sources(docs, word_count(F.col("text"))))


def encode_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to.

    ``position`` rises in the order in which the mix was written; order by it to train in
    that order.
    """
    both = encoded_and_decoded(tokenizer_json(TOKENIZER_FILE), F.col("text")).alias("both")
    rows = docs.select(written_position(docs).alias("position"), "doc_id", "source", both)
    n_tokens = (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens")
    return rows.select("position", "doc_id", "source", n_tokens, "both.ids", "both.decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("mix", mix_to_weights),
    ("tokens", encode_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` of ``data_dir`` through all stages and return the last result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
