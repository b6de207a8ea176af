"""The corpus operators as jobs over a folder of tables, each of ``(spark, folder)``.

The folder holds ``documents``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.llm import (
    common_lines,
    exact_search,
    graph_search,
    languages,
    licence_scan,
    main_text,
    packing,
    personal_data,
    pieces,
    repeated_bytes,
    resampling,
    similar_sets,
    token_links,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = _documents(spark, folder)
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    docs = docs.select("doc_id", "text", "lang", F.coalesce(part == 2, F.lit(False)).alias("held_out"))
    model = languages.fit(docs.where("not held_out"))
    return languages.classify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document holds."""
    return common_lines.drop_common_lines(_documents(spark, folder)).select("doc_id", "text", "lines_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all passages of 400 bytes that occur elsewhere are cut."""
    cut = repeated_bytes.cut_repeats(_documents(spark, folder).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by 80 percent."""
    return similar_sets.similar_groups(_documents(spark, folder))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, counted and summed up, and whether they decode to the same text."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = _documents(spark, folder).select("doc_id", "text", pieces.encode(F.col("text"), model).alias("ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        pieces.decode(F.col("ids"), model).eqNullSafe(F.col("text")).alias("restored"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences among whole documents and their lines."""
    return licence_scan.scan(_documents(spark, folder))


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, from small-world graphs."""
    return graph_search.nearest(_embeddings(spark, folder), F.col("vec_id") % 20 == 0)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The exact 20 largest products of every twentieth vector, over components in steps of 1/64."""
    return exact_search.exact_top(_embeddings(spark, folder), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what its form gives away, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, folder))
    of_kind = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(number).alias(f"n_{kind}") for number, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.written_spans("known"), 256).alias("base_sha256"),
        personal_data.written_spans("spans").alias("spans"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight for resembling the benchmark texts, and the rank of the five percent drawn."""
    return resampling.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_links.link_tokens(_documents(spark, folder), *files)
