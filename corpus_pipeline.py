"""Turn a table of documents into packed token sequences for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
every stage's result and reads it again as the next one's documents. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewatch.llm import common_lines, languages, packing, repeated_bytes, similar_sets
from tablewatch.llm.disk import shuffles_removed_early
from tablewatch.llm.queries import tokenizer_file

#: Fifty words take 284 to 354 bytes in most documents; a passage of that length that occurs twice is cut.
PASSAGE_BYTES = 250


def _carrying(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that none clashes with those that a stage adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("carried"))


def _unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The given columns again, some of them changed."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")} | changed
    return docs.select(*((own[c] if c in own else F.col("carried").getField(c)).alias(c) for c in columns))


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; fill in missing language labels."""
    model = languages.fit(docs)
    found = languages.classify(_carrying(docs), model).where("accepted")
    return _unpacked(found, docs.columns, lang=F.coalesce("carried.lang", "lang_pred"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete blocks of lines that earlier documents hold; drop documents with nothing left."""
    cut = common_lines.drop_common_lines(_carrying(docs)).where("lines_removed = 0 or trim(text) <> ''")
    return _unpacked(cut, docs.columns, n_chars=F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_sets.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that occur more than once; drop documents with nothing left.

    A character that a cut splits goes with the cut.
    """
    cut = repeated_bytes.cut_repeats(_carrying(docs), PASSAGE_BYTES)
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    cut = cut.withColumn("text", F.when(F.size("removed") > 0, text).otherwise(F.col("text")))
    cut = cut.where("size(removed) = 0 or trim(text) <> ''")
    return _unpacked(cut, docs.columns, n_chars=F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("repeated-passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; results are kept below spark.checkpoint.dir."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("spark.checkpoint.dir must name a folder that the cluster shares")
    target = f"{shared}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with shuffles_removed_early(spark):
            stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
