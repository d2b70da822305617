"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables folder) and returns a DataFrame, which is written and
read again as the next stage's documents. All but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from flightlab.llm.common import WORD_PATTERN, among, read_table, save_and_reread

# Documents that share so many percent of their shingles are copies. The bands find 99.8 percent of
# the pairs that just reach it.
SIMILAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network, fitted on the labels table, does not reject."""
    scorer = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.keep_harmless(docs, scorer)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows that repeat with the same doc_id and text, one stays.
    """
    found = near_duplicates.near_duplicates(docs, SIMILAR_PERCENT)
    copies = save_and_reread(found.where("not kept").select("doc_id").distinct(), "copies")
    return among(docs, copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with credentials in its text replaced by a mark."""
    clean = secret_scan.redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares.

    A copy of a document is a row of its own. The document in which a source's budget ends is
    taken whole if at least half of it fits.
    """
    row, count = (max(docs.columns, key=len) + end for end in ("_row", "_copies"))  # names that docs does not have
    # Numbers are saved with the rows, as a doc_id may be null or repeated.
    docs = save_and_reread(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    text = F.coalesce("text", F.lit(""))
    mix = mixing.mix_sources(docs, F.regexp_count(text, F.lit(WORD_PATTERN)), mixing.quality_weight(text), row=row)
    copies = F.col("epochs") + (2 * F.col("part") >= F.greatest("size", F.lit(1))).cast("int")
    taken = save_and_reread(mix.select(row, copies.cast("int").alias(count)).where(F.col(count) > 0), "mixed")
    return (among(docs, taken, row, "inner")
            .withColumn(count, F.explode(F.sequence(F.lit(1), F.col(count))))
            .drop(row, count))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_and_reread(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
