"""From raw documents to a tokenised training mix.

``STAGES`` are applied in order.  Each takes ``(spark, docs, folder)`` and returns
a DataFrame, which is written as Parquet and read again as the next stage's
documents, so a lost executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import bpe, mixing, neardup, queries, templates
from lakewatch.session import remove_own_folder, work_dir
from lakewatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain does not reject.

    The chain is fitted on the folder's labelled documents.  A document goes when
    its probability of being toxic reaches the chain's cutoff.
    """
    chain = queries.fitted_toxicity(spark, folder)
    return chain.without(docs, "toxic")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines of recurring templates.

    ``n_chars`` follows the new text.  A document of nothing but such lines goes.
    """
    count = "n_dropped"
    while count in map(str.lower, docs.columns):
        count = f"_{count}"
    cleaned = templates.without_recurring_lines(docs, count=count)
    changed = F.col(count) > 0
    return (cleaned.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .drop(count))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return neardup.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose sources, languages and topics have tempered shares."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    coded = bpe.encode_documents(docs, bpe.rank_path(queries.RANK_FILE))
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    The written result lies in the session's checkpoint folder; what earlier
    stages wrote there is removed on the way.
    """
    docs, written = read_table(spark, folder, "documents"), None
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            remove_own_folder(spark, written)
        written = path
    return docs
