"""The corpus operators applied to the tables of a corpus folder.

Each function takes ``(spark, folder)`` and returns a DataFrame over the whole
table.  Tokenizer rank files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import (attribution, bpe, identifiers, infill, mixing, neardup, reputation, rules, topk,
                           toxicity)
from lakewatch.llm import templates as line_templates
from lakewatch.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Editorial decisions on hosts and paths, which go before the reputation.
URL_RULES = (
    reputation.Rule("net", "/", "block"),
    reputation.Rule("example.net", "/en/", "allow"),
    reputation.Rule("example.com", "/de/", "block"),
    reputation.Rule("org", "/fr/", "allow"),
)
TOXICITY_CATEGORIES = ("low_quality", "toxic")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = read_table(spark, folder, "pages")
    outcomes = pages.select(reputation.url_host(F.col("url")).alias("host"),
                            reputation.junk_page(F.col("html")).alias("bad"))
    return reputation.judge_urls(pages, reputation.host_reputation(outcomes), URL_RULES)


def token_digests(docs: DataFrame) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    coded = bpe.encode_documents(docs, bpe.rank_path(RANK_FILE))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``token_digests`` of the documents."""
    return token_digests(read_table(spark, folder, "documents"))


def fitted_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityChain:
    """The classifier chain fitted on the folder's labelled documents."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.fit_chain(read_table(spark, folder, "documents"), labels, TOXICITY_CATEGORIES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities of every document, and whether it counts as toxic."""
    chain = fitted_toxicity(spark, folder)
    return chain.score(read_table(spark, folder, "documents")).withColumn(
        "toxic", F.col("p_toxic") >= chain.cutoffs[TOXICITY_CATEGORIES.index("toxic")])


def document_sampling(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate and draw of every document for a tempered mix."""
    return mixing.mixing_plan(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, by four-word shingles."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, and how many were dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.without_recurring_lines(docs)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = identifiers.personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in identifiers.BASE_KINDS),
        F.sha2(identifiers.span_list(with_learned=False), 256).alias("base_sha256"),
        identifiers.span_list(with_learned=True).alias("spans"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return attribution.section_token_counts(read_table(spark, folder, "documents"), bpe.rank_path(RANK_FILE))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rules.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector id."""
    return topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts of every document for fill-in-the-middle training, with digests of the
    output and of the text restored from it."""
    cut = infill.fill_in_middle(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
