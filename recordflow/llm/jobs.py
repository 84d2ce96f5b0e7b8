"""The corpus operators applied to the given tables, with their production parameters.

Each job is a function of ``(spark, root)``; ``root`` is the folder with the tables
``documents``, ``labels``, ``pages`` and ``embeddings``.  Jobs that learn hold out a
fold of the documents, so that ``held_out`` rows measure them.  Tokenizer files are
taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (bpe, embeddings, jaccard, language, lines, mixing, quality, seekable, token_counts,
                            toxicity, urls, whitening)
from recordflow.llm.columns import fold_of
from recordflow.session import read_table, scratch_path, stored

END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = [5, 2, 1]
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
# Parts of host names that mark unwanted sites.
UNWANTED_HOSTS = r"(?:^|[.-])(?:adult|casino|bets|pills|spam|ads)(?:[.-]|$)"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of ``root``; also lets executors import this package from the caller's path."""
    package = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", package)
    return read_table(spark, root, name)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as seekable files, read them back and sum them up."""
    files = seekable.write_tokens(table(spark, root, "documents"), scratch_path(spark, "tokens"),
                                  tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return seekable.read_tokens(spark, files, {"ids_crc32": "bigint"}, seekable.crc32_of)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = table(spark, root, "documents").select("doc_id", "text"), fold_of("doc_id", 5) == 0
    model = toxicity.learn_toxicity(docs, table(spark, root, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, held_out = table(spark, root, "documents").select("doc_id", "text"), fold_of("doc_id", 5) == 0
    model = quality.learn_quality(docs, table(spark, root, "labels"), ~held_out)
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a weighted mix of sources takes of every document."""
    return mixing.mix(table(spark, root, "documents"), SOURCE_WEIGHTS)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return jaccard.similar_groups(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs, held_out = table(spark, root, "documents"), fold_of("doc_id", 4) == 2
    filters = language.learn_languages(docs, ~held_out)
    return language.identify(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether counting rules and line labels keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labeller = lines.learn_lines(docs, table(spark, root, "labels"), F.lit(True))
    return lines.apply_rules(docs, labeller).drop("text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL rules, and a list of unwanted URLs, let a page pass.

    The list has the URLs that were seen with a junk page, and those on hosts whose
    names mark them as unwanted.  All spellings of a listed URL are blocked, whatever
    page came with them.
    """
    pages = table(spark, root, "pages")
    unwanted = urls.host_of(F.col("url")).rlike(UNWANTED_HOSTS) | urls.is_junk(F.col("html"))
    listed = stored(pages.where(unwanted).select(urls.canonical(F.col("url")).alias("listed_url")), "listed-urls")
    return urls.judge(pages, URL_RULES, listed)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors within each label, and which one of a group to keep."""
    return embeddings.near_vectors(table(spark, root, "embeddings"))


def document_sizes(spark: SparkSession, root: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it exceeds the context of a model."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                     CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitening.whiten(table(spark, root, "embeddings"))
