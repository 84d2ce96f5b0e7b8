"""From raw documents to token ids: the corpus operators as a pipeline.

:data:`STAGES` lists the stages in order.  Each is a function of ``(spark, docs, root)``
that returns a DataFrame; ``root`` is the folder with the tables, of which ``documents``
is the first input.  All but the last return the columns of ``documents``.  :func:`run`
writes every stage's result as Parquet in the shared work folder and passes on what it
reads back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import bpe, jaccard, language, mixing, toxicity
from recordflow.llm.jobs import SOURCE_WEIGHTS, table, tokenizer_file
from recordflow.session import stored

# A document is rejected if less than this share of its trigrams is typical of one language.
LEAST_LANGUAGE_SHARE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled documents have; ``lang`` stays as it was."""
    filters = language.learn_languages(table(spark, root, "documents"), F.lit(True))
    found = language.identify(docs, filters)
    return found.where((F.col("lang_pred") != language.UNKNOWN)
                       & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    model = toxicity.learn_toxicity(table(spark, root, "documents"), table(spark, root, "labels"), F.lit(True))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of similar documents."""
    return jaccard.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The parts of documents that the mix takes, once for each time it takes them.

    ``text`` holds the words taken, with the white space before them, and ``n_chars``
    its length.
    """
    return mixing.take_texts(docs, mixing.mix(docs, SOURCE_WEIGHTS)).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "lang", "source", "ids", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
