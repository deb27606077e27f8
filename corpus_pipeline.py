"""From raw documents to token files for training a language model.

``run`` applies the stages in order.  Each stage is a function of the session, the documents that
the stage before it kept, and the folder of tables; its result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.llm.decontamination import find_contamination
from assocflow.llm.language import identify_languages, train_languages
from assocflow.llm.mixing import document_sizes, plan_mix, word_counter
from assocflow.llm.near_duplicates import link_near_duplicates
from assocflow.llm.row_keys import free_name, with_row_keys
from assocflow.llm.token_files import tokenize_documents
from assocflow.sources.tables import read_table
from assocflow.workdir import collected_tables, cut_lineage, remove_tables


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """The distinct documents under a new key column, the same with that key as doc_id, and its name.

    Operators decide on the second, where every row is a document of its own.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_keys(docs, key)
    return keyed, keyed.withColumn("doc_id", F.col(key)), key


def _without(docs: DataFrame, marks: DataFrame, rejected: Column | str, key: str) -> DataFrame:
    """The documents whose key ``marks`` does not reject.  The rejected keys are stored first, so
    Spark knows their size when it chooses the join."""
    keys = cut_lineage(marks.where(rejected).select(F.col("doc_id").alias(key)), "rejected")
    return docs.join(keys, key, "left_anti").drop(key)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str, languages: list[str] | None = None) -> DataFrame:
    """Drop documents that hold no letter, the only ones of score 0, and those in other ``languages``.

    Without a list, all languages stay, also where no document is labelled and each is undetermined.
    """
    keyed, own, key = _keyed(docs)
    rejected = F.col("score") == 0
    if languages is not None:
        rejected |= ~F.col("lang_pred").isin(languages)
    return _without(keyed, identify_languages(own, train_languages(own)), rejected, key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed, own, key = _keyed(docs)
    return _without(keyed, link_near_duplicates(own), "NOT kept", key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    keyed, own, key = _keyed(docs)
    return _without(keyed, find_contamination(own, read_table(spark, folder, "benchmark")), "contaminated", key)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    keyed, own, key = _keyed(docs)
    plan = plan_mix(document_sizes(own))
    size, rule = free_name(keyed, "size"), free_name(keyed, "rule")
    counted = keyed.withColumn(size, word_counter(spark)(F.col("text")))
    copies = plan.copies(F.col(rule), F.col(key), F.col(size), F.lit(1)).cast("int")
    times = F.explode(F.array_repeat(F.lit(0), copies))
    return plan.join(counted, F.col("source"), rule).withColumn(rule, times).drop(key, size, rule)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, and return where each document lies in them."""
    return tokenize_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``.

    Once a stage's documents are stored, the tables that led to them are deleted.
    """
    docs, before = read_table(spark, folder, "documents"), []
    for name, stage in STAGES[:-1]:
        with collected_tables() as written:
            docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
        remove_tables(spark, before + written[:-1])
        before = written[-1:]
    return STAGES[-1][1](spark, docs, folder)
