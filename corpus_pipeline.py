"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of standard tables.
Every stage except the last returns the retained documents with their input columns. Empty input
produces empty output. Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cardsieve.llm.corpus import (
    deduplicate_by_id,
    spread,
    store,
    filter_by_ids,
    workspace,
)
from cardsieve.llm.decontamination import Decontaminator
from cardsieve.llm.jaccard_join import JaccardJoin
from cardsieve.llm.language_id import LanguageModel
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.substring_dedup import SubstringDedup
from cardsieve.llm.tokens import TokenEncoder
from cardsieve.session import start_session
from cardsieve.sources.scratch import scratch_scope
from cardsieve.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``lang`` and keep documents scoring above ``MIN_LANGUAGE_SCORE``.

    Null texts and texts with no letters are dropped. If no row has a ``lang``, all are dropped.
    """
    model = LanguageModel.fit(docs)
    return spread(docs).filter(model.predict()["score"] > MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ID and keep the document with the lowest ID in each near-duplicate cluster."""
    duplicates = JaccardJoin().components(docs).filter("doc_id != component_id")
    return filter_by_ids(deduplicate_by_id(docs), duplicates, "left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, dropping documents left with no words."""
    cleaned = SubstringDedup().clean(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning chunks with token IDs and positions."""
    chunks = pack_documents(docs, TokenEncoder(spark, "word_bpe_49k.json", end_id=1))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as result_path:
            docs = store(stage(spark, docs, sf_dir), result_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(start_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
