"""Queries that run the corpus operators with production settings on a standard data directory.

The directory contains the tables ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, sha2, trim

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.llm.corpus import spread, store, sanitize_text, filter_by_ids
from cardsieve.llm.decontamination import Decontaminator
from cardsieve.llm.jaccard_join import JaccardJoin
from cardsieve.llm.language_id import LanguageModel
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.quality_classifier import QuadraticDiscriminant, text_features
from cardsieve.llm.quality_rules import QualityRules, log_ratios
from cardsieve.llm.substring_dedup import SubstringDedup
from cardsieve.llm.token_store import TokenStore
from cardsieve.llm.tokens import TokenEncoder
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import read_table

_CHECKSUM = "crc32(ids) AS ids_crc32"


def _in_fold(fold: int, num_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}").alias("held_out")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    cleaned = SubstringDedup().remove(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(sanitize_text(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and closest benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    leaks = Decontaminator().leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        *aliased_columns(
            n_items="count(*)",
            similarity="max(similarity)",
            item_id="min_by(item_id, struct(-similarity, item_id))",
        )
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna({"n_items": 0, "similarity": 0.0})
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "similarity", "item_id"
        )
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    encoder = TokenEncoder(spark, "word_bpe_49k.json", end_id=1)
    return pack_documents(read_table(spark, data_dir, "documents"), encoder).selectExpr(
        "doc_id", "start", "length", _CHECKSUM, "doc_tokens", "sequence_id", "offset"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using those labelled good as the trusted set."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    trusted = filter_by_ids(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    rules = QualityRules(log_ratios(trusted, docs))
    return docs.select("doc_id", rules.judge().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one of five folds held out from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(0, 5)
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    predictions = spread(docs).select(
        "doc_id", "held_out", model.predict().alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return token counts and checksums."""
    token_store = TokenStore(spark, new_folder(spark, "tokens"))
    encoder = TokenEncoder(spark, "byte_bpe_50k.json", end_id=2)
    token_store.write(read_table(spark, data_dir, "documents"), encoder)
    return token_store.read().selectExpr("doc_id", "start", "n_tokens", _CHECKSUM)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's quality, with one of four folds held out from training."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    features = store(
        docs.select("doc_id", _in_fold(2, 4), text_features().alias("features"))
    )
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    training_data = features.filter("NOT held_out").join(labels.distinct(), "doc_id")
    score = QuadraticDiscriminant.fit(training_data).score()
    scored = features.select("doc_id", "held_out", score.alias("score"))
    return scored.selectExpr("*", "int(score >= 0.7) AS predicted")
