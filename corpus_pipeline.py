"""Prepare a corpus for training: each stage works on the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm import contamination, languages, near_duplicates, pieces, quality
from mirrorcheck.session import fresh_path
from mirrorcheck.sources.store import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the corpus' tags know; null texts and those without a letter go.

    Without any tag all texts with a letter stay.
    """
    model = languages.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _columns(languages.identify(_whole(docs), model, "row").where("known"), docs)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score as good, by a model of the labelled ones; without any label all stay.

    Null and empty texts are scored as one empty passage.  Repeated rows share their score.
    """
    scored = quality.score(_whole(docs), quality.train(docs, read_table(spark, sf_dir, "labels")), "row")
    return _columns(scored.where(F.col("score") >= quality.GOOD), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates (five-word shingles, similarity 0.8).

    Of repeated rows with one ``doc_id`` one stays.  Documents without a ``doc_id`` can't be told
    apart and all stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = near_duplicates.find_duplicates(named).where("kept").select(F.col("doc_id").alias("first")).distinct()
    # The join leaves equal ids side by side, so that repeated rows go without another shuffle.
    firsts = named.join(kept, F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"])
    return firsts.union(docs.where("doc_id IS NULL"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item of 50 characters or more; shorter ones also occur by chance.

    Null and empty texts hold none and stay, as do repeated rows.
    """
    found = contamination.search_items(_whole(docs), read_table(spark, sf_dir, "benchmark"), "row", shortest=contamination.PROOF_CHARS)
    return _columns(found.where(F.size("items") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids with merge-dropout; null and empty texts have none, repeated rows are cut alike."""
    return pieces.encode(docs, pieces.piece_model()).drop("text")


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one value, ``row``, beside its text: stages decide on rows as they pass, without a join."""
    numbered = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    return numbered.select(F.struct("*").alias("row"), F.col(f"c{docs.columns.index('text')}").alias("text"))


def _columns(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents in ``row`` with the columns of ``docs``."""
    return found.select("row.*").toDF(*docs.columns)


STAGES = [
    ("language ID", keep_languages),
    ("quality classifier", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
