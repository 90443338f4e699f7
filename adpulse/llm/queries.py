"""Jobs over the stored tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes a session and the folder with the tables, reads them whole and returns the
full result with one row for each document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.contamination import contaminated, find_items, n_hit
from adpulse.llm.html_content import extract_main_text
from adpulse.llm.katz import score_texts
from adpulse.llm.language import name_languages
from adpulse.llm.line_quality import clean_lines
from adpulse.llm.near_duplicates import similar_components
from adpulse.llm.packing import pack
from adpulse.llm.quality_model import GOOD_FROM, learn_quality, quality
from adpulse.llm.toxicity import TOXIC_FROM, learn_toxicity, toxicity
from adpulse.llm.url_rules import judge_urls
from adpulse.session import read_table


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, chosen by their key, that models never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row for each: see ``pack``."""
    return pack(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are linked by near-equal text: see ``similar_components``."""
    return similar_components(read_table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in documents, with a digest of the items found in each."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be used: see ``judge_urls``."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of each document's lines and whether it is kept: see ``clean_lines``."""
    return clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page: see ``extract_main_text``."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    named = name_languages(docs, docs.filter(~held_out()))
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document and whether it is kept; no labels are used."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality(docs, learn_quality(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= GOOD_FROM)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, under a model of six sevenths of all documents."""
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~apart)
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
