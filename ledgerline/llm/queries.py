"""Corpus jobs over a folder of Parquet tables, one function for each.

Every function takes (spark, folder) and returns a DataFrame over whole tables:
``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import contamination, html, jaccard, languages, lines, mixing, perplexity, ranking, token_files, tokens, urls
from ledgerline.session import run_folder

#: Host, path and verdict of the URL rules in use.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def balanced_dimensions() -> dict[str, Column]:
    """What a sample is balanced by."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.text_form(F.col("text"))}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each row by its id; null for a null id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents under the byte-level BPE vocabulary in TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(read(spark, folder, "documents"), file)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, folder, "pages"), rules)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their four-word n-grams."""
    return jaccard.similar_documents(read(spark, folder, "documents"), words=4, percent=85)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out of the training."""
    docs = read(spark, folder, "documents")
    scores = perplexity.score_texts(docs, fold("doc_id", 5) != 1)
    return scores.select("doc_id", F.coalesce(fold("doc_id", 5) == 1, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents; a quarter of them is held out of the training."""
    docs = read(spark, folder, "documents")
    found = languages.identify_languages(docs, languages.fit_languages(docs.where(fold("doc_id", 4) != 2)), keep=["doc_id"])
    return found.select("row.doc_id", F.coalesce(fold("row.doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return html.extract_main_text(read(spark, folder, "pages"))


def mixed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled so that small sources, languages and topics gain weight."""
    return mixing.sample_to_targets(read(spark, folder, "documents"), balanced_dimensions())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that an earlier document or line has."""
    return lines.drop_repeated_lines(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that documents share with the benchmark."""
    found = contamination.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    hits = contamination.hit_count(F.col("hits")).cast("long")
    return found.select("row.doc_id", F.octet_length("hits").cast("long").alias("n_words"), hits.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and where each document stands in them."""
    file, target = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), run_folder(spark, "token-ids")
    token_files.write_token_files(read(spark, folder, "documents"), file, target, end_id=1)
    found = token_files.read_token_files(spark, target)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 50)
