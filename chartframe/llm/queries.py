"""Ready-made corpus jobs over the tables ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm import imatch, licences, mixing, quality, rules, scoring, simhash, urls, warc
from chartframe.llm.common import WHITE_SPACE
from chartframe.llm.pieces import encode_and_decode
from chartframe.llm.token_counts import count_tokens
from chartframe.session import fresh_dir
from chartframe.sources.tables import load_table


def piece_model(folder: str | None = None) -> bytes:
    """The public sentencepiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def byte_tokenizer(folder: str | None = None) -> str:
    """The public byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grades from the labels: 0 for toxic texts, 1 for poor ones, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return load_table(spark, base_dir, "labels").select("doc_id", grade.alias("grade"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a language model that learns from six sevenths of them."""
    seventh = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(7))
    return scoring.score_texts(load_table(spark, base_dir, "documents"), piece_model(), seventh == 2)


def graded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade and selection of every document, without its text."""
    docs = load_table(spark, base_dir, "documents")
    return quality.grade_texts(docs, quality.fit_quality(docs, document_grades(spark, base_dir))).drop("text")


def ruled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    good = document_grades(spark, base_dir).where("grade = 2")
    return rules.apply_rules(docs, rules.likeness_weights(docs, good)).drop("text")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's subword ids and decoded text."""
    made = encode_and_decode(load_table(spark, base_dir, "documents"), piece_model())
    return made.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "corrected",
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load_table(spark, base_dir, "documents"))


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well fingerprints recognise a text whose second half was replaced by the next document's start."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    terms = imatch.lexicon(docs)
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    made = imatch.with_next(docs, {"mark": imatch.fingerprint(F.col("text"), terms)}).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "mark", "next_mark"
    )
    made = made.withColumn("edited_mark", imatch.fingerprint(F.col("edited"), terms))
    return made.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        imatch.as_text(F.col("mark")).alias("fingerprint"),
        imatch.as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        imatch.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        imatch.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.find_licences(load_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    size = F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+"))
    docs = load_table(spark, base_dir, "documents").select("doc_id", "source", size.alias("words"))
    made = mixing.mix_sources(docs, F.col("words"))
    return made.select("doc_id", "size", "source_size", "target", "taken", "source")


#: Rules for page URLs: a host with the beginning of a path, and the verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Parts of host names that mark advertising, adult, gambling and spam sites.
UNWANTED = ("adult", "ads-", "bets", "casino", "pills", "spam")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rules and else by a list of the corpus's unwanted hosts."""
    pages = load_table(spark, base_dir, "pages").select("page_id", "url")
    hosts = pages.select(urls.split_url(F.col("url"))[0].alias("host")).distinct()
    return urls.filter_urls(pages, URL_RULES, hosts.where(F.col("host").rlike("|".join(UNWANTED)))).drop("url")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, equal pages once, and list the archives' records."""
    folder = fresh_dir(spark, "warc")
    warc.write_pages(load_table(spark, base_dir, "pages"), folder)
    made = warc.read_archives(spark, folder, payload=False)
    return made.select(
        F.expr("try_cast(record_id as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers_to as long)").alias("refers_to"),
    )


def counted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, and how much of it fits into a context of 1,024 tokens."""
    return count_tokens(load_table(spark, base_dir, "documents"), byte_tokenizer(), 1024)
