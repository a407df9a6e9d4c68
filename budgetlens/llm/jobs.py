"""Corpus operators bound to a folder of tables: each function takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.llm.benchmark_overlap import with_benchmark_matches
from budgetlens.llm.byte_pairs import with_token_ids
from budgetlens.llm.language_model import fit_language_model, score_texts
from budgetlens.llm.languages import fit_language_filters, with_language
from budgetlens.llm.main_text import with_main_text
from budgetlens.llm.near_copies import near_copies
from budgetlens.llm.neighbours import nearest_neighbours
from budgetlens.llm.personal_data import KINDS, with_personal_data
from budgetlens.llm.repeated_spans import remove_repeated_spans
from budgetlens.llm.shards import stratified_shards
from budgetlens.llm.source_divergence import source_divergence
from budgetlens.llm.tables import open_table, written
from budgetlens.llm.vector_codes import codebooks_digest, vector_codes
from budgetlens.llm.vector_copies import vector_copies


def held_out(doc_id: str, parts: int) -> Column:
    """Whether a document is kept from learning: one part of ``parts``, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 2


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of equal row counts, each with the corpus's mixture of sources."""
    return stratified_shards(open_table(spark, base_dir, "documents"), shards=8)


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document holds, as digests."""
    cut = remove_repeated_spans(open_table(spark, base_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words and items of the benchmark that it repeats, ten words or more at a time."""
    docs = open_table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, open_table(spark, base_dir, "benchmark"), window=10)
    ids = F.array_join(F.array_sort(F.col("matched_items").cast("array<string>")), ",")
    hit = F.aggregate("matched_words", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", F.col("word_count").alias("n_words"), hit.alias("n_hit"),
        F.size("matched_items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near-copies, 80 % or more alike in shingles of five words."""
    return near_copies(open_table(spark, base_dir, "documents"), similarity=0.8, size=5)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = open_table(spark, base_dir, "documents").withColumn("held_out", held_out("doc_id", 4))
    found = with_language(docs.select("doc_id", "text", "held_out"), fit_language_filters(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = with_token_ids(open_table(spark, base_dir, "documents").select("doc_id", "text"), file, decode=True)
    return tokens.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(open_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from six sevenths of them."""
    docs = open_table(spark, base_dir, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id", 7)))
    return score_texts(docs, model).select(
        "doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = with_personal_data(open_table(spark, base_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("all_spans").alias("spans"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = with_main_text(open_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_wording(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(open_table(spark, base_dir, "documents"), min_docs=30, prior=5, top=50)


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of four bytes for every vector, with its error and that of its label."""
    coded, books = vector_codes(open_table(spark, base_dir, "embeddings"), parts=4, entries=256, turns=4)
    # written, so that its true size decides how it is joined
    by_label = written(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def vector_copy_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its number of near-copies of the same label and the smallest vec_id of its component."""
    return vector_copies(open_table(spark, base_dir, "embeddings"), similarity=0.98)
