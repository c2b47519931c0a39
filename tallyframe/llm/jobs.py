"""Jobs over whole tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    bpe,
    codebooks,
    decontamination,
    html_text,
    language_model,
    licenses,
    line_dedup,
    minhash,
    secrets,
    topk,
    toxicity,
    warc,
)
from tallyframe.llm.storage import new_folder, stored

#: One labelled document in so many is held out from learning.
FOLDS = 5
VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(folds: int = FOLDS, fold: int = 0) -> Column:
    """Whether a doc_id belongs to the documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def toxicity_lexicon(spark: SparkSession, source_dir: str) -> dict[str, float | None]:
    """Terms learned from the labels that are not held out."""
    labels = _table(spark, source_dir, "labels").where(~held_out())
    return toxicity.learn_lexicon(_table(spark, source_dir, "documents"), labels)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among the documents, one row per document."""
    return minhash.near_duplicates(_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, with the ones that the lexicon did not learn from marked."""
    lexicon = toxicity_lexicon(spark, source_dir)
    scored = _table(spark, source_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes tell both apart."""
    ranks = vocabulary()
    encoded = bpe.encode_documents(_table(spark, source_dir, "documents"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark with each item's text split into question and answer."""
    split = F.udf(decontamination.split_item, "question string, answer string")
    items = _table(spark, source_dir, "benchmark").where("text is not null")
    return items.select("item_id", split("text").alias("parts")).select("item_id", "parts.*")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return decontamination.contaminated(
        _table(spark, source_dir, "documents"), benchmark_items(spark, source_dir)
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, and all spans as text."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", html_text.article_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of the documents that an earlier document has already, with their offsets."""
    return line_dedup.repeated_passages(_table(spark, source_dir, "documents"))


def archived_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and resolve revisits to the responses they refer to."""
    pages = _table(spark, source_dir, "pages")
    folder = new_folder(pages, "archives")
    warc.write_archives(pages, folder)
    captures = warc.assemble(warc.read_records(spark, folder).drop("payload"))
    found = stored(
        captures.select(
            "capture_id",
            F.try_element_at("metadata.fields", F.lit("page-id")).try_cast("long").alias("page_id"),
            *(F.col(f"response.{c}").alias(c) for c in ("type", "refers_to", "payload_bytes", "payload_digest")),
        ),
        "captures",
    )
    held = found.where("type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("holder"),
        F.col("payload_bytes").alias("held_bytes"), F.col("payload_digest").alias("held_digest"),
    )
    return found.join(held, "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "held_digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("holder").alias("refers_to"),
    )


#: Whether a vector has a number in every component.
FINITE = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, in steps of 1/64."""
    vectors = _table(spark, source_dir, "embeddings").where(FINITE).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector")
    )
    return topk.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in the documents, one row per document and licence."""
    return licenses.find_licenses(_table(spark, source_dir, "documents"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four codes for every vector, in steps of 1/1024, with the error they leave for it and for all of its label."""
    vectors = _table(spark, source_dir, "embeddings").where(FINITE).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector")
    )
    coded, books = codebooks.compress(vectors)
    coded = stored(coded, "codes")
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document by a language model that learns from six in seven of them."""
    documents = _table(spark, source_dir, "documents")
    apart = held_out(7, 2)
    scored = language_model.score_texts(documents, documents.where(~apart))
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])
