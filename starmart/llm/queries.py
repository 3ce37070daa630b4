"""Queries that run each corpus operator on a full source table with production parameters.

Each returns a compact report, with digests in place of text and token ids, that can be compared
across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    documents,
    exact_dedup,
    licenses,
    packing,
    secret_scan,
    sentence_pieces,
    simhash,
    substring_dedup,
    toxicity,
    vector_search,
)
from starmart.llm.vocabularies import BYTE_BPE, PIECE_BPE, vocabulary_path
from starmart.sources.parquet import source_path

END_OF_DOCUMENT_ID = 0
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
# Phrases whose exact matches are counted and located in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a source table."""
    return spark.read.parquet(source_path(source_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for documents in the 20% holdout set reserved for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, source_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, source_dir, "documents")
    model = toxicity.train_toxicity(docs, read_training_labels(spark, source_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of exact ``BASE_PHRASES`` matches.

    ``score`` is the normalised edit similarity of the best-matching notice, or 0 if there is none.
    """
    scanned = licenses.scan_licenses(read_table(spark, source_dir, "documents"))
    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    similarities = F.transform(
        "notices", lambda notice: 1 - notice.edits / F.length(notice.phrase)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of each embedding with an id divisible by 50."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding").alias("vector")
    )
    return vector_search.top_inner_products(
        vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, choosing the largest id as the one to keep."""
    return exact_dedup.find_duplicate_groups(
        read_table(spark, source_dir, "documents"), keep="largest"
    )


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches.

    A regex span covers the full match, so an assignment's span starts at the keyword.
    """
    scanned = secret_scan.scan_secrets(read_table(spark, source_dir, "documents"))
    scanned = scanned.withColumn("secrets", _expand_to_full_matches(F.col("secrets")))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            _count(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*secret_scan.PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of up to 1,024 tokens."""
    docs = read_table(spark, source_dir, "documents")
    sequences = packing.pack_documents(
        docs, vocabulary_path(BYTE_BPE), END_OF_DOCUMENT_ID
    )
    return packing.explode_chunks(sequences)


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document's SentencePiece ids (including the end id) and decoded text."""
    docs = read_table(spark, source_dir, "documents")
    return sentence_pieces.round_trip(docs, vocabulary_path(PIECE_BPE)).select(
        "doc_id",
        _count(F.col("ids")).alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of two.
    """
    docs = read_table(spark, source_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings repeated anywhere in the corpus."""
    deduped = substring_dedup.remove_duplicate_substrings(
        read_table(spark, source_dir, "documents"), min_bytes=200
    )
    n_bytes = F.octet_length(documents.text_bytes()).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        _count(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _expand_to_full_matches(secrets: Column) -> Column:
    def expand_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), secret.kind)
        start = secret.start - secret.lead
        fields = {"start": start, "rank": rank, "end": secret.end, "kind": secret.kind}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.sort_array(F.transform(secrets, expand_span))


def _format_spans(findings: Column, label_field: str) -> Column:
    formatted = F.transform(
        findings, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(formatted, ",")
