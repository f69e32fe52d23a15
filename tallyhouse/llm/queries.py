"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal
from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard import SimilarityConfig, cluster_similar_documents
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.packing import pack_documents, explode_pieces
from tallyhouse.llm.quality import resample
from tallyhouse.llm.side_tables import semi_join_ids
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tallyhouse.llm.url_filter import filter_urls
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.sources.tables import read_table, repartition_for_parsing
from tallyhouse.storage import materialize, resolve_output_folder

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Selects the 25% of documents that are held out from language model training.
HELD_OUT_PREDICATE = "crc32(binary(string(doc_id))) % 4 = 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"))


def approved_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are labelled as high quality and not labelled as toxic."""
    return semi_join_ids(docs, labels.where("quality = 1 AND NOT toxic <=> 1"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares, and their most restrictive terms."""
    return scan_licenses(read_documents(spark, data_dir))


def page_verdicts(spark: SparkSession, data_dir: str, rules=URL_RULES) -> DataFrame:
    """Allow or block each page according to the rules that match its URL and its aliases."""
    values = ", ".join(f"({', '.join(map(literal, rule))})" for rule in rules)
    rules_df = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return filter_urls(read_table(spark, data_dir, "pages"), rules_df)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least half of a benchmark item, with the matching passages."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest other vectors for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` split."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.where(f"NOT ({HELD_OUT_PREDICATE})"))
    predictions = identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 90% Jaccard similarity on 3-word shingles."""
    config = SimilarityConfig(shingle_words=3, min_percent=90)
    return cluster_similar_documents(read_documents(spark, data_dir), config)


def with_token_digests(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Replace ``ids`` and ``decoded`` with SHA-256 digests, for comparing two tokenizations."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(replace(string(ids), ' ', ''), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_columns,
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its ids and of the decoded text."""
    docs = read_documents(spark, data_dir)
    return with_token_digests(encode_documents(docs, tokenizer_path, with_decoded=True))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC archives, and list the records read back from them."""
    output_dir = str(resolve_output_folder(spark, output, "archived_pages"))
    pages = read_table(spark, data_dir, "pages")
    write_archives(
        pages.selectExpr("page_id", "url", "binary(string(html)) AS payload"),
        output_dir,
    )
    headers = materialize(read_archives(spark, output_dir, with_payloads=False))
    return resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write each document's token ids to a token store, read them back by key and checksum them."""
    output_dir = str(resolve_output_folder(spark, output, "stored_tokens"))
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, output_dir, end_id, tokenizer_path)
    stored = TokenStore.open(spark, output_dir).read(docs, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_sample(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Weight each document by its similarity to the approved ones, and flag those sampled."""
    docs = read_documents(spark, data_dir)
    return resample(
        docs, approved_documents(docs, read_table(spark, data_dir, "labels")), k
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences, and return each piece's position and token id checksum."""
    sequences = pack_documents(
        read_documents(spark, data_dir), capacity, end_id, tokenizer_path
    )
    return explode_pieces(sequences).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )
