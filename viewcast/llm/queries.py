"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm import bpe, mixing, pii, url_filter
from viewcast.llm.centroids import cluster_vectors
from viewcast.llm.embedding_dedup import near_duplicate_vectors
from viewcast.llm.kneser_ney import fit_kneser_ney, with_perplexity
from viewcast.llm.language_id import fit_language_identifier, with_language
from viewcast.llm.minhash_dedup import find_near_duplicates
from viewcast.llm.quality_classifier import fit_quality_classifier, with_quality_score
from viewcast.llm.quality_rules import evaluate_quality
from viewcast.llm.scratch import limit_arrow_batches, stored
from viewcast.llm.sharding import assign_shards
from viewcast.llm.spelling import group_spelling_variants, word_occurrences
from viewcast.llm.tables import in_fold, read_corpus_table

# (action, host, path prefix)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Weights assigned to sources in round-robin order.
SOURCE_WEIGHTS = (1, 2, 3)
COUNTED_KINDS = ("email", "ip", "card", "phone")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary()
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    with limit_arrow_batches(spark):
        return stored(digests, "token-digests")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by sharing 85% of their three-word shingles."""
    with limit_arrow_batches(spark):
        return find_near_duplicates(
            read_corpus_table(spark, data_dir, "documents"), shingle_words=3, percent=85
        )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    identifier = fit_language_identifier(docs.filter("NOT held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), identifier).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the URL rules and the aliases that pages declare."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(
        pages.select("page_id", "url"),
        rules,
        url_filter.extract_declared_aliases(pages),
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        mixing.cycling_weights(*SOURCE_WEIGHTS),
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    return with_perplexity(
        docs, fit_kneser_ney(docs.filter("NOT held_out"), order=3)
    ).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return pii.with_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length and repetition, and whether it is an outlier for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "weight"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of one of three folds from training."""
    is_held_out = in_fold(1, 3)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return with_quality_score(docs, model).drop("text")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 16 clusters after three iterations, and add a SHA-256 digest of its centroid."""
    clustering = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        n_clusters=16,
        dimension=64,
        iterations=3,
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.members.withColumn(
        "centroid_sha256", F.lit(digests).cast("array<string>")[F.col("cluster")]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"),
        n_shards=24,
        columns=["doc_id", checksum],
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words with 6+ letters and 5+ occurrences to a form one edit away and at least 5x as frequent, if any."""
    return group_spelling_variants(
        word_occurrences(read_corpus_table(spark, data_dir, "documents"))
    )
