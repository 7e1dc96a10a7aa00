"""Queries that apply each operator to a full table and return compact, auditable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from tagtally.llm.decontamination import find_contamination
from tagtally.llm.jaccard import near_duplicate_groups
from tagtally.llm.language import LanguageModel
from tagtally.llm.license_templates import COMMON_NAMES, TEMPLATES
from tagtally.llm.licenses import find_license_spans
from tagtally.llm.mixing import plan_mix, cyclic_weights
from tagtally.llm.repeats import remove_repeats
from tagtally.llm.tables import read_documents, read_table
from tagtally.llm.text import (
    DOCUMENT_KEY,
    select_with_document_key,
    encode_utf8,
    word_count,
)
from tagtally.llm.token_files import load_encoder, read_token_files, write_token_files
from tagtally.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tagtally.llm.vector_search import ApproximationFile, to_fixed_point
from tagtally.operators.skew import null_safe_join
from tagtally.storage import new_scratch_folder

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

EMBEDDING_SCALE = 1024
QUERY_ID_MODULUS = 100
NUM_NEIGHBOURS = 10

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

NUM_FOLDS = 5


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license ``labels`` and best match ``score`` (0 if none).

    ``n_base`` counts mentions of the three most common licenses. For those mentions, the report
    also includes the first and last zero-based start offsets in words, and their ``base_labels``.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    is_common_license = col("template").isin(
        [TEMPLATES.index(name) for name in COMMON_NAMES]
    )
    license_stats = (
        find_license_spans(documents, TEMPLATES)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_if(is_common_license).alias("n_base"),
            F.min(when(is_common_license, col("start")))
            .cast("bigint")
            .alias("first_word"),
            F.max(when(is_common_license, col("start")))
            .cast("bigint")
            .alias("last_word"),
            _join_sorted(collect_set(when(is_common_license, col("label")))).alias(
                "base_labels"
            ),
            _join_sorted(collect_set("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = select_with_document_key(
        documents, word_count("text").alias("n_words")
    )
    return (
        null_safe_join(word_counts, license_stats, DOCUMENT_KEY, "left")
        .drop("text_hash")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document (``taken``) with cyclic source weights 1, 2 and 3."""
    documents = read_documents(spark, data_dir)
    return plan_mix(documents, SOURCE_WEIGHTS).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 400-byte substrings."""
    cleaned = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for embeddings whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", to_fixed_point("embedding", EMBEDDING_SCALE).alias("vector")
    )
    index = ApproximationFile.build(vectors)
    return index.neighbours(col("vec_id") % QUERY_ID_MODULUS == 0, NUM_NEIGHBOURS)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark n-grams, and from which items."""
    documents = read_documents(spark, data_dir)
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    word_counts = select_with_document_key(
        documents, word_count("text").alias("n_words")
    )
    items = coalesce(col("items").cast("array<string>"), array())
    return null_safe_join(word_counts, matches, DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce(_total_span_length("spans"), lit(0)).alias("n_hit"),
        size(items).cast("bigint").alias("n_items"),
        sha2(_join_sorted(items), 256).alias("items_sha256"),
        isnotnull("spans").alias("contaminated"),
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read them back and summarize each document."""
    return tokenize_and_audit(read_table(spark, data_dir, "documents"))


def tokenize_and_audit(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files to ``path`` or a scratch folder, and summarize each stored document."""
    spark = documents.sparkSession
    path = path or new_scratch_folder(spark, "tokens").path
    write_token_files(
        documents, path, load_encoder(TOKENIZER_FILE, by_word=True), EOS_TOKEN_ID
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds ``held_out`` from training."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    documents = read_documents(spark, data_dir).withColumn("held_out", fold == 0)
    model = LanguageModel.fit(documents.filter(~col("held_out")))
    return model.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def _join_sorted(values: Column) -> Column:
    return array_join(sort_array(values), ",")


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
