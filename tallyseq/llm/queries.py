"""Queries that run the text operators on a data directory with production settings. Each takes ``(spark, data_dir)``.

Full-text outputs are replaced with their SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseq.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_extraction,
    language_model,
    licenses,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from tallyseq.llm.corpus import in_fold, read_table
from tallyseq.sources.inputs import read_input
from tallyseq.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_WINDOWS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_no, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 35 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS wording
    FROM words
), counted AS (
    SELECT *, count(wording) OVER (PARTITION BY wording) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM judged WHERE NOT removed GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document and report the fraction of each template's words matched."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text, marking the largest doc_id in each group as kept."""
    groups = exact_dedup.find_copies(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document removal statistics."""
    deduped = suffix_dedup.remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("spans", "n_spans"),
        _digest("kept", "kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity under a trigram model trained on 6/7 of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = language_model.train(
        docs.filter(~held_out), scratch_folder(spark, "model"), order=3
    )
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once and return per-document removal statistics."""
    deduped = substring_dedup.remove_repeated_windows(
        _read_documents(spark, data_dir), window=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _digest("kept_text", "kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a classifier trained on 80% of the labels and apply per-language thresholds."""
    held_out = in_fold(0, 5)
    scored = toxicity.classify(
        _read_documents(spark, data_dir),
        read_input(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = simhash.near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    codec = bpe.BytePairCodec.from_file(TOKENIZER_FILE)
    return bpe.encode(
        _read_documents(spark, data_dir), codec, with_decoded=True
    ).select("doc_id", *token_summary())


QUERIES = (
    benchmark_leaks,
    main_texts,
    license_matches,
    exact_copies,
    repeated_bytes,
    language_model_scores,
    repeated_windows,
    toxicity_scores,
    simhash_groups,
    token_digests,
)


def token_summary() -> list[Column]:
    """Build expressions for the token count and the digests of the ``ids`` and ``decoded`` columns."""
    decimal_ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return [
        _count("ids", "n_tokens"),
        _digest(decimal_ids, "ids_sha256"),
        _digest("decoded", "decoded_sha256"),
    ]


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark texts as question-answer pairs."""
    return decontamination.as_completions(read_input(spark, data_dir, "benchmark"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _count(array_column: str, alias: str) -> Column:
    return F.size(array_column).cast("long").alias(alias)


def _digest(column: Column | str, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)
