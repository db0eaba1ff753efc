"""Turn raw documents into training tokens: filter toxic text, deduplicate, decontaminate, then tokenise.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. Filtering stages return the retained rows unchanged and preserve all input
columns, regardless of name. Null texts are treated as empty, null ids and languages are allowed, texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyseq.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from tallyseq.llm.corpus import in_fold, read_table
from tallyseq.llm.queries import TOKENIZER_FILE, benchmark_items, token_summary
from tallyseq.sources.inputs import read_input
from tallyseq.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, holding out 20% of labels for evaluation."""
    return toxicity.drop_toxic(
        docs, read_input(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping a single row with the largest doc_id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts transitively by SimHash Hamming distance <= 3, keeping one row each with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    return decontamination.decontaminate(docs, benchmark_items(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning doc_id, n_tokens, digests of the token ids and decoded text, and the token ids."""
    encoded = bpe.encode(
        docs, bpe.BytePairCodec.from_file(TOKENIZER_FILE), with_decoded=True
    )
    return encoded.select("doc_id", *token_summary(), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
