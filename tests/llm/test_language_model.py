import math
import shutil
from collections import Counter, defaultdict

import pytest

from tallyseq.llm import language_model
from tallyseq.llm.language_model import LanguageModel, estimate_discounts
from tests.llm.made_up import documents, given, make_edge_case_documents, generate_text
from tests.support import collect_sorted_rows


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in reference_tokenize(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in (1, 2, 3, 4))
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                follower_counts.total(),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in follower_counts.values()
                ),
            )
            for context, follower_counts in self.followers.items()
        }

    def ngrams(self, text):
        padded = ["start"] * (self.order - 1) + reference_tokenize(text)
        return zip(*(padded[shift:] for shift in range(self.order)))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]][ngram[-1]],
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def row(self, text):
        counts = [self.words[token] for token in reference_tokenize(text)]
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        base_score = sum(
            math.log10((count + 1) / (self.words.total() + len(self.words) + 1))
            * occurrences
            for count, occurrences in Counter(counts).items()
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            score,
            10 ** (-score / len(counts)),
            base_score,
        )


def assert_scores_match(spark, model_dir, training_rows, eval_texts, order):
    language_model.train(documents(spark, training_rows), model_dir, order)
    result = language_model.score(
        documents(spark, enumerate(eval_texts)), LanguageModel.load(spark, model_dir)
    )
    reference = ReferenceKneserNey([text for _, text in training_rows], order)
    assert collect_sorted_rows(result) == [
        pytest.approx((doc_id, *reference.row(text)), rel=1e-9)
        for doc_id, text in enumerate(eval_texts)
    ]


def test_scores_match_reference_on_edge_cases(either_spark, folder):
    eval_texts = [text for _, text in make_edge_case_documents()] + [
        generate_text(77, 200),
        "never seen words",
    ]
    assert_scores_match(
        either_spark, folder, make_edge_case_documents(), eval_texts, order=3
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_for_each_ngram_order(spark, folder, order):
    rows = given("documents", "doc_id", "text")
    assert_scores_match(
        spark, folder, rows[:150], [text for _, text in rows[140:]], order
    )


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKneserNey([generate_text(1, 3000), generate_text(2, 40)], 3)
    for context in [
        ("start", "start"),
        tuple(reference_tokenize(generate_text(1, 9))[3:5]),
        ("unseen", b"ka"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(100, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 1)
        == [0.5, 1.0, 1.5]
    )


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, folder):
    rows = given("documents", "doc_id", "text", scale="sf0.01")
    model = language_model.train(documents(spark, rows[:850]), folder)
    held_out = " ".join(text for _, text in rows[850:])
    scores_df = language_model.score(
        documents(spark, [(1, held_out), (2, " ".join(held_out.split()[::-1]))]), model
    )
    (_, forward_score, base_score), (_, reversed_score, _) = collect_sorted_rows(
        scores_df, "doc_id", "score", "base_score"
    )
    assert forward_score > base_score and forward_score > reversed_score


def test_model_with_missing_shard_raises(spark, folder, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1, 200))])
    copy_dir = tmp_path / "copy"
    language_model.train(docs_df, folder)
    shutil.copytree(folder, copy_dir, ignore=shutil.ignore_patterns("1.arrow"))
    with pytest.raises(FileNotFoundError, match="shards"):
        language_model.score(docs_df, LanguageModel.load(spark, str(copy_dir)))


def test_handles_empty_corpus_and_rejects_nonempty_model_dir(either_spark, folder):
    model = language_model.train(documents(either_spark, []), folder)
    assert collect_sorted_rows(
        language_model.score(documents(either_spark, [(None, "a b")]), model)
    ) == [(None, 3, 0, 0.0, 1.0, 0.0)]
    assert language_model.score(documents(either_spark, []), model).count() == 0
    with pytest.raises(ValueError, match="empty folder"):
        language_model.train(documents(either_spark, []), folder)
