import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_df,
    plain_words,
    random_text,
    with_conflicting_columns,
)
from waybill.llm import katz, katz_scoring

END, UNKNOWN = "", " "


class ReferenceKatzModel:
    """Dictionary-based reference implementation that follows the definition of Katz backoff directly."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.bigrams(text):
                self.after[context][word] += 1
                self.after[None][word] += 1
        bigram_histogram = Counter(
            n
            for context, counts in self.after.items()
            if context is not None
            for n in counts.values()
        )
        unigram_histogram = Counter(self.after[None].values())
        self.seen = {
            c: self.discount(w, unigram_histogram if c is None else bigram_histogram)
            for c, w in self.after.items()
        }

    @staticmethod
    def bigrams(text):
        words = plain_words(text)
        return list(zip([END, *words], [*words, END]))

    @staticmethod
    def discount(counts, n):
        def discount_ratio(r):
            if r > 5 or n[1] <= 6 * n[6]:
                return 1
            cutoff_correction = 6 * n[6] / n[1]
            estimate = ((r + 1) * n[r + 1] / n[r] / r - cutoff_correction) / (
                1 - cutoff_correction
            )
            return estimate if 0 < estimate < 1 else 1

        total = counts.total() + all(
            discount_ratio(count) == 1 for count in counts.values()
        )
        return {
            word: discount_ratio(count) * count / total
            for word, count in counts.items()
        }

    def probability(self, word, context=None):
        seen = self.seen.get(context, {})
        if word in seen:
            return seen[word]
        backoff_mass = 1 - sum(seen.values())
        return (
            backoff_mass
            if context is None
            else backoff_mass
            / (1 - sum(map(self.probability, seen)))
            * self.probability(word)
        )

    def score(self, text):
        return sum(
            n * math.log10(self.probability(w, c))
            for (c, w), n in Counter(self.bigrams(text)).items()
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"frequent_words": 120, "shard_tokens": 900}, {"frequent_words": 1}]
)
def test_scores_match_reference_model_regardless_of_sharding(folder, sizes):
    rng = random.Random(6)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 150)) for _ in range(80)),
        *["hot pair " * 20] * 60,
    ]
    texts = [
        *train_texts,
        *(random_text(rng, 60) for _ in range(20)),
        "never seen W1",
        "w1 w2 unheard " * 400_000,
    ]
    rows_by_id = collect_by_id(
        katz_scoring.score(
            make_corpus(texts), katz.fit(make_corpus(train_texts), folder, **sizes)
        )
    )
    reference = ReferenceKatzModel(train_texts)
    assert [rows_by_id[i].score for i in range(len(texts))] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-8
    )
    assert (
        rows_by_id[len(texts) - 2].n_tokens,
        rows_by_id[len(texts) - 2].n_known,
    ) == (4, 2)


def test_loaded_model_conditional_probabilities_sum_to_one(spark, folder):
    rng = random.Random(7)
    train_texts = [random_text(rng, 40, vocabulary=2000) for _ in range(40)]
    words = [*{word for text in train_texts for word in text.split()}, "unheard"]
    katz.fit(make_corpus(train_texts), folder, frequent_words=30, shard_tokens=400)
    model = katz.KatzModel.load(spark, folder)
    assert min(model.bigram_ratios) < 1 and min(model.totals.ratios) < 1
    # The model backs off to unigrams after an unknown word, so these texts isolate the transition from w1 to each word.
    reference = ReferenceKatzModel(train_texts)
    texts = [
        "? w1",
        *(f"? w1 {word}" for word in words),
        *(f"? {word}" for word in words),
    ]
    rows_by_id = collect_by_id(katz_scoring.score(make_corpus(texts), model))
    prefix_prob = reference.probability(UNKNOWN, END) * reference.probability("w1")
    joint_probs = [
        10 ** (rows_by_id[1 + i].score - rows_by_id[1 + len(words) + i].score)
        * reference.probability(word)
        for i, word in enumerate(words)
    ]
    assert 10 ** rows_by_id[0].score / prefix_prob + sum(
        joint_probs
    ) / reference.probability("w1") == pytest.approx(1, abs=1e-8)


def test_good_turing_discounts_only_when_estimate_is_valid():
    assert katz.good_turing_discounts([0, 100, 30, 10, 9, 0, 1]) == pytest.approx(
        [1, 54 / 94, 44 / 94, 1, 1, 1, 1]
    )
    assert katz.good_turing_discounts([0] * 7) == [1] * 7


def test_handles_duplicates_nulls_and_empty_input(folder):
    documents = with_conflicting_columns(
        make_df(
            [(1, "a b"), (2, "a b"), (2, "a b"), (None, "a"), (3, None)],
            "doc_id bigint, text string",
        ),
        "score",
    )
    model = katz.fit(documents, f"{folder}/some")
    rows_by_id = collect_by_id(katz_scoring.score(documents, model))
    assert {doc_id: row.n_tokens for doc_id, row in rows_by_id.items()} == {
        1: 3,
        2: 6,
        3: 1,
    } and model.totals.tokens == 12
    assert rows_by_id[2].score == 2 * rows_by_id[1].score and rows_by_id[
        3
    ].base_score == pytest.approx(math.log10(6 / 16))
    assert katz_scoring.score(make_corpus([]), model).collect() == []
    assert katz_scoring.score(
        make_corpus(["a b"]), katz.fit(make_corpus([]), f"{folder}/none")
    ).first() == (0, 3, 0, 0, 0)
