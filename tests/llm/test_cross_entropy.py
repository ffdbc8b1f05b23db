import math
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shoptrail.llm import queries
from shoptrail.llm.cross_entropy import cross_entropy_difference
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_tables,
)

BOUNDARY_TOKEN = "edge"


def compute_reference_scores(
    rows: list[tuple], target_ids: set, order: int, smoothing: float
) -> list[tuple]:
    """Compute leave-one-out scores by rebuilding the target and corpus n-gram models for each document."""
    docs = [
        text.encode().split()
        for text in pc.utf8_lower(
            pa.array([text or "" for _, text in rows])
        ).to_pylist()
    ]
    vocabulary = {word for words in docs for word in words}

    def count_ngrams(words: list[bytes]) -> Counter:
        tokens = [*[BOUNDARY_TOKEN] * (order - 1), *words, BOUNDARY_TOKEN]
        return Counter(zip(*[tokens[offset:] for offset in range(order)]))

    def compute_loss(ngrams: Counter, model: Counter, scale: float) -> float:
        counts = Counter()
        context_counts = Counter()
        bits = 0.0
        for ngram, count in model.items():
            for start in range(order):
                counts[ngram[start:]] += count * scale
                context_counts[ngram[start:-1]] += count * scale
        for ngram, count in ngrams.items():
            prob = 1 / (len(vocabulary) + 1)
            for start in reversed(range(order)):
                prob = (counts[ngram[start:]] + smoothing * prob) / (
                    context_counts[ngram[start:-1]] + smoothing
                )
            bits -= count * math.log2(prob)
        return bits / ngrams.total()

    doc_ngrams = list(map(count_ngrams, docs))
    corpus_ngrams = sum(doc_ngrams, Counter())
    target_ngrams = sum(
        (
            ngrams
            for (doc_id, _), ngrams in zip(rows, doc_ngrams)
            if doc_id in target_ids
        ),
        Counter(),
    )
    scores = []
    for (doc_id, _), ngrams in zip(rows, doc_ngrams):
        target = target_ngrams - ngrams if doc_id in target_ids else target_ngrams
        corpus = corpus_ngrams - ngrams
        losses = compute_loss(ngrams, target, 1), compute_loss(
            ngrams, corpus, target.total() / corpus.total()
        )
        scores.append(
            (
                doc_id,
                doc_id in target_ids,
                ngrams.total(),
                *losses,
                losses[0] - losses[1],
            )
        )
    return scores


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_sharded_losses_match_reference_implementation(spark, configure, order):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rows = [*EDGE_CASE_ROWS, *[(n, generate_text(n % 25, 40)) for n in range(30)]]
    rows += [(30, generate_text(30, 30_000)), (31, "x" * 70 + " la" * 99)]
    target_ids = {*range(0, 30, 3), 1001, 1004, 555}
    targets_df = make_df(spark, "doc_id long", zip([*target_ids, 3, None]))
    scores_df = cross_entropy_difference(
        create_documents_df(spark, rows),
        targets_df,
        order,
        smoothing=5.0,
        block_bytes=3000,
        tokens_per_shard=5000,
    )
    assert_same_rows(
        scores_df, compute_reference_scores(rows, target_ids, order, smoothing=5.0)
    )


@pytest.mark.parametrize("stem", ["z", "z" * 70], ids=["rare", "long"])
def test_distinguishes_rare_and_long_words_in_large_vocabulary(spark, tmp_path, stem):
    common_text = " ".join(f"a{n}" for n in range(70_000))
    target_text, other_text = (
        " ".join(f"{stem}{kind}{n}" for n in range(20)) for kind in "xy"
    )
    rows = list(
        enumerate(
            [target_text, target_text, other_text, other_text, common_text, common_text]
        )
    )
    scores_df = queries.cross_entropy_scores(
        spark, write_tables(tmp_path, documents=rows, labels=[(0, 1, 0)])
    )
    scores = dict(scores_df.select("doc_id", "score").collect())
    assert scores[1] < scores[2] - 1
    assert_same_rows(
        scores_df, compute_reference_scores(rows, {0}, order=2, smoothing=100.0)
    )


def test_unlabelled_in_domain_documents_score_lowest(spark, tmp_path):
    domain_syllables = ["ka lo mi".split(), "zu pe ki".split()]
    rows = [(n, generate_text(n, 80, domain_syllables[n % 2])) for n in range(200)]
    labels = [(n, 1 - n % 2, 0) for n in range(100)]
    scores = queries.cross_entropy_scores(
        spark, write_tables(tmp_path, documents=rows, labels=labels)
    ).collect()
    assert len(scores) == 200
    assert all((row.score < 0) == (row.doc_id % 2 == 0) for row in scores)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "some words"), (2, "more words")]]
)
def test_scores_are_zero_without_targets(spark, rows):
    scores_df = cross_entropy_difference(
        create_documents_df(spark, rows), make_df(spark, "doc_id long", [])
    )
    assert_same_rows(
        scores_df.select("doc_id", "score"), [(doc_id, 0.0) for doc_id, _ in rows]
    )
