import random
import re

import pytest

from shoptrail.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, plan_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)

BENCHMARK_WORDS = [f"w{number}" for number in range(30)]


def create_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def replace_words(words: list[str], *positions: int) -> str:
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def compute_reference_overlap(text: str, item: str) -> set[int]:
    """Return the word positions in ``text`` that match ``item``, checking every window of every alignment."""
    doc_words = re.findall(r"\w+", text.lower())
    item_words = re.findall(r"\w+", item.lower())
    matched = set()
    for shift in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 8 else ()
    ):
        positions = [
            i
            for i, word in enumerate(item_words, shift)
            if 0 <= i < len(doc_words) and doc_words[i] == word
        ]
        for start in positions:
            if len(window := [i for i in positions if start <= i < start + 13]) >= min(
                11, len(item_words)
            ):
                matched.update(window)
    return matched


def test_overlaps_match_brute_force_alignment(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([7, 8, 10, 11, 12, 13, 14, 20, 40])
    ] + ["la " * 15]

    def make_overlapping_text() -> str:
        words = rng.choice(items).split()[rng.choice([0, 0, 2]) :]
        perturbed = replace_words(
            words, *rng.sample(range(len(words)), rng.randrange(len(words) // 3 + 1))
        )
        return f"{generate_text(rng.random(), rng.choice([0, 3, 20]))} {perturbed} {generate_text(rng.random(), rng.choice([0, 9]))}"

    texts = [make_overlapping_text() for _ in range(400)]
    expected = {
        (n, m): compute_reference_overlap(text, item)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
    }
    overlaps_df = benchmark_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    actual = {(row.doc_id, row.item_id): row for row in overlaps_df.collect()}
    assert 100 < len(actual) < 350
    assert actual.keys() == {pair for pair, matched in expected.items() if matched}
    for pair, row in actual.items():
        matched = expected[pair]
        assert (row.matched_words, row.first_word, row.last_word) == (
            len(matched),
            min(matched),
            max(matched),
        )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_of(overlaps_df))


def test_edge_case_rows_are_flagged_independently(spark):
    passage = " ".join(BENCHMARK_WORDS)
    contaminated_rows = [
        (1, passage.upper().replace(" ", ",\n"), 30),
        (2, f"{generate_text(1, 40_000)} {passage}", 30),
        (3, replace_words(BENCHMARK_WORDS, 4, 9, 14, 19, 24), 25),
        *[(1004, passage, 30), (None, passage, 30)] * 2,
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (4, " ".join(BENCHMARK_WORDS[:10])),
        (5, replace_words(BENCHMARK_WORDS, *range(0, 30, 3))),
    ]
    docs_df = create_documents_df(
        spark, [*[row[:2] for row in contaminated_rows], *clean_rows]
    )
    benchmark_df = create_benchmark_df(
        spark,
        [(9, passage), (8, passage), (8, passage), (7, None), (6, ""), (None, "one")],
    )

    expected = [
        (doc_id, True, 2, matched_words, 8, 0)
        for doc_id, _, matched_words in contaminated_rows
    ]
    expected += [
        (doc_id, False, 0, 0, None, int(text == "one")) for doc_id, text in clean_rows
    ]
    assert_same_rows(flag_contamination(docs_df, benchmark_df), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), with_extra_columns(clean_rows)
    )


def test_short_items_are_counted_only_on_full_match(spark):
    benchmark_df = create_benchmark_df(
        spark, [(n, " ".join(BENCHMARK_WORDS[:n])) for n in range(1, 9)]
    )
    texts = [(n, " ".join(["before", *BENCHMARK_WORDS[:n]])) for n in range(9)] + [
        (9, replace_words(BENCHMARK_WORDS[:7], 2))
    ]
    expected = [(n, False, 0, 0, None, n) for n in range(8)] + [
        (8, True, 1, 8, 8, 7),
        (9, False, 0, 0, None, 2),
    ]
    assert_same_rows(
        flag_contamination(create_documents_df(spark, texts), benchmark_df), expected
    )
    clean_df = drop_contaminated(
        create_documents_df(spark, texts), benchmark_df, OverlapRule(shortest_item=3)
    )
    assert_same_rows(clean_df.select("doc_id"), zip([0, 1, 2, 9]))


def test_scripts_without_spaces_are_compared_by_character(spark):
    # Synthetic benchmark questions in Chinese, Japanese and Thai.
    items = [
        "小明有五个苹果又买了三个请问现在一共有几个",
        "コーヒーとケーキをかうといくらになりますか",
        "แมวสามตัวมีขารวมกันทั้งหมดกี่ขา",
    ]
    texts = [f"前面{item}后面" for item in items] + [
        items[0].replace("三", "七"),
        items[0][:9],
    ]
    flags_df = flag_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert_same_rows(
        flags_df.select("doc_id", "closest_item"),
        [(0, 0), (1, 1), (2, 2), (3, 0), (4, None)],
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        flag_contamination(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
        ).collect()
        == []
    )
    flags_df = flag_contamination(
        create_documents_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
        create_benchmark_df(spark, []),
    )
    assert_same_rows(flags_df, [(1, False, 0, 0, None, 0)])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        OverlapRule(masks=("111111",))
    OverlapRule(masks=("111111",), substitutions=1)
