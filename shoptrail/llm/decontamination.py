"""Finding benchmark passages in training text, even with some words replaced, by built-in functions only.

Both sides are hashed under spaced seeds: fixed masks whose ``1`` positions are hashed and whose ``0``
positions are ignored (Ma, Tromp and Li 2002, "PatternHunter"). Equal hashes are joined, and the words around
each hit are then compared one by one. An item shorter than every mask is hashed whole.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.documents import (
    select_id_and_text,
    row_key,
    unique_column_name,
    text_or_empty,
)
from shoptrail.workspace import materialize

# Scripts written without spaces, and the signs of Japanese that Unicode assigns to no script.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsYi}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
    r"\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}\p{IsBalinese}\p{IsJavanese}〆ーｰﾞﾟ"
)
# None of them lies below U+0E00, and testing that first saves looking up the script.
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}&&[\x00-෿[^" + _UNSPACED_SCRIPTS + r"]]]+|[\p{L}\p{N}]\p{M}*"
)
# The filter that is broadcast has at most 2 ** SIEVE_BITS rows of two numbers, however large the benchmark.
BLOOM_FILTER_BITS = 22


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap where ``window`` aligned positions differ in at most ``substitutions`` words.

    Words are runs of letters and digits, in lower case; in scripts without spaces, each character with its marks
    is a word. An item too short for that overlaps if all its words occur in a row, provided it has
    ``shortest_item`` words. Fewer can occur by chance, so :func:`flag_contamination` counts those items apart.

    The ``masks`` must be lossless: wherever the substitutions fall, one mask fits between them.
    """

    masks: tuple[str, ...] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self):
        if self.reach + self.window > 63 or any(
            mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError(
                "The window is too wide, or a mask does not begin and end with 1."
            )
        if max(map(len, self.masks)) > self.window:
            raise ValueError("All masks must fit into the window.")
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask finds an overlap whose words {replaced} are replaced."
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """How far before a hit a window that contains it can start."""
        return self.window - self.shortest_mask


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, sign in enumerate(mask) if sign == "1"]


DEFAULT_RULE = OverlapRule()


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Every pair of a document and an item of ``benchmark(item_id, text)`` that overlap under ``rule``.

    Returns the document's ``row_key`` and ``doc_id``, the ``item_id``, the number of the document's
    ``matched_words``, and the positions of its ``first_word`` and ``last_word`` that match, counted from 0.
    Null and empty texts overlap nothing, and repeated rows of either table give one pair.
    """
    return _find_matches(
        documents,
        _prepare_benchmark_items(benchmark, rule).filter(~F.col("is_short")),
        rule,
    ).drop("is_short")


def _prepare_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """The items that have ``words``, how many of those are ``needed`` for a match, and whether each ``is_short``."""
    items = benchmark.select(
        "item_id", _padded_word_hashes(rule, filler=1).alias("words")
    ).filter(_word_count(rule) > 0)
    needed = F.least(_word_count(rule), F.lit(rule.window - rule.substitutions))
    return items.withColumns(
        {"needed": needed, "is_short": _word_count(rule) < rule.shortest_item}
    )


def _find_matches(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    lengths = (
        items.select(_word_count(rule).alias("length"))
        .filter(F.col("length") < rule.shortest_mask)
        .distinct()
    )
    whole_masks = sorted("1" * row.length for row in lengths.collect())
    parts = [
        _generate_seeds(
            items.filter(_word_count(rule) >= rule.shortest_mask), rule, rule.masks
        )
    ]
    parts += [
        _generate_seeds(items.filter(_word_count(rule) == len(mask)), rule, [mask])
        for mask in whole_masks
    ]
    item_seeds = reduce(lambda left, right: left.unionByName(right), parts)
    item_seeds = materialize(
        item_seeds.drop("position").withColumnRenamed("around", "in_item").distinct()
    )

    texts = select_id_and_text(documents).select(
        row_key().alias("row_key"),
        "doc_id",
        _padded_word_hashes(rule, 0).alias("words"),
    )
    hits = _apply_bloom_filter(
        _generate_seeds(texts, rule, [*rule.masks, *whole_masks]), item_seeds
    ).join(item_seeds, "seed")
    compared = range(rule.reach + rule.window)
    same = sum(
        F.when(F.col("around")[at] == F.col("in_item")[at], 1 << at).otherwise(0)
        for at in compared
    )
    pair = ["row_key", "doc_id", "item_id", "is_short"]
    word = F.col("position") - rule.reach + F.col("offset")
    return (
        hits.select(*pair, "position", "needed", same.alias("same"))
        .select(
            *pair,
            "position",
            _confirmed_match_bits(F.col("same"), rule).alias("confirmed"),
        )
        .withColumn(
            "offset",
            F.explode(
                F.filter(
                    F.lit(list(compared)), lambda at: F.getbit("confirmed", at) == 1
                )
            ),
        )
        .select(*pair, word.alias("word"))
        .groupBy(*pair)
        .agg(
            F.count_distinct("word").alias("matched_words"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
        )
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """One row per row of ``documents``: whether it is ``contaminated`` and by how many items.

    ``closest_item`` is the item with the most ``matched_words``, and the smallest of those that tie. Rows that
    share an id, or have none, are each judged by their own text. Against an empty benchmark all are clean.

    ``n_short_items`` counts the items of fewer than ``rule.shortest_item`` words that the text holds whole. They
    count in no other column.
    """
    leak = ~F.col("is_short")
    closest = F.min(
        F.when(leak, F.struct((-F.col("matched_words")).alias("fewest"), "item_id"))
    ).item_id
    leaks = _find_matches(
        documents, _prepare_benchmark_items(benchmark, rule), rule
    ).groupBy("row_key")
    leaks = leaks.agg(
        F.count_if(leak).alias("items"),
        closest.alias("closest_item"),
        F.max(F.when(leak, F.col("matched_words"))).alias("most"),
        F.count_if("is_short").alias("short_items"),
    )
    rows = select_id_and_text(documents).select(row_key().alias("row_key"), "doc_id")
    return rows.join(materialize(leaks), "row_key", "left").select(
        "doc_id",
        F.coalesce(F.col("items") > 0, F.lit(False)).alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("n_items"),
        F.coalesce("most", F.lit(0)).alias("matched_words"),
        "closest_item",
        F.coalesce("short_items", F.lit(0)).alias("n_short_items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """The rows of ``documents`` that overlap no item, unchanged."""
    key = unique_column_name(documents, "leaked")
    leaked = (
        benchmark_overlaps(documents, benchmark, rule)
        .select(F.col("row_key").alias(key))
        .distinct()
    )
    return documents.join(materialize(leaked), row_key() == F.col(key), "left_anti")


def _padded_word_hashes(rule: OverlapRule, filler: int) -> Column:
    """The hashes of a text's words. The two sides are padded differently, so padding never matches."""
    hashes = F.transform(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    padding = F.lit(filler).cast("long")
    return F.concat(
        F.array_repeat(padding, rule.reach),
        hashes,
        F.array_repeat(padding, rule.window),
    )


def _word_count(rule: OverlapRule) -> Column:
    return F.size("words") - (rule.reach + rule.window)


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, masks: Sequence[str]
) -> DataFrame:
    """One row per position and mask, with the ``seed`` hash there and the words ``around`` it."""
    position = F.col("position")
    seeds = [
        F.xxhash64(
            F.lit(int(mask, 2)),
            *[
                F.col("words")[position + (rule.reach + at)]
                for at in _hashed_offsets(mask)
            ],
        )
        for mask in masks
    ]
    last = F.greatest(_word_count(rule) - min(map(len, masks)), F.lit(0))
    return (
        texts.withColumn("position", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("seed", F.explode(F.array(*seeds)))
        .withColumn("around", F.slice("words", position + 1, rule.reach + rule.window))
        .drop("words")
    )


def _apply_bloom_filter(seeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop nearly all seeds that ``wanted`` lacks, and no others, before any shuffle: a blocked Bloom filter."""
    block = F.shiftrightunsigned("seed", 64 - BLOOM_FILTER_BITS)
    bits = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    sieve = wanted.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("present"))
    passes = (block == F.col("block")) & (F.col("present").bitwiseAND(bits) == bits)
    return seeds.join(F.broadcast(sieve), passes, "left_semi")


def _confirmed_match_bits(same: Column, rule: OverlapRule) -> Column:
    """Of the bits that mark equal words around a hit, those that lie in a window with enough of them."""
    windows = [
        same.bitwiseAND(((1 << rule.window) - 1) << shift)
        for shift in range(rule.reach + 1)
    ]
    kept = [
        F.when(F.bit_count(window) >= F.col("needed"), window).otherwise(0)
        for window in windows
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), kept).cast("long")
