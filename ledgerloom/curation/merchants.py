"""Merchant entity resolution: cluster branches, abbreviations and spellings so each merchant is labelled once.

Descriptions are first normalized to a name by lowercasing, transliterating and stripping punctuation,
legal forms and branch numbers. A name can then match another as an abbreviation, as the same name
with an address suffix, or as a typo. Matches are found by joining on blocking keys, and a key is
only used if it identifies a single target name, which avoids pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.bank.reports import LABEL_COLUMNS
from ledgerloom.functions.text import null_if_empty, plain_form
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.rows import null_safe_join, top_n_per_key, union_all
from ledgerloom.schemas import MERCHANT_KEY
from ledgerloom.session import reliable_checkpoint

# Legal forms are treated as stop words because they do not identify a merchant.
LEGAL_FORMS = (
    "ао",
    "зао",
    "ип",
    "оао",
    "ооо",
    "пао",
    "gmbh",
    "inc",
    "ip",
    "llc",
    "ltd",
    "oao",
    "ooo",
    "zao",
)

# Words that denote a branch when followed by a number.
BRANCH_WORDS = (
    "зал",
    "касса",
    "корп",
    "корпус",
    "отделение",
    "офис",
    "павильон",
    "терминал",
    "филиал",
    "branch",
    "no",
)

# Cyrillic-to-Latin transliteration used by card terminals: single-letter mappings, then multi-letter ones.
CYRILLIC_LETTERS = "абвгдеёзийклмнопрстуфыэъь"
LATIN_LETTERS = "abvgdeeziyklmnoprstufye"
LATIN_DIGRAPHS = {
    "ж": "zh",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ю": "yu",
    "я": "ya",
}

# Typo matching thresholds: minimum word length, and minimum frequency of the correct name relative to the typo.
MIN_TYPO_WORD_LENGTH = 6
TYPO_FREQUENCY_RATIO = 10

_MIN_ABBREVIATION_LENGTH = 3
_WORD_START = r"(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d])"
_NOISE_PATTERN = rf"{_WORD_START}(?:(?:{'|'.join(LEGAL_FORMS)}){_WORD_END}|[dl]['’])"

# A leading number is part of the name, as in "5 элемент", not a branch number.
_BRANCH_PATTERN = rf"(?<=.){_WORD_START}(?:(?:{'|'.join(BRANCH_WORDS)})\.? ?)?[№#]? ?{_WORD_START}\d+{_WORD_END}"


def _transliterate_words(text: Column) -> Column:
    """Transliterate normalized text to Latin, stripping punctuation, legal forms and elided articles such as d'."""
    translated = F.translate(
        F.regexp_replace(text, _NOISE_PATTERN, " "),
        CYRILLIC_LETTERS + "'’",
        LATIN_LETTERS,
    )
    latin_text = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        LATIN_DIGRAPHS.items(),
        translated,
    )
    return null_if_empty(F.trim(F.regexp_replace(latin_text, r"[^\p{L}\d]+", " ")))


def _build_merchant_entries(
    operations_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Return each merchant in either table with its operation count, labels, normalized `name` and pre-branch prefix."""
    counts_df = (
        operations_df.dropna(subset=MERCHANT_KEY)
        .groupBy(*MERCHANT_KEY)
        .agg(F.count("*").alias("operation_count"))
    )
    entries_df = counts_df.join(mapping_df, MERCHANT_KEY, "full").fillna(
        {"operation_count": 0}
    )
    return entries_df.withColumn("plain", plain_form("description")).select(
        *MERCHANT_KEY,
        *LABEL_COLUMNS,
        "approved",
        "operation_count",
        F.coalesce(
            _transliterate_words(F.regexp_replace("plain", _BRANCH_PATTERN, " ")),
            "plain",
        ).alias("name"),
        _transliterate_words(F.split("plain", _BRANCH_PATTERN, 2)[0]).alias(
            "before_branch"
        ),
        F.col("plain")
        .rlike(rf"\p{{L}}{{{_MIN_ABBREVIATION_LENGTH}}}\.")
        .alias("is_abbreviated"),
    )


def _match_unique_target(
    source_keys_df: DataFrame, target_keys_df: DataFrame, min_frequency_ratio: int = 0
) -> DataFrame:
    """Return (`source`, `target`) fingerprint pairs for each source key that matches exactly one eligible target.

    If `min_frequency_ratio` is set, a target is eligible only if it has at least one operation and
    is at least that many times as frequent as the source.
    """
    top_targets_df = top_n_per_key(
        target_keys_df, ["key"], [F.desc("uses"), F.col("fingerprint")], 2, "place"
    )
    best_target_df = top_targets_df.groupBy("key").agg(
        F.min_by("fingerprint", "place").alias("target"),
        F.max("uses").alias("most"),
        F.max(F.when(F.col("place") == 2, F.col("uses"))).alias("second_most"),
    )
    min_target_uses = F.greatest(
        min_frequency_ratio * F.col("uses"), F.lit(min(min_frequency_ratio, 1))
    )
    sources_df = source_keys_df.select(
        "key", F.col("fingerprint").alias("source"), min_target_uses.alias("needed")
    )
    candidates_df = null_safe_join(sources_df, best_target_df.hint("merge"), ["key"])
    return candidates_df.filter(
        "most >= needed and coalesce(second_most < needed, true)"
    ).select("source", "target")


def _generate_blocking_keys(
    names: DataFrame,
    count: Callable[[Column], Column],
    form: Callable[[Column, Column], Column],
) -> DataFrame:
    """Generate a blocking `key` for each replacement of one word with `form(word, n)`, for n from 1 to `count(word)`.

    A name's fingerprint is the XOR of its word hashes, so one word can be replaced without
    rehashing the others.
    """

    def build_word_keys(word: Column, index: Column) -> Column:
        other_words_hash = F.col("fingerprint").bitwiseXOR(F.xxhash64(index, word))
        variant_numbers = F.when(
            count(word) > 0, F.sequence(F.lit(1), count(word))
        ).otherwise(F.array())
        return F.transform(
            variant_numbers,
            lambda n: other_words_hash.bitwiseXOR(F.xxhash64(index, form(word, n))),
        )

    blocking_keys = F.array_distinct(F.flatten(F.transform("words", build_word_keys)))
    return names.select("fingerprint", "uses", F.explode(blocking_keys).alias("key"))


def _match_abbreviations(names: DataFrame) -> DataFrame:
    """Match names abbreviated with a full stop, where one word is a prefix of the target's word and the rest are equal."""
    multi_word_df = names.filter(F.size("words") > 1)
    is_abbreviated = F.col("is_abbreviated")
    exact_keys_df = _generate_blocking_keys(
        multi_word_df.filter(is_abbreviated), lambda _: F.lit(1), lambda word, _: word
    )
    prefix_keys_df = _generate_blocking_keys(
        multi_word_df.filter(~is_abbreviated),
        lambda word: F.length(word) - _MIN_ABBREVIATION_LENGTH,
        lambda word, n: F.left(word, n + _MIN_ABBREVIATION_LENGTH - 1),
    )
    return _match_unique_target(exact_keys_df, prefix_keys_df)


def _match_address_suffixes(names: DataFrame) -> DataFrame:
    """Match names with a suffix after the branch number to the known multi-word name that precedes it."""
    sources_df = names.filter(
        (F.col("before_branch") != F.col("name")) & F.col("before_branch").contains(" ")
    )
    return _match_unique_target(
        sources_df.withColumn("key", F.col("before_branch")),
        names.withColumn("key", F.col("name")),
    )


def _match_typos(names: DataFrame) -> DataFrame:
    """Match names with a single spelling to a much more frequent name that differs by one letter in one long word."""
    generate_deletion_keys = partial(
        _generate_blocking_keys,
        count=lambda word: F.when(
            F.length(word) >= MIN_TYPO_WORD_LENGTH, F.length(word) + 1
        ).otherwise(1),
        form=lambda word, n: F.when(n == 1, word).otherwise(
            F.overlay(word, F.lit(""), n - 1, 1)
        ),
    )
    typo_keys_df = generate_deletion_keys(names.filter("spellings = 1"))
    return _match_unique_target(
        typo_keys_df,
        generate_deletion_keys(names.filter("uses > 0")),
        TYPO_FREQUENCY_RATIO,
    )


def _get_distinct_names(entries_df: DataFrame) -> DataFrame:
    names = entries_df.groupBy("name").agg(
        F.sum("operation_count").alias("uses"),
        F.count("*").alias("spellings"),
        F.mode("custom_category", deterministic=True).alias("label"),
        F.bool_and("is_abbreviated").alias("is_abbreviated"),
        F.max("before_branch").alias("before_branch"),
    )
    word_hashes = F.transform("words", lambda word, index: F.xxhash64(index, word))
    fingerprint = F.aggregate(
        word_hashes,
        F.lit(0).cast("bigint"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
    return names.withColumn("words", F.split("name", " ")).withColumn(
        "fingerprint", fingerprint
    )


def _cluster_names(entries_df: DataFrame) -> DataFrame:
    """Return the connected `component` of every matched name, ignoring pairs with conflicting labels."""
    names = reliable_checkpoint(_get_distinct_names(entries_df))
    pairs_df = union_all(
        [
            _match_abbreviations(names),
            _match_address_suffixes(names),
            _match_typos(names),
        ]
    )
    for join_key, struct_col in [("source", "variant"), ("target", "original")]:
        lookup_df = names.select(
            F.col("fingerprint").alias(join_key),
            F.struct("name", "label").alias(struct_col),
        )
        pairs_df = null_safe_join(pairs_df, lookup_df, [join_key])

    labels_compatible = F.coalesce(
        F.col("variant.label") == F.col("original.label"), F.lit(True)
    )
    edges_df = pairs_df.filter(labels_compatible).selectExpr(
        "variant.name as a", "original.name as b"
    )
    return connected_components(edges_df).select(
        F.col("node").alias("name"), "component"
    )


def resolve_merchant_names(
    operations_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Return one row per (category, description) in either table, with its resolved merchant.

    `merchant_id` identifies the cluster and `merchant_name` is its most frequent description. The
    suggested labels are the cluster's most common label pair, with approved entries counted twice.
    """
    normalized_df = reliable_checkpoint(
        _build_merchant_entries(operations_df, mapping_df)
    )
    entries_df = null_safe_join(
        normalized_df, _cluster_names(normalized_df), ["name"], "left"
    )
    entries_df = reliable_checkpoint(
        entries_df.withColumn("merchant_id", F.coalesce("component", "name"))
    )

    merchants_df = entries_df.groupBy("merchant_id").agg(
        F.min(F.struct(-F.col("operation_count"), "description"))["description"].alias(
            "merchant_name"
        ),
        F.count("*").alias("variant_count"),
    )
    votes_df = (
        entries_df.dropna(subset=LABEL_COLUMNS)
        .groupBy("merchant_id", *LABEL_COLUMNS)
        .agg((F.count("*") + F.count_if("approved")).alias("votes"))
    )
    top_labels_df = votes_df.groupBy("merchant_id").agg(
        F.max(F.struct("votes", *LABEL_COLUMNS)).alias("winner")
    )
    return null_safe_join(
        entries_df,
        merchants_df.join(top_labels_df, "merchant_id", "left"),
        ["merchant_id"],
    ).select(
        *MERCHANT_KEY,
        "merchant_id",
        "merchant_name",
        "variant_count",
        "operation_count",
        *LABEL_COLUMNS,
        F.col("winner.custom_category").alias("suggested_category"),
        F.col("winner.custom_category_group").alias("suggested_category_group"),
    )


def find_label_conflicts(resolved_df: DataFrame) -> DataFrame:
    """Return the rows of `resolve_merchant_names` whose category differs from their merchant's majority category.

    These are likely labelling errors. `agreeing_count` of the `labelled_count` entries have the `usual_category`.
    """
    labelled_df = resolved_df.filter(F.col("custom_category").isNotNull())
    category_counts_df = labelled_df.groupBy("merchant_id", "custom_category").count()
    top_category_df = category_counts_df.groupBy("merchant_id").agg(
        F.max_by("custom_category", "count").alias("usual_category"),
        F.max("count").alias("agreeing_count"),
        F.sum("count").alias("labelled_count"),
    )
    entries_df = labelled_df.select(
        *MERCHANT_KEY, "merchant_id", "operation_count", "custom_category"
    )
    joined_df = null_safe_join(
        entries_df,
        top_category_df.filter("2 * agreeing_count > labelled_count"),
        ["merchant_id"],
    )
    return joined_df.filter(F.col("custom_category") != F.col("usual_category"))
