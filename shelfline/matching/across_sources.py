"""Probabilistic record linkage between the two sources' entries for the same work.

Each pair of entries has an agreement pattern: the edit distance between their names, which of
year, tags and chapter are equal, and whether the match is unique. Some records reference their
counterpart's id, and these declared links are the labels for estimating each pattern's match
probability. Many entries have no counterpart, so each linked entry is also evaluated with its
counterparts hidden, which provides negative examples of chance agreement. Ids are never features.

Candidates with the same agreement pattern get the same score, so the smallest id represents them
all. Each entry therefore has one candidate per blocking key, found by a key lookup, regardless of
how many entries share its name or year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    getbit,
    isnotnull,
    isnull,
    length,
    lit,
    nullifzero,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from shelfline.functions import fields
from shelfline.functions.coercion import coerce_year
from shelfline.functions.text import parse_chapter_number, fold, null_if_empty
from shelfline.learning.holdout import assign_split
from shelfline.matching.duplicates import MIN_TYPO_LENGTH, link_aliases
from shelfline.operators.edit_join import edit_distance_self_join
from shelfline.operators.records import RECORD, parse_records_with_id
from shelfline.operators.skew import join_skewed
from shelfline.schemas import LINE_KEY
from shelfline.workspace import materialize

# Fields compared for equality. Bit i of the ``equal_fields`` bitmask corresponds to field i.
_COMPARISON_FIELDS = ("year", "tags", "chapter")
# Sentinel ``name_edits`` value for pairs with no names within the edit distance threshold.
_UNRELATED_NAME_EDITS = 3
_AGREEMENT_COLUMNS = ("name_edits", "equal_fields", "is_unique")
# Weight of the heuristic prior, as a pseudo-count of observed pairs.
_PRIOR_WEIGHT = 2


def match_entries(lines: DataFrame) -> DataFrame:
    """Return the most likely nested-source match for each flat-source entry.

    ``is_match`` is true when ``probability`` is at least 0.5. For entries with a declared
    counterpart, ``role`` is ``train`` or ``test``, ``is_declared`` indicates whether
    ``candidate_id`` is such a counterpart, and ``matches_when_hidden`` flags a false positive when
    the counterparts are hidden. Entries with no candidate are kept, with null candidate columns.
    """
    entries = _entries(lines)
    flat = entries.filter(~col("is_nested"))
    nested = entries.filter("is_nested")
    pairs = materialize(
        _build_candidate_pairs(
            _explode_names_with_typos(flat, nested), _explode_names(nested)
        )
    )
    candidate = struct("probability", "candidate_id", "is_declared")
    is_hidden = col("is_hidden")
    scored = join_skewed(
        pairs, _estimate_match_probabilities(pairs), _AGREEMENT_COLUMNS
    ).groupBy("manga_id")
    best_matches = scored.agg(
        F.max(when(~is_hidden, candidate)).alias("best"),
        F.max(when(is_hidden, candidate)).alias("stranger"),
    )

    def meets_threshold(candidate_col: str) -> Column:
        return coalesce(col(f"{candidate_col}.probability") >= 0.5, lit(False))

    return flat.join(best_matches, "manga_id", "left").select(
        "manga_id",
        "role",
        "best.candidate_id",
        "best.probability",
        meets_threshold("best").alias("is_match"),
        "best.is_declared",
        when(col("bridged"), meets_threshold("stranger")).alias("matches_when_hidden"),
    )


def _entries(lines: DataFrame) -> DataFrame:
    """Return each id's source, declared ``work_id`` and fields from its latest titled record."""
    flat_title = RECORD.get("title")
    nested_title = RECORD.get("attributes.title")
    has_title = coalesce(flat_title, nested_title).isNotNull()
    alias_records = materialize(
        parse_records_with_id(lines)
        .filter(col("manga_id") != "")
        .groupBy("manga_id", fields.extract_aliases(RECORD).alias("aliases"))
        .agg(
            F.max(struct(has_title, "load_date", *LINE_KEY, "line")).alias("latest"),
            F.sum(when(nested_title.isNull(), -1).otherwise(1)).alias("votes"),
        )
    )
    latest_records = alias_records.groupBy("manga_id").agg(
        F.max("latest")["line"].alias("line"), (F.sum("votes") > 0).alias("is_nested")
    )
    work_ids = (
        link_aliases(alias_records)
        .toDF("manga_id", "work_id", "group_size")
        .drop("group_size")
    )
    normalized = RECORD.parse(latest_records).select(
        "manga_id", "is_nested", *_normalize_fields()
    )
    entries = materialize(normalized.join(work_ids, "manga_id"))

    nested_works = (
        entries.filter("is_nested")
        .select("work_id", lit(True).alias("bridged"))
        .distinct()
    )
    labelled = join_skewed(entries, nested_works, ["work_id"], "left")
    return labelled.withColumn("role", assign_split(col("bridged"), col("work_id")))


def _normalize_fields() -> list[Column]:
    """Return names, year, tags and integer chapter columns, normalizing case and punctuation."""

    def normalize_texts(texts: Column) -> Column:
        words = transform(
            texts, lambda text: regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
        )
        return sort_array(array_distinct(array_compact(transform(words, fold))))

    return [
        normalize_texts(fields.extract_all_titles(RECORD)).alias("names"),
        nullifzero(coerce_year(fields.year_text(RECORD))).alias("year"),
        null_if_empty(array_join(normalize_texts(fields.tag_names(RECORD)), ",")).alias(
            "tags"
        ),
        floor(parse_chapter_number(fields.last_chapter(RECORD))).alias("chapter"),
    ]


def _explode_names(entries: DataFrame) -> DataFrame:
    """Explode to one row per ``name``, plus a null-name row for matching on other fields alone."""
    exploded = entries.withColumn("name", explode(array_append("names", lit(None))))
    return exploded.withColumn(
        "name_edits", when(isnull("name"), _UNRELATED_NAME_EDITS).otherwise(0)
    )


def _explode_names_with_typos(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Apply ``_explode_names`` to ``flat`` and add a row for each fuzzy match of an entry's name."""
    names = flat.unionByName(nested).select(explode("names").alias("text"))
    similar_pairs = edit_distance_self_join(
        names.filter(length("text") >= MIN_TYPO_LENGTH).distinct(),
        _UNRELATED_NAME_EDITS - 1,
    )
    symmetric_pairs = similar_pairs.select(
        stack(lit(2), "text_a", "text_b", "text_b", "text_a"), "distance"
    )
    exploded = _explode_names(flat)
    fuzzy_matches = join_skewed(
        exploded, symmetric_pairs.toDF("name", "typo", "distance"), ["name"]
    )
    variants = fuzzy_matches.withColumns(
        {"name": col("typo"), "name_edits": col("distance")}
    )
    return exploded.unionByName(variants.select(exploded.columns))


def _with_blocking_keys(entries: DataFrame) -> DataFrame:
    """Explode to one row per subset of non-null fields, with a ``key`` of name and those fields."""
    field_flags = [
        getbit("equal_fields", lit(bit)) == 1 for bit in range(len(_COMPARISON_FIELDS))
    ]
    bitmasks = sequence(
        isnull("name").cast("int"), lit(2 ** len(_COMPARISON_FIELDS) - 1)
    )
    exploded = entries.withColumn("equal_fields", explode(bitmasks))
    key_columns = []
    for is_selected, field in zip(field_flags, _COMPARISON_FIELDS, strict=True):
        exploded = exploded.filter(~is_selected | isnotnull(field))
        key_columns.append(when(is_selected, col(field)).alias(field))
    return exploded.withColumn("key", struct("name", *key_columns))


def _build_candidate_pairs(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Return each flat entry's candidates with their agreement pattern and ``is_declared`` label.

    Rows with ``is_hidden`` are the candidates left after excluding the entry's own work. Three
    works per blocking key suffice to find the first remaining one and check whether it is unique.
    """
    works = _with_blocking_keys(nested).groupBy("key", "work_id")
    works = works.agg(
        F.min("manga_id").alias("first_id"), count("*").alias("n_entries")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("first_id"))
    top_works = works.withColumn("place", rank).filter(col("place") <= 3).groupBy("key")
    sorted_works = sort_array(collect_list(struct("first_id", "work_id", "n_entries")))

    hidden_flags = when(col("bridged"), lit([False, True])).otherwise(lit([False]))
    entry_work_id = col("work_id")
    representative = get("works", 0)
    visible_works = F.filter(
        "works", lambda work: ~col("is_hidden") | (work["work_id"] != entry_work_id)
    )
    candidate_columns = {
        "candidate_id": representative["first_id"],
        "is_declared": when(col("bridged"), representative["work_id"] == entry_work_id),
        "is_unique": (size("works") == 1) & (representative["n_entries"] == 1),
    }
    return (
        join_skewed(
            _with_blocking_keys(flat),
            top_works.agg(sorted_works.alias("works")),
            ["key"],
        )
        .withColumn("is_hidden", explode(hidden_flags))
        .withColumn("works", visible_works)
        .filter(size("works") > 0)
        .withColumns(candidate_columns)
        .groupBy("manga_id", "is_hidden", "candidate_id", "role", "is_declared")
        .agg(
            F.min("name_edits").alias("name_edits"),
            bit_or("equal_fields").alias("equal_fields"),
            bool_or("is_unique").alias("is_unique"),
        )
    )


def _estimate_match_probabilities(pairs: DataFrame) -> DataFrame:
    """Estimate the match ``probability`` of each agreement pattern from training pairs only.

    Rare patterns are smoothed toward a heuristic prior that weights the name as much as all other
    fields combined.
    """
    agreement_score = (
        _UNRELATED_NAME_EDITS - col("name_edits") + bit_count("equal_fields")
    )
    prior = (
        agreement_score
        / (_UNRELATED_NAME_EDITS + len(_COMPARISON_FIELDS))
        * when(col("is_unique"), 1).otherwise(0.5)
    )
    is_training = col("role") == "train"
    num_matches = count_if(is_training & col("is_declared"))
    num_pairs = count_if(is_training)
    probability = (num_matches + _PRIOR_WEIGHT * prior) / (num_pairs + _PRIOR_WEIGHT)
    return pairs.groupBy(*_AGREEMENT_COLUMNS).agg(probability.alias("probability"))
