"""Expressions that extract the snapshot fields from a raw record.

One source sends flat records, the other nests everything except the id under ``attributes``, and
the two layouts can be mixed. Each field is resolved independently, and a value of the wrong type
is treated as missing, so one malformed field never affects the others.

The larger expressions take hundreds of JVM calls to build, so they are cached.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    exists,
    flatten,
    from_json,
    get,
    json_object_keys,
    left,
    lit,
    map_values,
    size,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from shelfline.functions.canonical_json import canonicalize_json
from shelfline.functions.evaluation import evaluate_once
from shelfline.functions.json_values import (
    JSON_STRING_TYPE,
    JsonDocument,
    as_string_or_integer,
    get_json_text,
    get_variant_value,
)
from shelfline.functions.text import TAG_SEPARATOR, null_if_empty

# Source field names and languages, each in order of preference.
ID_FIELDS = ("id", "mangaId", "manga_id", "uuid")
CHAPTER_FIELDS = ("lastChapter", "last_chapter")
YEAR_FIELDS = ("year", "publishYear")
TITLE_LANGUAGES = ("en", "ru", "ja")
TAG_LANGUAGES = ("en", "ru")

# Existing snapshots use content ids of this length, and new loads must generate matching ids.
CONTENT_ID_LENGTH = 64

# JSON values that the sources use to indicate no top-level tags.
_EMPTY_TAG_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_TRANSLATIONS_TYPE = f"map<string,{JSON_STRING_TYPE}>"


@cache
def declared_id(record: JsonDocument) -> Column:
    """Return the source-assigned id: the first string or integer value among ``ID_FIELDS``."""
    return coalesce(*(as_string_or_integer(record.get(name)) for name in ID_FIELDS))


@cache
def manga_id(record: JsonDocument) -> Column:
    """Return the declared id, falling back to a prefix of the canonical JSON. Never null."""
    content_id = left(canonicalize_json(record.text), lit(CONTENT_ID_LENGTH))
    return coalesce(declared_id(record), content_id)


def id_source(record: JsonDocument) -> Column:
    """Return the name of the field that supplies ``manga_id``, or ``content`` for the fallback."""
    has_id = {
        name: as_string_or_integer(record.get(name)).isNotNull() for name in ID_FIELDS
    }
    return coalesce(*(when(has_id[name], name) for name in ID_FIELDS), lit("content"))


def extract_aliases(record: JsonDocument) -> Column:
    """Return all non-empty ids in the record's ``ID_FIELDS``."""

    def extract_ids(fields: Column) -> Column:
        return array(*(as_string_or_integer(fields[name]) for name in ID_FIELDS))

    fields = record.get(as_type=f"struct<{_build_fields_ddl(ID_FIELDS, 'variant')}>")
    return F.filter(evaluate_once(fields, extract_ids), lambda alias: alias != "")


@cache
def title(record: JsonDocument) -> Column:
    """Return the top-level title string, else a preferred translation, else the first listed."""

    def select_translation(translations: Column, path: str) -> Column:
        languages = json_object_keys(get_json_text(record.text, path))
        titles = array_compact(transform(languages, lambda lang: translations[lang]))
        first_title = when(size(translations) > 0, get(titles, 0))
        return coalesce(
            _get_preferred_translation(translations, TITLE_LANGUAGES), first_title
        )

    def resolve_title(fields: Column) -> Column:
        flat, nested = _get_flat_and_nested(fields, "title")
        return coalesce(
            select_translation(flat, "title"),
            select_translation(nested, "attributes.title"),
        )

    plain_title = record.get(as_type=f"struct<title:{JSON_STRING_TYPE}>")["title"]
    return coalesce(
        plain_title,
        evaluate_once(
            _extract_fields(record, ["title"], _TRANSLATIONS_TYPE), resolve_title
        ),
    )


def extract_title_translations(record: JsonDocument) -> list[Column]:
    """Return the flat and nested language-to-title maps, each null if missing or not an object."""
    return _get_flat_and_nested(
        _extract_fields(record, ["title"], _TRANSLATIONS_TYPE), "title"
    )


def extract_all_titles(record: JsonDocument) -> Column:
    """Return all of the record's titles, both plain strings and translations."""
    plain_titles = array(*_extract_strings(record, "title"))
    translated_titles = map(map_values, extract_title_translations(record))
    return array_compact(
        flatten(array_compact(array(plain_titles, *translated_titles)))
    )


@cache
def status(record: JsonDocument) -> Column:
    """Return the publication status, preserving case and whitespace."""
    return coalesce(*_extract_strings(record, "status"))


@cache
def updated_text(record: JsonDocument) -> Column:
    """Return the update timestamp as an unparsed string."""
    return coalesce(*_extract_strings(record, "updatedAt"))


@cache
def last_chapter(record: JsonDocument) -> Column:
    """Return the latest chapter as a string. Field name takes precedence over nesting level."""
    fields = _extract_fields(record, CHAPTER_FIELDS, "variant")
    candidates = [
        value for name in CHAPTER_FIELDS for value in _get_flat_and_nested(fields, name)
    ]
    return coalesce(*map(as_string_or_integer, candidates))


@cache
def year_text(record: JsonDocument) -> Column:
    """Return the publication year as an unparsed string.

    A top-level field overrides the nested field of the same name, even if its value is JSON null.
    """
    fields = _extract_fields(record, YEAR_FIELDS, "variant")
    candidates = [coalesce(*_get_flat_and_nested(fields, name)) for name in YEAR_FIELDS]
    return coalesce(*map(as_string_or_integer, candidates))


@cache
def tag_names(record: JsonDocument) -> Column:
    """Return the tag objects' non-empty names, preserving order and duplicates. Never null."""

    def extract_names(fields: Column) -> Column:
        flat, nested = _get_flat_and_nested(fields, "tags")
        flat_json = to_json(record.get(as_type="struct<tags:variant>")["tags"])
        use_flat = (size(flat) > 0) | ~flat_json.isin(*_EMPTY_TAG_VALUES)
        parent_json = when(use_flat, record.text).otherwise(
            get_json_text(record.text, "attributes")
        )
        preferred_names = transform(
            when(use_flat, flat).otherwise(nested), _extract_tag_name
        )
        return evaluate_once(
            preferred_names,
            lambda names: _fill_missing_tag_names(
                names, get_json_text(parent_json, "tags")
            ),
        )

    tag = f"struct<name:{JSON_STRING_TYPE},attributes:struct<name:struct<{_build_fields_ddl(TAG_LANGUAGES, JSON_STRING_TYPE)}>>>"
    names = evaluate_once(
        _extract_fields(record, ["tags"], f"array<{tag}>"), extract_names
    )
    return coalesce(array_remove(names, ""), array())


def join_tag_names(names: Column) -> Column:
    """Join tag names into the snapshot's delimited string, or return null if there are none."""
    return null_if_empty(array_join(names, TAG_SEPARATOR))


def _build_fields_ddl(names: Iterable[str], data_type: str) -> str:
    return ",".join(f"{name}:{data_type}" for name in names)


def _extract_fields(
    record: JsonDocument, names: Iterable[str], data_type: str
) -> Column:
    """Project the record to a struct of ``names``, at the top level and under ``attributes``.

    This is cheaper than one lookup per path, which throws a JVM exception for each missing path.
    """
    fields_ddl = _build_fields_ddl(names, data_type)
    return record.get(as_type=f"struct<{fields_ddl},attributes:struct<{fields_ddl}>>")


def _get_flat_and_nested(fields: Column, name: str) -> list[Column]:
    return [fields[name], fields["attributes"][name]]


def _extract_strings(record: JsonDocument, name: str) -> list[Column]:
    return _get_flat_and_nested(_extract_fields(record, [name], JSON_STRING_TYPE), name)


def _get_preferred_translation(
    translations: Column, languages: Iterable[str]
) -> Column:
    """Return the first non-empty translation, checking ``languages`` in order."""
    return coalesce(*(null_if_empty(translations[lang]) for lang in languages))


def _extract_tag_name(tag: Column) -> Column:
    """Return the tag's plain name or preferred translation.

    If neither exists, return null when the tag has a translations object, else an empty string.
    """
    translations = tag["attributes"]["name"]
    preferred = _get_preferred_translation(translations, TAG_LANGUAGES)
    return coalesce(tag["name"], preferred, when(translations.isNull(), ""))


def _fill_missing_tag_names(names: Column, tags_json: Column) -> Column:
    """Fill each null name with its tag's first translation in source order, if that is a string.

    This requires reparsing the JSON, so it only runs for records that have a null name.
    """

    def fill_name(name: Column, tag_json: Column) -> Column:
        name_json = get_json_text(tag_json, "attributes.name")
        translations = get_variant_value(
            try_parse_json(name_json), "$", _TRANSLATIONS_TYPE
        )
        return coalesce(
            name, translations[get(json_object_keys(name_json), 0)], lit("")
        )

    filled_names = zip_with(names, from_json(tags_json, "array<string>"), fill_name)
    return when(exists(names, lambda name: name.isNull()), filled_names).otherwise(
        names
    )
