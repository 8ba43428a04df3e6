"""Column expressions for country codes, lookup keys and city name normalisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    java_method,
    lit,
    lower,
    regexp_replace,
    substring_index,
    trim,
    try_element_at,
)

from tradewind.model import COUNTRIES, Countries


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    entries = create_map(*[lit(text) for entry in mapping.items() for text in entry])
    return try_element_at(entries.cast("map<string,string>"), key)


def name_of_code(code: Column, countries: Countries = COUNTRIES) -> Column:
    """Map a country code to its stored name. Codes without an exact match are returned unchanged."""
    return coalesce(
        _map_lookup(code, {country.code: country.name for country in countries}), code
    )


def country_name_to_code(name: Column, countries: Countries = COUNTRIES) -> Column:
    """Map a stored country name to its code. Names without an exact match are returned unchanged."""
    return coalesce(
        _map_lookup(name, {country.name: country.code for country in countries}), name
    )


def country_code_to_topic(code: Column, countries: Countries = COUNTRIES) -> Column:
    """Map a country code to its regional topic, or null if the feed does not cover the country."""
    return _map_lookup(code, {country.code: country.topic for country in countries})


def country_name_to_topic(name: Column, countries: Countries = COUNTRIES) -> Column:
    """Map a stored country name to its regional topic, or null if the feed does not cover the country."""
    return _map_lookup(name, {country.name: country.topic for country in countries})


def lookup_key(name: Column | str, code: Column | str) -> Column:
    """Build the `name,CC` key used to query the service, without escaping or trimming. Null if either part is null."""
    return concat(name, lit(","), code)


def code_of_key(key: Column | str) -> Column:
    """Extract the country code from a lookup key. Splits on the last comma because names may contain commas."""
    return substring_index(key, ",", -1)


def folded_name(name: Column) -> Column:
    """Normalise a name for matching: strip accents, convert to lowercase, and trim and collapse spaces.

    Spark has no Unicode normalisation function, so this uses its bundled ICU library for the decomposition.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), name, lit(False)
    )
    unaccented = lower(regexp_replace(decomposed, r"\p{Mn}", ""))
    return regexp_replace(trim(unaccented), " +", " ")
